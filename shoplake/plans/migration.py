"""Messages of a topic rewritten under a new version of its record schema."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.functions.messages import decode_records, encode_records, schema_id_of
from shoplake.schemas import ENTITY_FIELDS, record_schema

Fields = list[tuple[str, str]]
PLACE = ["topic", "partition", "offset"]

# The next version of payments: amounts of 64 bits, and a currency.
PAYMENTS_TOPIC = "payments_topic"
PAYMENTS_IN_USE = {1: ENTITY_FIELDS["payments"], 2: ENTITY_FIELDS["payments"]}
PAYMENTS_NEXT = [
    ("payment_id", "opt_string"), ("order_id", "opt_string"), ("payment_date", "date_union"),
    ("payment_method", "opt_string"), ("amount", "opt_double"), ("currency", "opt_string"),
]


def migrate_messages(messages: DataFrame, in_use: dict[int, Fields], fields: Fields, schema_id: int, defaults: dict[str, Any] | None = None) -> DataFrame:
    """Each message with its `value` written under the new schema, or a null value and the `reason`.

    A message is read under the schema that its frame names. Fields match by name; one that the old schema lacks takes its
    default, and without a default it is null. Reasons are those of decoding and encoding, and ``unknown_schema``.
    Every schema in use scans the messages for its own; all are read where they lie, without a shuffle.
    """
    defaults = defaults or {}
    types = {x.name: x.dataType for x in record_schema(fields)}
    found = schema_id_of(F.col("value"))
    framed = found.isNotNull()
    parts = []
    for old in dict.fromkeys(tuple(x) for x in in_use.values()):
        ids = [k for k, x in in_use.items() if tuple(x) == old]
        records = decode_records(messages.where(framed & found.isin(ids)), list(old), keep=PLACE)
        known = {name for name, _ in old}
        values = []
        for name, kind in fields:
            value = F.col(name) if name in known else F.lit(defaults.get(name)).cast("string")
            values.append((value if kind == "date_union" else value.cast(types[name])).alias(name))
        bound = records.select(*PLACE, F.col("decode_error").alias("_unread"), *values)
        coded = encode_records(bound, fields, schema_id, keep=[*PLACE, "_unread"])
        reason = F.coalesce("_unread", "encode_error")
        parts.append(coded.select(*PLACE, F.when(reason.isNull(), F.col("value")).alias("value"), reason.alias("reason")))
    reason = F.when(F.col("value").isNull(), "null_value").when(~framed, "short_value").otherwise("unknown_schema")
    parts.append(messages.where(~framed | ~found.isin(list(in_use))).select(*PLACE, F.lit(None).cast("binary").alias("value"), reason.alias("reason")))
    return reduce(DataFrame.union, parts)


def _migrated(spark: SparkSession, base: str, topic: str, in_use: dict[int, Fields] | None, fields: Fields, schema_id: int, defaults: dict[str, Any] | None) -> DataFrame:
    messages = read_table(spark, base, "topic_messages").where(F.col("topic") == topic)
    return migrate_messages(messages, in_use or PAYMENTS_IN_USE, fields, schema_id, defaults)


def migrate_topic_schema(
    spark: SparkSession, base: str, topic: str = PAYMENTS_TOPIC, in_use: dict[int, Fields] | None = None,
    fields: Fields = PAYMENTS_NEXT, schema_id: int = 3, defaults: dict[str, Any] | None = None,
) -> DataFrame:
    """The topic's messages under the new schema; by default payments move to their next version."""
    return _migrated(spark, base, topic, in_use, fields, schema_id, defaults).where("reason is null").drop("reason")


def migration_rejects(
    spark: SparkSession, base: str, topic: str = PAYMENTS_TOPIC, in_use: dict[int, Fields] | None = None,
    fields: Fields = PAYMENTS_NEXT, schema_id: int = 3, defaults: dict[str, Any] | None = None,
) -> DataFrame:
    """The messages that ``migrate_topic_schema`` leaves out, with the reason."""
    return _migrated(spark, base, topic, in_use, fields, schema_id, defaults).where("reason is not null").drop("value")
