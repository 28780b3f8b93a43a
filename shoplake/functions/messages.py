"""Framed Avro messages as DataFrame operations.

Unframing is plain column arithmetic on the binary value. Decoding and encoding run the
small codec in ``avro_codec`` through ``mapInArrow``: this Spark build has no Avro module,
and the codec covers only the flat entity records. Both keep the rows in their partitions
(no shuffle) and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import avro_codec
from shoplake.schemas import ENTITY_FIELDS, record_schema

# Executors may not have this package installed: ship the codec with the task.
cloudpickle.register_pickle_by_value(avro_codec)


def schema_id_of(value: Column) -> Column:
    """Bytes 2-5 of the value as a big-endian signed 32-bit integer; null when too short."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.length(value) >= 5, signed.cast("int"))


def payload_of(value: Column) -> Column:
    """The value from byte 6 on (possibly empty); null when shorter than five bytes."""
    return F.when(F.length(value) >= 5, F.substring(value, 6, 2**31 - 1))


def unframe_messages(messages: DataFrame) -> DataFrame:
    """Split each message into schema id and payload, and check its magic byte."""
    value = F.col("value")
    return messages.select(
        "topic",
        "partition",
        "offset",
        schema_id_of(value).alias("schema_id"),
        payload_of(value).alias("payload"),
        F.when(F.length(value) >= 1, F.hex(F.substring(value, 1, 1)) == F.lit("00")).alias("magic_ok"),
    )


def decode_messages(messages: DataFrame, entity: str, keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` with the entity's record schema; see ``decode_records``."""
    return decode_records(messages, ENTITY_FIELDS[entity], keep)


def decode_records(messages: DataFrame, fields: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` as a record of these fields, skipping the 5-byte frame unchecked.

    Returns ``keep`` columns, the record's fields in wire order, and ``decode_error``:
    ``null_value``, ``short_value`` or ``bad_record`` for messages whose fields are all null.
    """
    keep = list(keep or [])
    source = messages.select(*keep, "value") if "value" not in keep else messages.select(*keep)
    out_schema = T.StructType(
        [source.schema[name] for name in keep]
        + list(record_schema(fields).fields)
        + [T.StructField("decode_error", T.StringType(), True)]
    )
    body = functools.partial(avro_codec.decode_batches, fields=fields, value_column="value", keep=keep)
    return source.mapInArrow(body, out_schema)


def encode_rows(rows: DataFrame, entity: str, schema_id: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Encode rows as framed records of the entity's schema; see ``encode_records``."""
    return encode_records(rows, ENTITY_FIELDS[entity], schema_id, keep)


def encode_records(rows: DataFrame, fields: list[tuple[str, str]], schema_id: int, keep: list[str] | None = None) -> DataFrame:
    """Encode rows as framed records of these fields, bound by name.

    Returns ``keep`` columns, ``value`` (null for rows the schema cannot hold) and
    ``encode_error``.
    """
    keep = list(keep or [])
    present = [name for name, _ in fields if name in rows.columns]
    source = rows.select(*dict.fromkeys(keep + present))
    out_schema = T.StructType(
        [source.schema[name] for name in keep]
        + [T.StructField("value", T.BinaryType(), True), T.StructField("encode_error", T.StringType(), True)]
    )
    body = functools.partial(avro_codec.encode_batches, fields=fields, schema_id=schema_id, keep=keep)
    return source.mapInArrow(body, out_schema)


def json_messages(docs: DataFrame, topic: str, document: Column | str) -> DataFrame:
    """Messages carrying one JSON document each as UTF-8 bytes, with a null key.

    ``document`` is a struct or map column (written with ``to_json``) or the name of a
    column that already holds JSON text.
    """
    text = F.col(document) if isinstance(document, str) else F.to_json(document)
    return docs.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value")
    )
