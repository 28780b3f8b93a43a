"""Did every landed record reach staging? A comparison of both sides, and the missing records as new messages."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import job_dir
from shoplake.functions.messages import encode_rows
from shoplake.plans.landing import REQUIRED_FIELDS, send_to_topics
from shoplake.schemas import ENTITIES, ENTITY_FIELDS, TOPIC_OF, staged_columns
from shoplake.sources import landed
from shoplake.streaming.staging import read_staged, run_staging

REPORT = "entity string, landed long, rejected long, delivered long, missing long, unexpected long"


def _as_record(name: str, kind: str, staged: bool) -> Column:
    """A field as both sides have it: text as it is, dates as text, numbers as 32-bit floats."""
    if kind.endswith("float"):
        return F.col(name).cast("float").alias(name)
    if kind == "date_union" and staged:
        return F.coalesce(f"{name}.member0", F.date_format(f"{name}.member1", "yyyy-MM-dd")).alias(name)
    return F.col(name).alias(name)


def _unsendable(entity: str) -> Column:
    """Whether the topic's schema cannot hold a landed row: a required field is null, or a number too large."""
    missing = [F.col(x).isNull() for x in REQUIRED_FIELDS.get(entity, [])]
    large = [F.coalesce((F.abs(F.col(x).cast("float")) == float("inf")) & (F.abs(x) < float("inf")), F.lit(False)) for x, kind in ENTITY_FIELDS[entity] if kind.endswith("float")]
    return reduce(Column.__or__, missing + large, F.lit(False))


def compared_records(landed_rows: DataFrame, staged_rows: DataFrame, entity: str, generation: int) -> DataFrame:
    """Every distinct record of either side, with flags: `wanted` (in the generation), `rejected`, `known` (in any
    landed file) and `staged`.

    Both sides meet in one aggregation, in which nulls are equal and repeats count once. Staged rows
    without any value, which undecodable messages leave, are ignored.
    """
    fields = ENTITY_FIELDS[entity]
    own = F.coalesce(landed.generation_of(F.col("source_file")) == generation, F.lit(False))
    sent = landed_rows.select(*(_as_record(*x, staged=False) for x in fields), own.alias("wanted"), (own & _unsendable(entity)).alias("rejected"), F.lit(True).alias("known"), F.lit(False).alias("staged"))
    arrived = staged_rows.select(*(_as_record(*x, staged=True) for x in fields)).dropna("all")
    arrived = arrived.select("*", *(F.lit(x == "staged").alias(x) for x in ("wanted", "rejected", "known", "staged")))
    return sent.union(arrived).groupBy(*staged_columns(entity)).agg(*(F.bool_or(x).alias(x) for x in ("wanted", "rejected", "known", "staged")))


def delivery_audit(spark: SparkSession, base: str, resend: str | None = None) -> DataFrame:
    """Per entity: distinct records of the newest common generation, and how many of them are rejected, delivered or missing.

    ``unexpected`` counts staged records that no landed file has. Missing records are written as messages to the
    folder `resend` (one of this run by default), which the staging streams can read like any topic folder.
    """
    generation = landed.common_latest_generation(spark, base).first()["generation"]
    staging = run_staging(spark, base)
    resend = resend or job_dir(spark, base, "resend", uuid.uuid4().hex)
    report = []
    for entity in ENTITIES:
        records = compared_records(landed.landed(spark, base, entity), read_staged(spark, staging, entity), entity, generation)
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            missing = F.expr("wanted and not rejected and not staged")
            report.append((entity, *records.agg(
                F.count_if("wanted"), F.count_if("rejected"), F.count_if(F.expr("wanted and not rejected and staged")), F.count_if(missing),
                F.count_if(F.expr("staged and not known")),
            ).first()))
            lost = encode_rows(records.where(missing), entity).select(F.lit(TOPIC_OF[entity]).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")
            send_to_topics(lost, resend)
        finally:
            records.unpersist()
    return spark.createDataFrame(report, REPORT)
