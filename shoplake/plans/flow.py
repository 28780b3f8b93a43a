"""The whole commerce flow in one run: landed rows over topics and staging to the star tables."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.context import job_dir
from shoplake.functions.messages import encode_rows
from shoplake.operators.cleaning import CLEANERS
from shoplake.plans.star_build import WAREHOUSE_DATABASE, build_star, store_tables
from shoplake.schemas import CSV_SCHEMAS, ENTITIES, ID_COLUMN, TOPIC_OF
from shoplake.sources import landed
from shoplake.sources.warehouse import load_tables
from shoplake.streaming.sinks import drain, start_all, start_parquet_append
from shoplake.streaming.staging import TRANSPORT_SCHEMA, read_staged, start_staging

STAR_TABLE_OF = {"customers": "customer_dim", "products": "product_dim", "orders": "orders_fact", "payments": "payment_dim"}
OUTBOX = T.StructType([*TRANSPORT_SCHEMA.fields, T.StructField("encode_error", T.StringType())])
REPORT = "entity string, generation int, landed long, published long, staged long, cleaned long, in_star long"
RUNNING = {"processingTime": "1 second"}


def _outbox(spark: SparkSession, base: str, generation: int, root: str) -> str:
    """The generation's encoded rows, a folder for each entity, written once however often the job is restarted.

    Rows that the topic's schema cannot hold stay there with the reason in `encode_error`.
    """
    known = f"{root}/outboxes"  # a row for each complete outbox
    try:
        return spark.read.schema("folder string").parquet(known).agg(F.min("folder")).first()[0]
    except AnalysisException:  # none is complete yet
        folder = f"{root}/outbox-{uuid.uuid4().hex}"
    for entity in ENTITIES:
        rows = landed.generation_rows(spark, base, entity, generation).select(*CSV_SCHEMAS[entity].fieldNames())
        encoded = encode_rows(rows, entity).withColumn("timestamp", F.current_timestamp())
        encoded.select(*(F.col(x.name) if x.name in encoded.columns else F.lit(None).cast(x.dataType).alias(x.name) for x in OUTBOX)).write.parquet(f"{folder}/{entity}")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(known)
    return folder


def publish_and_stage(spark: SparkSession, outbox: str, root: str) -> None:
    """Send the outbox to the topics while the staging streams run, until they have staged every message.

    Publishing is a stream as well. Each folder is written by one stream whose log tells the next which files
    are complete, and each stream has its checkpoint; so a restart sends and stages nothing twice.
    """

    def publish(entity: str):
        rows = spark.readStream.schema(OUTBOX).parquet(f"{outbox}/{entity}").where("encode_error is null").drop("encode_error")
        return start_parquet_append(rows, f"{root}/topics/{entity}", f"{root}/checkpoints/publish_{entity}", trigger=RUNNING)

    def stage(entity: str):
        sent = spark.readStream.schema(TRANSPORT_SCHEMA).parquet(f"{root}/topics/{entity}").withColumn("topic", F.lit(TOPIC_OF[entity]))
        return start_staging(sent, entity, f"{root}/staging", f"{root}/checkpoints", trigger=RUNNING)

    drain(start_all([*(partial(publish, e) for e in ENTITIES), *(partial(stage, e) for e in ENTITIES)]))


def generation_to_star(spark: SparkSession, base: str) -> DataFrame:
    """Take the newest common generation from landed rows to stored and loaded star tables; rows per entity at each stage.

    Every stage reads what the one before wrote. What lies between `landed` and `published` are rows that the topic's schema
    cannot hold. The run's folder belongs to the generation, so a restart goes on where the last run ended.
    """
    generation = landed.common_latest_generation(spark, base).first()["generation"]
    root = job_dir(spark, base, "generation_to_star", str(generation))
    outbox = _outbox(spark, base, generation, root)
    publish_and_stage(spark, outbox, root)

    cleaned = {e: CLEANERS[e](read_staged(spark, f"{root}/staging", e)) for e in ENTITIES}
    clean = {e: spark.read.parquet(path) for e, path in store_tables(cleaned, f"{root}/cleaned-{uuid.uuid4().hex}").items()}
    tables, joined = build_star(spark, *(clean[e] for e in ENTITIES))
    try:
        stored = store_tables(tables, f"{root}/star-{uuid.uuid4().hex}")
    finally:
        joined.unpersist()
    failed = load_tables(spark, stored, WAREHOUSE_DATABASE, f"{root}/warehouse").where("status <> 'loaded'").collect()
    if failed:
        raise RuntimeError("not loaded: " + "; ".join(f"{r.table_name}: {r.message}" for r in failed))

    rows = []
    for e in ENTITIES:
        in_star = spark.read.parquet(stored[STAR_TABLE_OF[e]]).agg(F.count_distinct(ID_COLUMN[e])).first()[0]
        counts = (spark.read.schema(x).parquet(path).count() for x, path in ((OUTBOX, f"{outbox}/{e}"), (TRANSPORT_SCHEMA, f"{root}/topics/{e}")))
        rows.append((e, generation, *counts, read_staged(spark, f"{root}/staging", e).count(), clean[e].count(), in_star))
    return spark.createDataFrame(rows, REPORT)
