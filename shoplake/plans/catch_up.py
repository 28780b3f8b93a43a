"""Bring the warehouse up to date with all landed generations, oldest first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.context import job_dir
from shoplake.functions.messages import decode_messages, encode_rows
from shoplake.operators.cleaning import CLEANERS
from shoplake.schemas import CSV_SCHEMAS, ENTITIES, staged_columns
from shoplake.sources import landed
from shoplake.sources.loads import add_load, finished_loads, loaded_rows


def clean_rows(rows: DataFrame, entity: str) -> DataFrame:
    """Landed rows as they'd arrive over the entity's topic, cleaned; rows that its schema can't hold are left out."""
    sent = encode_rows(rows.select(*CSV_SCHEMAS[entity].fieldNames()), entity).where("encode_error is null")
    return CLEANERS[entity](decode_messages(sent, entity).select(*staged_columns(entity)))


def catch_up(spark: SparkSession, base: str, root: str) -> None:
    """Load every generation that all four entities have and the warehouse at `root` lacks.

    A generation's four tables become visible together. If a load fails, the next run starts with that generation.
    """
    files = landed.landed_files(spark, base).where("generation is not null").select("entity", "generation", "source_file").collect()  # a row for each file
    missing = {x.generation for x in files} - set(finished_loads(spark, root))
    for generation in sorted(missing):
        names = {e: [x.source_file for x in files if (x.entity, x.generation) == (e, generation)] for e in ENTITIES}
        if all(names.values()):
            # file names, unlike numbers taken from them, are compared within the scan
            rows = {e: landed.landed(spark, base, e).where(F.col("source_file").isin(names[e])) for e in ENTITIES}
            add_load(spark, root, generation, {e: clean_rows(rows[e], e).withColumn("generation", F.lit(generation)) for e in ENTITIES})


def generation_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Load all missing generations; rows that each one added to each table, and the table's rows after it."""
    root = job_dir(spark, base, "generation_catch_up")
    catch_up(spark, base, root)
    loads = spark.createDataFrame([(x,) for x in finished_loads(spark, root)], "generation int")
    entities = loads.select("generation", F.explode(F.array(*map(F.lit, ENTITIES))).alias("entity"))
    tables = (loaded_rows(spark, root, e, "generation int").groupBy("generation").count().withColumn("entity", F.lit(e)) for e in ENTITIES)
    counts = entities.join(reduce(DataFrame.unionByName, tables), ["generation", "entity"], "left")
    loaded = F.coalesce("count", F.lit(0).cast("long"))
    return counts.select("generation", "entity", loaded.alias("loaded"), F.sum(loaded).over(Window.partitionBy("entity").orderBy("generation")).alias("total"))
