"""Tables that grow by whole loads.

A load writes only its own rows, each table's in a folder of its own. Then a single row in the list of loads makes all its tables
visible at once. What a failed load has written is in no list, so no reader sees it, and the load can be tried again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finished_loads(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each finished load, by number. If two runs finished the same load, one of them counts."""
    try:
        loads = spark.read.schema("load int, folder string").parquet(f"{root}/loads")
        return {x.load: x.folder for x in loads.groupBy("load").agg(F.min("folder").alias("folder")).collect()}
    except AnalysisException:  # nothing has been loaded yet
        return {}


def add_load(spark: SparkSession, root: str, load: int, tables: Mapping[str, DataFrame]) -> None:
    """Write the rows of a load and make them visible."""
    folder = f"{root}/rows/{load}-{uuid.uuid4().hex}"
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{table}")
    spark.createDataFrame([(load, folder)], "load int, folder string").coalesce(1).write.mode("append").parquet(f"{root}/loads")


def loaded_rows(spark: SparkSession, root: str, table: str, schema: T.StructType | str) -> DataFrame:
    """All rows of a table from the finished loads."""
    folders = sorted(finished_loads(spark, root).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{x}/{table}" for x in folders))
