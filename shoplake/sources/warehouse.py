"""Load stored tables into warehouse tables, each table all-or-nothing.

The warehouse is a database of the Spark catalog whose tables are Parquet folders. A
load never writes into the folder a table is reading: it writes a complete new version
of the table beside it, and only when that write has committed does one catalog change
point the table at the new version. A failed load therefore leaves the table exactly as
it was, and one table's failure does not stop the others.

Modes: ``replace`` makes the new version hold just the loaded rows; ``append`` makes it
hold the table's current rows plus the loaded rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_RESULT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def load_table(
    spark: SparkSession, source: DataFrame, database: str, table: str, location_root: str, mode: str = "replace"
) -> tuple[int, str | None]:
    """Load one table; returns ``(rows_loaded, None)`` or ``(0, error message)``."""
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    qualified = f"`{database}`.`{table}`"
    version = f"{location_root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    try:
        new_version = source
        if mode == "append" and _table_exists(spark, qualified):
            new_version = spark.table(qualified).unionByName(source)
        new_version.write.mode("errorifexists").parquet(version)
        # Counted from the written files (Parquet footers), not by recomputing the source.
        written = spark.read.parquet(version).count()
        rows = written - (spark.table(qualified).count() if mode == "append" and _table_exists(spark, qualified) else 0)
        if _table_exists(spark, qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.catalog.createTable(f"{database}.{table}", path=version, source="parquet")
        return rows, None
    except Exception as err:  # one table's failure is reported, never hides the others
        return 0, f"{type(err).__name__}: {str(err).splitlines()[0][:500]}"


def load_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | str],
    database: str,
    location_root: str,
    mode: str = "replace",
) -> DataFrame:
    """Load every table (a DataFrame or a stored Parquet path) and report each outcome.

    Returns ``table_name, rows_loaded, status ('loaded' or 'failed'), message``.
    """
    ensure_database(spark, database, f"{location_root.rstrip('/')}/_database")
    results = []
    for name, src in tables.items():
        try:
            df = spark.read.parquet(src) if isinstance(src, str) else src
        except Exception as err:
            results.append((name, 0, "failed", f"{type(err).__name__}: {str(err).splitlines()[0][:500]}"))
            continue
        rows, error = load_table(spark, df, database, name, location_root, mode)
        results.append((name, rows, "loaded" if error is None else "failed", error))
    return spark.createDataFrame(results, LOAD_RESULT)


def table_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")

