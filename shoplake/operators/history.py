"""Versions of records that come again with every landed generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_versions(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row for each version of a record, with the generations from and to which it holds.

    `rows` has the key, the attributes and a `generation`. Of differing rows in one generation the highest
    counts, compared attribute by attribute, null lowest. A version ends where a later generation of that key
    differs in any attribute; going back to earlier values is a new version, and absence from a
    generation changes nothing. The current version has a null `to_generation`.

    Repeats collapse before rows are compared in sequence, so a key has at most one row per generation there.
    """
    once = rows.where(F.col("generation").isNotNull()).groupBy(key, "generation").agg(F.max(F.struct(*attributes)).alias("record"))
    in_order = Window.partitionBy(key).orderBy("generation")
    changed = once.withColumn("before", F.lag("record").over(in_order)).where(F.col("before").isNull() | ~F.col("record").eqNullSafe(F.col("before")))
    return changed.select(
        key, F.row_number().over(in_order).alias("version"), "record.*",
        F.col("generation").alias("from_generation"), F.lead("generation").over(in_order).alias("to_generation"),
    )
