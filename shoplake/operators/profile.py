"""Profiles of landed files: what each column of each file holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import strict_iso_date

DATE_COLUMNS = ("signup_date", "order_date", "payment_date")


def profile_columns(rows: DataFrame, dates: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """One row for each `source_file` and other column: counts of rows, nulls, blanks, distinct values and bad dates, and ranges.

    Rows are first reduced to the distinct values of each file's columns with their counts, from which every
    figure follows; so no file or column is gathered in one task. Text columns have lengths in characters,
    number columns a lowest and a highest value (NaN ignored). `bad_dates` counts the texts in `dates` columns that are
    no real yyyy-MM-dd date. Figures that don't apply, or for which a file has no value, are null.
    """
    cells = []
    for field in rows.schema:
        if field.name != "source_file":
            number = isinstance(field.dataType, T.NumericType)
            value = F.col(f"`{field.name}`")
            cells.append(F.struct(
                F.lit(field.name).alias("column_name"),
                (F.lit(None) if number else value).cast("string").alias("text"),
                (value if number else F.lit(None)).cast("double").alias("number"),
            ))
    values = rows.select("source_file", F.inline(F.array(*cells))).groupBy("source_file", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    text, number, n = F.col("text"), F.col("number"), F.col("n")
    dated = F.col("column_name").isin(*dates) & text.isNotNull()
    ordered = F.when(~F.isnan(number), number)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    return values.groupBy("source_file", "column_name").agg(
        F.sum(n).cast("long").alias("rows"),
        total(text.isNull() & number.isNull()).alias("nulls"),
        total(F.trim(text) == "").alias("blanks"),
        F.count(F.coalesce(text, number.cast("string"))).alias("distinct_values"),
        F.sum(F.when(dated, F.when(strict_iso_date(text).isNull(), n).otherwise(0))).cast("long").alias("bad_dates"),
        F.min(F.char_length(text)).alias("shortest"),
        F.max(F.char_length(text)).alias("longest"),
        F.min(ordered).alias("lowest"),
        F.max(ordered).alias("highest"),
    )
