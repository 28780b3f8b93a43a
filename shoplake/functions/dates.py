"""Date parsing, date keys and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def strict_iso_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else null ('2023-02-29', '' give null)."""
    return F.when(text.rlike(ISO_DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def conform_date(union: Column) -> Column:
    """Collapse a staged date union: the date branch, else the string branch if it is a real ISO date."""
    return F.coalesce(union.getField("member1"), strict_iso_date(union.getField("member0")))


def date_key(date: Column) -> Column:
    """The ``yyyyMMdd`` text key that joins to ``dates_dim.date_id``; null for a null date."""
    return F.date_format(date, "yyyyMMdd")


def calendar(spark: SparkSession, start: str | dt.date = "2010-01-01", end: str | dt.date | None = None) -> DataFrame:
    """The calendar dimension: one row per day from ``start`` to ``end`` (default today), both included.

    Columns: date, date_id, weekday, day_of_week_num (Sunday is 1), day_month, day_of_year,
    week_of_year (ISO week), month_num, month_name, quarter, year.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.today() if end is None else dt.date.fromisoformat(str(end))
    if start_d > end_d:
        raise ValueError(f"calendar start {start_d} is after its end {end_d}")
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return spine.select(
        d,
        date_key(d).alias("date_id"),
        F.date_format(d, "EEEE").alias("weekday"),
        F.dayofweek(d).alias("day_of_week_num"),
        F.dayofmonth(d).alias("day_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )
