"""From staged (decoded) entity records to cleaned tables.

Staged rows keep whatever the topic carried. Cleaning drops the all-null rows that
undecodable messages leave, collapses exact repeats (replays), turns date unions into
real dates with ``yyyyMMdd`` keys, and turns 32-bit float money into DECIMAL(12,2)
rounded half up. Text is kept exactly as staged: ids, names and methods are not
normalised, so joins compare them exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import conform_date, date_key
from shoplake.schemas import ENTITY_FIELDS, staged_columns

MONEY = "decimal(12,2)"


def money(value: Column) -> Column:
    """A staged float as DECIMAL(12,2), rounded half up; null (not an error) when out of range."""
    return value.try_cast(MONEY)


def _is_empty(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "date_union":
        return c.isNull() | (c.getField("member0").isNull() & c.getField("member1").isNull())
    return c.isNull()


def drop_empty_and_repeats(staged: DataFrame, entity: str, collapse_repeats: bool = True) -> DataFrame:
    """Drop all-null rows, then collapse exact repeats (nulls compare equal).

    ``collapse_repeats=False`` skips the collapse (a shuffle) for callers that take
    distinct rows of their own later, which subsumes it.
    """
    fields = ENTITY_FIELDS[entity]
    all_null = reduce(lambda a, b: a & b, [_is_empty(n, k) for n, k in fields])
    rows = staged.select(*staged_columns(entity)).where(~all_null)
    return rows.dropDuplicates() if collapse_repeats else rows


def clean_customers(staged: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    rows = drop_empty_and_repeats(staged, "customers", collapse_repeats)
    return rows.select(
        "customer_id", "name", "email", "phone", "address", conform_date(F.col("signup_date")).alias("signup_date")
    )


def clean_products(staged: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    rows = drop_empty_and_repeats(staged, "products", collapse_repeats)
    return rows.select("product_id", "name", "category", money(F.col("price")).alias("price"))


def clean_orders(staged: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    rows = drop_empty_and_repeats(staged, "orders", collapse_repeats)
    order_date = conform_date(F.col("order_date"))
    return rows.select(
        "order_id",
        "customer_id",
        order_date.alias("order_date"),
        date_key(order_date).alias("order_date_id"),
        money(F.col("total_amount")).alias("total_amount"),
    )


def clean_payments(staged: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    rows = drop_empty_and_repeats(staged, "payments", collapse_repeats)
    payment_date = conform_date(F.col("payment_date"))
    return rows.select(
        "payment_id",
        "order_id",
        payment_date.alias("payment_date"),
        date_key(payment_date).alias("payment_date_id"),
        money(F.col("amount")).alias("amount"),
        "payment_method",
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "payments": clean_payments,
}
