"""Commerce jobs over a folder of tables, as functions of (spark, base folder).

The entity topics arrive as the ``topic_messages`` envelope table. The batch jobs here
decode it directly with the same decoder the staging streams use, so a report over the
cleaned tables equals the report over the staged stream output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.functions.messages import decode_messages, unframe_messages
from shoplake.operators import cleaning, reports, star
from shoplake.schemas import ENTITIES, TOPIC_OF, staged_columns

SEED = 42


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_messages")


def decoded(spark: SparkSession, base: str, entity: str, keep: list[str] | None = None) -> DataFrame:
    """One entity topic's messages decoded (all nulls plus ``decode_error`` when undecodable)."""
    messages = topic_messages(spark, base).where(F.col("topic") == TOPIC_OF[entity])
    return decode_messages(messages, entity, keep=keep)


def staged(spark: SparkSession, base: str, entity: str) -> DataFrame:
    """The staged rows of an entity: one per message, replays included."""
    return decoded(spark, base, entity).select(*staged_columns(entity))


def cleaned(spark: SparkSession, base: str, entity: str, collapse_repeats: bool = True) -> DataFrame:
    return cleaning.CLEANERS[entity](staged(spark, base, entity), collapse_repeats=collapse_repeats)


def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(spark, base, "customers")


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(spark, base, "products")


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(spark, base, "orders")


def clean_payments(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(spark, base, "payments")


def _orders_payments(spark: SparkSession, base: str, collapse_repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    return cleaned(spark, base, "orders", collapse_repeats), cleaned(spark, base, "payments", collapse_repeats)


# These reports take distinct (order, payment) pairs themselves, which subsumes collapsing
# replayed rows during cleaning, so they skip that shuffle.


def paid_orders(spark: SparkSession, base: str) -> DataFrame:
    return star.paid_orders(*_orders_payments(spark, base))


def payment_dim(spark: SparkSession, base: str) -> DataFrame:
    return star.payment_dim(*_orders_payments(spark, base))


def customer_dim(spark: SparkSession, base: str) -> DataFrame:
    return star.customer_dim(cleaned(spark, base, "customers"))


def product_dim(spark: SparkSession, base: str) -> DataFrame:
    return star.product_dim(cleaned(spark, base, "products"))


def order_product_bridge(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    return star.order_product_bridge(paid_orders(spark, base), cleaned(spark, base, "products"), seed=seed)


def orders_fact(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    paid = paid_orders(spark, base)
    bridge = star.order_product_bridge(paid, cleaned(spark, base, "products"), seed=seed)
    return star.orders_fact(paid, bridge)


def revenue_by_quarter_method(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_quarter_method(*_orders_payments(spark, base, collapse_repeats=False))


def top_customers_by_spend(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_by_spend(*_orders_payments(spark, base, collapse_repeats=False))


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_order_summary(cleaned(spark, base, "orders"), cleaned(spark, base, "customers"))


def payment_lag_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_lag_distribution(*_orders_payments(spark, base, collapse_repeats=False))


def unpaid_orders(spark: SparkSession, base: str) -> DataFrame:
    return reports.unpaid_orders(*_orders_payments(spark, base))


def orphan_payments(spark: SparkSession, base: str) -> DataFrame:
    return reports.orphan_payments(*_orders_payments(spark, base))


def payment_amount_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_amount_mismatch(*_orders_payments(spark, base))


def orders_before_signup(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_before_signup(cleaned(spark, base, "orders"), cleaned(spark, base, "customers"))


def approx_distinct_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(cleaned(spark, base, "orders"))


def order_total_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_total_quantiles_approx(cleaned(spark, base, "orders"))


def revenue_by_category(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    return reports.revenue_by_category(
        orders_fact(spark, base, seed=seed), cleaned(spark, base, "products"), payment_dim(spark, base)
    )


def unframe(spark: SparkSession, base: str) -> DataFrame:
    """Schema id, payload and magic-byte check of every envelope row."""
    return unframe_messages(topic_messages(spark, base))


def decode_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Entity-topic messages that do not decode, with the reason, instead of null rows."""
    parts = [
        decoded(spark, base, e, keep=["topic", "partition", "offset"])
        .where(F.col("decode_error").isNotNull())
        .select("topic", "partition", "offset", F.col("decode_error").alias("reason"))
        for e in ENTITIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_dedup_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct decoded order record, with its copies and earliest envelope time."""
    rows = decoded(spark, base, "orders", keep=["timestamp"]).where(F.col("decode_error").isNull())
    return rows.groupBy("order_id", "customer_id", "order_date", "total_amount").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_offset_ts")
    )


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_cohorts(cleaned(spark, base, "orders", collapse_repeats=False))
