"""The star schema: one fact table and four dimensions over the cleaned entities.

Grain of ``orders_fact``: order x payment x assigned product. The order total repeats on
each product row, so revenue must be summed at order or payment grain, never over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.hashing import draw
from shoplake.operators.sampling import index_rows

PAID_ORDER_COLUMNS = ["order_id", "customer_id", "payment_id", "order_date_id", "total_amount"]
PAYMENT_DIM_COLUMNS = ["payment_id", "payment_date_id", "amount", "payment_method"]


def order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each cleaned order paired with each of its payments, with the columns of the fact and of the payment
    dimension (inner equi-join; null ids never match)."""
    return orders.join(payments.select("order_id", *PAYMENT_DIM_COLUMNS), "order_id", "inner").select(
        *PAID_ORDER_COLUMNS, *[c for c in PAYMENT_DIM_COLUMNS if c not in PAID_ORDER_COLUMNS]
    )


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each cleaned order paired with each of its payments, without the payments' own columns."""
    return order_payments(orders, payments).select(*PAID_ORDER_COLUMNS)


def payment_dim(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that have an order, once per matching (order row, payment row) pair.

    A repeated order id repeats its payments, so this is an inner join and not a semi join.
    """
    return order_payments(orders, payments).select(*PAYMENT_DIM_COLUMNS)


def customer_dim(customers: DataFrame) -> DataFrame:
    """Pass-through of cleaned customers: no deduplication, no history."""
    return customers.select("customer_id", "name", "email", "phone", "address", "signup_date")


def product_dim(products: DataFrame) -> DataFrame:
    """Pass-through of cleaned products."""
    return products.select("product_id", "name", "category", "price")


def with_distinct_positions(df: DataFrame, seed: int, key: str, n: str) -> DataFrame:
    """Add ``_picks``: three distinct uniform positions in [0, n) per row (null where n is too small).

    The second draw skips the first position and the third skips both, so the picks are
    distinct without rejection loops. Each step is its own projection, so every draw is
    computed once and later steps refer to it by column.
    """
    k, size = F.col(key), F.col(n)
    out = df.withColumn("_i1", F.when(size >= 1, draw(seed, "p1", size, k)))
    out = out.withColumn("_r2", draw(seed, "p2", size - 1, k)).withColumn(
        "_i2", F.when(size >= 2, F.when(F.col("_r2") >= F.col("_i1"), F.col("_r2") + 1).otherwise(F.col("_r2")))
    )
    out = out.withColumn("_r3", draw(seed, "p3", size - 2, k)).withColumn(
        "_s3", F.when(F.col("_r3") >= F.least("_i1", "_i2"), F.col("_r3") + 1).otherwise(F.col("_r3"))
    )
    out = out.withColumn(
        "_i3", F.when(size >= 3, F.when(F.col("_s3") >= F.greatest("_i1", "_i2"), F.col("_s3") + 1).otherwise(F.col("_s3")))
    )
    return out.withColumn("_picks", F.array("_i1", "_i2", "_i3")).drop("_i1", "_r2", "_i2", "_r3", "_s3", "_i3")


def order_product_bridge(paid: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """Assign each paid order 1-3 distinct products, uniformly without replacement.

    One draw per distinct order id (several payments still give one draw); ``k`` is uniform
    in 1..3 and capped at the number of products N. Products are indexed 0..N-1 and joined
    on position, so the draw is an equi-join and never a cross join.
    """
    product_ids = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    indexed = index_rows(product_ids, "product_id")
    # The product count is one number: it is computed first and enters the plan as a literal.
    total = product_ids.count()
    orders = paid.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("n", F.lit(total))
    orders = orders.withColumn("_k", F.least(draw(seed, "k", 3, F.col("order_id")) + 1, F.col("n")))
    picked = with_distinct_positions(orders, seed, "order_id", "n")
    chosen = picked.where(F.col("n") >= 1).select(
        "order_id", F.explode(F.slice(F.col("_picks"), 1, F.greatest(F.col("_k"), F.lit(1)))).alias("position")
    )
    return chosen.join(indexed, "position", "inner").select("order_id", "product_id")


def orders_fact(paid: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each paid-order row fanned out to its order's products; the total repeats on each row."""
    return paid.join(bridge, "order_id", "inner").select(*PAID_ORDER_COLUMNS, "product_id")
