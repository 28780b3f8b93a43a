"""Analytic reports and consistency checks over the cleaned commerce tables.

Revenue is always summed at payment grain over distinct (order, payment) pairs: the fact
table repeats each order total once per product, and a replayed order row would repeat
its payments in a plain join. The pairs come from a semi join, which keeps one copy of a
payment however many order rows match it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.skew import split_hot_join

TOTAL = "decimal(18,2)"


def payment_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct payment rows that have at least one order with the same id.

    Equals the distinct payment columns of the orders-payments inner join, without the
    fan-out of repeated order ids.
    """
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull())
    return (
        payments.select("order_id", "payment_id", "payment_date", "amount", "payment_method")
        .join(order_ids, "order_id", "left_semi")
        .distinct()
    )


def revenue_by_quarter_method(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders and revenue by payment year, quarter and method (null method is its own group)."""
    pairs = payment_pairs(orders, payments).where(F.col("payment_date").isNotNull())
    return pairs.groupBy(
        F.year("payment_date").alias("year"), F.quarter("payment_date").alias("quarter"), "payment_method"
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").cast(TOTAL).alias("revenue"),
    )


def top_customers_by_spend(orders: DataFrame, payments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who paid the most; ties broken by customer id."""
    order_customers = (
        orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    )
    spend = (
        payment_pairs(orders, payments)
        .join(order_customers, "order_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("spend"),
        )
    )
    # The limit is the report itself; Spark keeps a top-n per partition and merges them.
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "customer_id", "orders", "spend")


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id: distinct orders, first and last order date, total ordered, known or not."""
    summary = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("total_amount").cast(TOTAL).alias("total_ordered"),
        )
    )
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = known.withColumn("known_customer", F.lit(True))
    return summary.join(known, "customer_id", "left").select(
        "customer_id",
        "orders",
        "first_order_date",
        "last_order_date",
        "total_ordered",
        F.coalesce(F.col("known_customer"), F.lit(False)).alias("known_customer"),
    )


def payment_lag_distribution(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments counted by days from order date to payment date (distinct dated pairs)."""
    o = orders.select("order_id", "order_date").where(F.col("order_date").isNotNull())
    p = payments.select("order_id", "payment_id", "payment_date").where(F.col("payment_date").isNotNull())
    pairs = o.join(p, "order_id", "inner").distinct()
    return pairs.groupBy(F.datediff("payment_date", "order_date").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("payments")
    )


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Cleaned orders with an id that no payment references."""
    paid_ids = payments.select("order_id").where(F.col("order_id").isNotNull())
    return (
        orders.where(F.col("order_id").isNotNull())
        .join(paid_ids, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_date", "total_amount")
    )


def orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose order id is null or matches no cleaned order."""
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull())
    nulls = payments.where(F.col("order_id").isNull()).withColumn("reason", F.lit("null_order_id"))
    unknown = (
        payments.where(F.col("order_id").isNotNull())
        .join(order_ids, "order_id", "left_anti")
        .withColumn("reason", F.lit("unknown_order"))
    )
    cols = ["payment_id", "order_id", "amount", "reason"]
    return nulls.select(*cols).unionByName(unknown.select(*cols))


def payment_amount_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders whose payments do not add up to the total, to the cent.

    A payment whose date was sent in two forms counts once. Payments are aggregated per order id before the join, so a hot order id never
    meets a fan-out.
    """
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(TOTAL).alias("paid_amount"),
            F.count_if(F.col("amount").isNull()).alias("_null_amounts"),
        )
    )
    totals = orders.select("order_id", "total_amount").where(F.col("order_id").isNotNull()).distinct()
    joined = totals.join(paid, "order_id", "inner")
    differs = ~F.col("paid_amount").eqNullSafe(F.col("total_amount").cast(TOTAL))
    flagged = joined.where(differs | F.col("total_amount").isNull() | (F.col("_null_amounts") > 0))
    return flagged.select("order_id", "total_amount", "paid_amount", "payments")


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows dated before their customer's signup (exact id match, both dates known)."""
    o = orders.select("order_id", "customer_id", "order_date").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    c = customers.select("customer_id", "signup_date").where(
        F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull()
    )
    # One customer can own a large share of all orders: its rows are split over salts.
    joined = split_hot_join(o, c, "customer_id")
    return joined.where(F.col("order_date") < F.col("signup_date")).select(
        "order_id", "customer_id", "order_date", "signup_date"
    )


def approx_distinct_customers_by_month(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers per order month from mergeable HyperLogLog sketches.

    With ``lg_config_k`` 14 the relative standard error is under 1%; small months stay
    in the sketch's exact list mode, so counts below a few hundred are exact.
    """
    rows = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers")
    )


def order_total_quantiles_approx(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile order total per order year (rank error 1/accuracy)."""
    rows = orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select(
        "year",
        "orders",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def revenue_by_category(fact: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid revenue and orders by product category, from the fact table and the dimensions.

    The fact carries the order total on every product row, so it cannot be summed. Each
    payment's amount (from the payment dimension) is split evenly over the distinct
    products of its order; a product counts under one category (the smallest of the
    names it appears with). Categories then add up exactly to the amount paid.
    """
    lines = fact.select("order_id", "payment_id", "product_id").distinct()
    per_payment = Window.partitionBy("order_id", "payment_id")
    counted = lines.withColumn("_products", F.count(F.lit(1)).over(per_payment))
    amounts = payments.groupBy("payment_id").agg(F.max("amount").alias("_amount"))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    shares = counted.join(amounts, "payment_id", "inner").withColumn(
        "_share", F.col("_amount").cast("decimal(18,6)") / F.col("_products")
    )
    return (
        shares.join(categories, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("order_lines"),
            F.round(F.sum("_share"), 2).cast(TOTAL).alias("revenue"),
        )
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in the months after.

    Takes cleaned orders with a customer and a date, paid or not. One row per cohort and month in
    which at least one of its customers ordered; months_since is 0 for the cohort's own month.
    """
    active = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(first, "customer_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )
