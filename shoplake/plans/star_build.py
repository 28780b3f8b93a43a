"""The star-schema job: build, store, reopen and load the five star tables.

The orders-payments join feeds both the bridge and the fact, so it is persisted for the
run instead of being recomputed by each output. Stored tables replace earlier output;
each warehouse table loads in its own all-or-nothing step.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.context import job_dir, require_columns
from shoplake.functions.dates import calendar
from shoplake.operators import star
from shoplake.plans.commerce import SEED, cleaned
from shoplake.sources.warehouse import load_tables

STAR_TABLES = ["orders_fact", "payment_dim", "product_dim", "customer_dim", "dates_dim"]

REQUIRED = {
    "customers": ["customer_id", "name", "email", "phone", "address", "signup_date"],
    "products": ["product_id", "name", "category", "price"],
    "orders": ["order_id", "customer_id", "order_date", "order_date_id", "total_amount"],
    "payments": ["payment_id", "order_id", "payment_date", "payment_date_id", "amount", "payment_method"],
}

BUILD_RESULT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

WAREHOUSE_DATABASE = "shop_warehouse"


def build_star(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    calendar_start: str | dt.date = "2010-01-01",
    calendar_end: str | dt.date | None = None,
    seed: int = SEED,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five star tables from cleaned entities; also returns the persisted join of orders and payments,
    from which the fact, the bridge and the payment dimension are all taken."""
    for name, df in [("customers", customers), ("products", products), ("orders", orders), ("payments", payments)]:
        require_columns(df, REQUIRED[name], f"cleaned {name}")
    joined = star.order_payments(orders, payments).persist(StorageLevel.MEMORY_AND_DISK)
    paid = joined.select(*star.PAID_ORDER_COLUMNS)
    bridge = star.order_product_bridge(paid, products, seed=seed)
    tables = {
        "orders_fact": star.orders_fact(paid, bridge),
        "payment_dim": joined.select(*star.PAYMENT_DIM_COLUMNS),
        "product_dim": star.product_dim(products),
        "customer_dim": star.customer_dim(customers),
        "dates_dim": calendar(spark, calendar_start, calendar_end),
    }
    return tables, joined


def dates_dim(spark: SparkSession, base: str) -> DataFrame:
    """The calendar dimension over the days the cleaned orders and payments span.

    Only the two bounds (one aggregate row) reach the driver; the spine is generated by Spark.
    """
    orders = cleaned(spark, base, "orders").select(F.col("order_date").alias("d"))
    payments = cleaned(spark, base, "payments").select(F.col("payment_date").alias("d"))
    bounds = orders.unionByName(payments).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds["lo"] is None:
        return calendar(spark, "2010-01-01", "2010-01-01").where(F.lit(False))
    return calendar(spark, bounds["lo"], bounds["hi"])


def store_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table as Parquet under ``root``, replacing earlier output."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def star_schema_build(
    spark: SparkSession,
    base: str,
    calendar_start: str | dt.date = "2010-01-01",
    calendar_end: str | dt.date | None = None,
    mode: str = "replace",
) -> DataFrame:
    """Build, store, reopen and load the star tables; one row per table with its outcome."""
    root = job_dir(spark, base, "star")
    tables, joined = build_star(
        spark,
        cleaned(spark, base, "customers"),
        cleaned(spark, base, "products"),
        cleaned(spark, base, "orders"),
        cleaned(spark, base, "payments"),
        calendar_start,
        calendar_end,
    )
    try:
        paths = store_tables(tables, f"{root}/tables")
    finally:
        joined.unpersist()
    reopened = {name: spark.read.parquet(path) for name, path in paths.items()}
    stored_rows = {name: df.count() for name, df in reopened.items()}
    loads = load_tables(spark, reopened, WAREHOUSE_DATABASE, f"{root}/warehouse", mode).collect()
    rows = [(r["table_name"], stored_rows[r["table_name"]], r["status"], r["message"]) for r in loads]
    return spark.createDataFrame(rows, BUILD_RESULT)


def warehouse_load(spark: SparkSession, base: str, mode: str = "replace") -> DataFrame:
    """Load the five stored star tables into the warehouse and report each outcome.

    Builds and stores the star tables first when they are not stored yet.
    """
    root = job_dir(spark, base, "star")
    stored = {name: f"{root}/tables/{name}" for name in STAR_TABLES}
    try:
        spark.read.parquet(stored["orders_fact"])
    except Exception:
        star_schema_build(spark, base)
    loads = load_tables(spark, stored, WAREHOUSE_DATABASE, f"{root}/warehouse", mode)
    return loads.select("table_name", "rows_loaded", "status")


