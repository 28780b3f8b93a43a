"""Erase customers' personal data from every store that keeps a copy of it.

The flow copies a customer's data from the landed files to the topic, from there to the staging table and on to
the customer dimension. Each of these stores is rewritten as a new version without the customers to erase, which one
row in the store's list of versions makes current. So readers see a store either before or after, and a run that
was stopped can be run again: stores that are done have nothing left to erase.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import job_dir
from shoplake.functions.messages import decode_messages
from shoplake.plans import commerce
from shoplake.schemas import ENVELOPE, TOPIC_OF
from shoplake.sources import landed
from shoplake.sources.loads import add_load, finished_loads
from shoplake.streaming import staging

ROWS = "rows"
REPORT = "store string, rows_before long, rows_erased long, rows_left long"


def customer_topic(spark: SparkSession, base: str) -> DataFrame:
    return commerce.topic_messages(spark, base).where(F.col("topic") == TOPIC_OF["customers"]).select(*ENVELOPE.fieldNames())


#: Where each store's first version comes from.
STORES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "landing": lambda spark, base: landed.landed(spark, base, "customers"),
    "topic": customer_topic,
    "staging": staging.stage_customers_stream,
    "customer_dim": commerce.customer_dim,
}


def customers_without_orders(spark: SparkSession, base: str) -> DataFrame:
    """The ids of landed customers that no landed order names, in any generation."""
    customers = landed.landed(spark, base, "customers").select("customer_id").where("customer_id is not null").distinct()
    return customers.join(landed.landed(spark, base, "orders").select("customer_id"), "customer_id", "left_anti")


def without_customers(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows or messages that name none of the customers; those that name no customer at all stay."""
    if "customer_id" in rows.columns:
        return rows.join(ids, "customer_id", "left_anti").select(*rows.columns)
    named = decode_messages(rows, "customers", keep=rows.columns).select(*rows.columns, "customer_id")
    return named.join(ids, "customer_id", "left_anti").select(*rows.columns)


def current_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """The rows of a store's newest version, or None if it has none yet."""
    versions = finished_loads(spark, store)
    return spark.read.parquet(f"{versions[max(versions)]}/{ROWS}") if versions else None


def superseded_versions(spark: SparkSession, stores: str) -> list[str]:
    """Folders of earlier versions. No reader uses them, but they hold data erased since: remove them to end an erasure."""
    out = []
    for name in STORES:
        versions = finished_loads(spark, f"{stores}/{name}")
        out += [folder for number, folder in sorted(versions.items()) if number < max(versions)]
    return out


def erase_customers(spark: SparkSession, base: str, ids: DataFrame | None = None, stores: str | None = None) -> DataFrame:
    """Erase customers from all stores; one row per store with its rows before, erased and left.

    `ids` has a column `customer_id`, compared exactly; by default, customers without any order go. `stores` is the folder of the
    stores, a new one by default. A store that isn't there yet is made from the tables, at once without the erased customers,
    so their data never gets into it. A store that holds none of the customers isn't written again.
    """
    stores = stores or job_dir(spark, base, "erasure", uuid.uuid4().hex)
    ids = (customers_without_orders(spark, base) if ids is None else ids).select("customer_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    report = []
    try:
        for name, source in STORES.items():
            store = f"{stores}/{name}"
            rows = current_rows(spark, store)
            before = source(spark, base) if rows is None else rows
            n_before = before.count()
            kept = without_customers(before, ids)
            if rows is None or kept.count() < n_before:
                add_load(spark, store, max(finished_loads(spark, store), default=0) + 1, {ROWS: kept})
            n_left = current_rows(spark, store).count()
            report.append((name, n_before, n_before - n_left, n_left))
    finally:
        ids.unpersist()
    return spark.createDataFrame(report, REPORT)
