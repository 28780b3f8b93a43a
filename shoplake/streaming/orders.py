"""The payment status of every order, kept current while order and payment messages arrive in any order.

One stream reads both topics. Its state holds the newest message of each order and of each payment, so replays,
corrections and late messages settle by their place in the topic and not by when they arrive. Each micro-batch stores the entries it
changed, then new status rows for just the orders they belong to. State and entries grow with orders and
payments: an old order may still be paid or corrected, so none expires.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.context import job_dir
from shoplake.functions.messages import decode_messages
from shoplake.operators.cleaning import money
from shoplake.schemas import TOPIC_OF
from shoplake.streaming.sinks import COMPACT_EVERY, await_all, changelog_writer, compact_changelog, latest_merge, read_latest
from shoplake.streaming.staging import envelope_stream

ENTRY_KEYS = ["order_id", "payment_id"]
#: The newest message of an order (`payment_id` is null) or of one of its payments.
ENTRY = StructType().add("order_id", "string").add("payment_id", "string").add("amount", "decimal(12,2)").add("changed", "timestamp")
STATUS = (
    StructType().add("order_id", "string").add("status", "string").add("total_amount", "decimal(12,2)")
    .add("paid_amount", "decimal(18,2)").add("payments", "long").add("last_change", "timestamp")
)
TABLES = {"entries": (ENTRY, ENTRY_KEYS), "status": (STATUS, ["order_id"])}


def newest_entries(messages: DataFrame) -> DataFrame:
    """ENTRY rows from order and payment messages; those without an order id, or payments without their own, are left out.

    The newest message is the one with the latest timestamp, then the highest partition and offset.
    """
    place = ["timestamp", "partition", "offset"]
    sides = []
    for entity, payment, amount in (("orders", F.lit(None).cast("string"), "total_amount"), ("payments", F.col("payment_id"), "amount")):
        rows = decode_messages(messages.where(F.col("topic") == TOPIC_OF[entity]), entity, keep=place)
        wanted = F.col("order_id").isNotNull() & (F.lit(entity == "orders") | payment.isNotNull())
        sides.append(rows.where(wanted).select("order_id", payment.alias("payment_id"), money(F.col(amount)).alias("amount"), F.struct(*place).alias("place")))
    newest = reduce(DataFrame.unionByName, sides).groupBy(*ENTRY_KEYS).agg(F.max_by(F.struct("amount", "place"), "place").alias("last"))
    return newest.select(*ENTRY_KEYS, "last.amount", F.col("last.place.timestamp").alias("changed"))


def order_status(entries: DataFrame) -> DataFrame:
    """STATUS rows, one for each order id among the entries; the status is null if the order's total isn't a valid amount."""
    payment = F.col("payment_id").isNotNull()
    orders = entries.groupBy("order_id").agg(
        F.bool_or(~payment).alias("known"),
        F.max(F.when(~payment, F.col("amount"))).alias("total_amount"),
        F.coalesce(F.sum(F.when(payment, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("paid_amount"),
        F.count_if(payment).alias("payments"),
        F.max("changed").alias("last_change"),
    )
    paid, total = F.col("paid_amount"), F.col("total_amount")
    status = (
        F.when(~F.col("known"), "unknown_order").when(F.col("payments") == 0, "unpaid")
        .when(paid < total, "part_paid").when(paid == total, "paid").when(paid > total, "overpaid")
    )
    return orders.select("order_id", status.alias("status"), "total_amount", "paid_amount", "payments", "last_change")


def status_writer(out: str):
    """``foreachBatch`` body that stores changed entries, then the status of their orders. A repeated batch replaces its own rows."""
    write_entries, write_status = changelog_writer(f"{out}/entries"), changelog_writer(f"{out}/status")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_entries(batch, batch_id)
        entries = _read(spark, out, "entries")
        touched = spark.read.schema(ENTRY).parquet(f"{out}/entries/batch_id={batch_id}").select("order_id").distinct()
        write_status(order_status(entries.join(touched, "order_id", "left_semi")), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            for name, (schema, keys) in TABLES.items():
                compact_changelog(spark, f"{out}/{name}", schema, latest_merge(keys))

    return write


def _read(spark: SparkSession, out: str, name: str) -> DataFrame:
    schema, keys = TABLES[name]
    return read_latest(spark, f"{out}/{name}", schema, keys)


def live_order_status(spark: SparkSession, base: str, trigger: dict | None = None, **source_options) -> DataFrame:
    """Bring the stored status up to date with the topics and return it, one row per order.

    With a `trigger` such as ``{"processingTime": "1 minute"}`` the stream goes on until it is stopped.
    """
    out = job_dir(spark, base, "live_order_status")
    stream = newest_entries(envelope_stream(spark, base, **source_options)).writeStream.outputMode("update")
    stream = stream.foreachBatch(status_writer(out)).option("checkpointLocation", f"{out}/checkpoint")
    await_all([stream.trigger(**(trigger or {"availableNow": True})).start()])
    return _read(spark, out, "status")
