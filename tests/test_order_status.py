"""The live payment status of orders, compared with plain Python over all messages."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.context import job_dir
from shoplake.functions.messages import encode_rows
from shoplake.operators.cleaning import money
from shoplake.plans import commerce
from shoplake.schemas import ENVELOPE
from shoplake.streaming import orders

T0 = dt.datetime(2025, 12, 1, 12)
KEPT = ["timestamp", "partition", "offset"]


def _expected(spark, base):
    newest = {}
    for entity, amount in (("orders", "total_amount"), ("payments", "amount")):
        rows = commerce.decoded(spark, base, entity, keep=KEPT).withColumn("amount", money(F.col(amount)))
        for r in rows.collect():
            payment = None if entity == "orders" else r.payment_id
            if r.order_id is not None and (entity == "orders" or payment is not None):
                entries = newest.setdefault(r.order_id, {})
                entries[payment] = max(entries.get(payment, ((T0.min,), None)), ((r.timestamp, r.partition, r.offset), r.amount), key=lambda x: x[0])
    out = {}
    for order_id, entries in newest.items():
        paid = sum((x[1] or Decimal(0) for k, x in entries.items() if k is not None), Decimal(0))
        n, total = sum(k is not None for k in entries), entries[None][1] if None in entries else None
        if None not in entries:
            status = "unknown_order"
        elif not n:
            status = "unpaid"
        else:
            status = None if total is None else "part_paid" if paid < total else "paid" if paid == total else "overpaid"
        out[order_id] = (status, total, paid, n, max(x[0][0] for x in entries.values()))
    return out


def _check(rows, expected):
    assert len(rows) == len(expected)
    assert {r.order_id: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_equals_plain_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    expected = _expected(spark, base)
    _check(orders.live_order_status(spark, base).collect(), expected)
    _check(orders.live_order_status(spark, base).collect(), expected)  # a restart changes nothing


def test_any_order_of_arrival_gives_the_same_status(spark, scratch_dir, monkeypatch):
    # made up: orders corrected once, payments in parts, some sent again or corrected, and one without an order
    sent = [("orders", (f"o{k}", "c", None, float(total))) for k in range(6) for total in (50, 10 * k)]
    sent += [("payments", (f"p{k}", f"o{k % 8}", None, amount, "card")) for k in range(14) for amount in (3.0, 10.0)]
    messages = [(entity, row, T0 + dt.timedelta(seconds=k // 2), k) for k, (entity, row) in enumerate(sent)]
    random.Random(5).shuffle(messages)
    fields = {"orders": "order_id string, customer_id string, order_date string, total_amount double",
              "payments": "payment_id string, order_id string, payment_date string, amount double, payment_method string"}
    monkeypatch.setattr(orders, "COMPACT_EVERY", 3)
    for start in range(0, len(messages), 10):
        for entity, columns in fields.items():
            own = [(*row, at, k) for e, row, at, k in messages[start:start + 10] if e == entity]
            rows = spark.createDataFrame(own, f"{columns}, timestamp timestamp, offset long")
            encoded = encode_rows(rows, entity, keep=["timestamp", "offset"]).withColumns({
                "key": F.lit(None).cast("binary"), "topic": F.lit(f"{entity}_topic"), "partition": F.lit(0), "timestampType": F.lit(0),
            })
            encoded.select(*ENVELOPE.fieldNames()).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic_messages.parquet")
        got = orders.live_order_status(spark, scratch_dir, maxFilesPerTrigger="1").collect()
        _check(got, _expected(spark, scratch_dir))
    assert {r.status for r in got} == {"unknown_order", "part_paid", "paid", "overpaid"}
    stored = spark.read.parquet(f"{job_dir(spark, scratch_dir, 'live_order_status')}/status")
    assert stored.select("batch_id").distinct().count() > 4
