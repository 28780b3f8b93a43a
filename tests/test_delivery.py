"""Landed against staged records, and messages under a new schema."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions.messages import decode_records, schema_id_of
from shoplake.plans import commerce, delivery, migration
from shoplake.schemas import staged_schema


def test_records_of_both_sides(spark):
    # Made-up payments: id, order, date, method, amount, file.
    g = lambda n: f"payments/payments_g{n}.csv"
    landed = [
        ("p1", "o", "2024-01-02", "PayPal", 0.1, g(3)), ("p1", "o", "2024-01-02", "PayPal", 0.1, g(3)),  # a repeat counts once
        ("p2", None, "02/01/2024", None, None, g(3)), ("p3", "o", None, "PayPal", 1e39, g(3)), ("p4", "o", "", "PayPal", 1.0, g(3)),
        ("old", "o", None, None, 2.0, g(2)), ("note", "o", None, None, 2.0, "payments/backup.csv"),
    ]
    staged = [
        ("p1", "o", (None, dt.date(2024, 1, 2)), 0.1, "PayPal"), ("p2", None, ("02/01/2024", None), None, None),
        ("p4", "o", (None, None), 1.0, "PayPal"),  # an empty date isn't a missing one
        ("old", "o", (None, None), 2.0, None), ("note", "o", (None, None), 2.0, None), (None, None, None, None, None),
    ]
    columns = "payment_id string, order_id string, payment_date string, payment_method string, amount double, source_file string"
    rows = delivery.compared_records(spark.createDataFrame(landed, columns), spark.createDataFrame(staged, staged_schema("payments")), "payments", 3)
    got = {(r.payment_id, r.payment_date): (r.wanted, r.rejected, r.known, r.staged) for r in rows.collect()}
    assert got == {
        ("p1", "2024-01-02"): (True, False, True, True), ("p2", "02/01/2024"): (True, False, True, True), ("p3", None): (True, True, True, False),
        ("p4", ""): (True, False, True, False), ("p4", None): (False, False, False, True),
        ("old", None): (False, False, True, True), ("note", None): (False, False, True, True),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_adds_up_and_writes_what_is_missing(spark, data_dir, scratch_dir, folder):
    report = delivery.delivery_audit(spark, f"{data_dir}/{folder}", resend=f"{scratch_dir}/resend").collect()
    assert [r.entity for r in report] == ["customers", "products", "orders", "payments"]
    assert all(r.landed == r.rejected + r.delivered + r.missing for r in report)
    sent = {r.topic: r["count"] for r in spark.read.parquet(f"{scratch_dir}/resend").groupBy("topic").count().collect()} if any(r.missing for r in report) else {}
    assert sent == {f"{r.entity}_topic": r.missing for r in report if r.missing}


def test_migrated_messages_hold_the_same_records(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    new = migration.migrate_topic_schema(spark, base)
    fields = dict(migration.PAYMENTS_NEXT)
    read = decode_records(new, migration.PAYMENTS_NEXT, keep=migration.PLACE).withColumn("amount", F.col("amount").cast("float"))
    columns = [x for x in fields if x != "currency"]
    old = commerce.decoded(spark, base, "payments", keep=migration.PLACE).where("decode_error is null").select(*migration.PLACE, *columns)
    assert read.where("decode_error is not null or currency is not null").isEmpty()
    read = read.select(*migration.PLACE, *columns)
    assert read.count() == old.count() > 0 and read.exceptAll(old).isEmpty()
    assert [r[0] for r in new.select(schema_id_of(F.col("value"))).distinct().collect()] == [3]
    messages = commerce.topic_messages(spark, base).where("topic = 'payments_topic'")
    rejects = migration.migration_rejects(spark, base)
    assert rejects.count() == messages.count() - new.count() > 0 and rejects.where("reason is null").isEmpty()


def test_schemas_are_arguments(spark):
    encode = lambda rows, fields, k: migration.encode_records(rows, fields, k, keep=[]).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(k).cast("long").alias("offset"), "value")
    one, two = [("id", "string")], [("id", "opt_string"), ("size", "float")]
    rows = encode(spark.createDataFrame([("x",)], "id string"), one, 1).union(encode(spark.createDataFrame([(None, 2.5)], "id string, size double"), two, 2))
    rows = rows.union(encode(spark.createDataFrame([("y",)], "id string"), one, 9))
    got = migration.migrate_messages(rows, {1: one, 2: two}, [("size", "double"), ("id", "string")], 4, {"size": 1.5})
    reasons = {r.offset: r.reason for r in got.collect()}
    assert reasons == {1: None, 2: "required field id is null", 9: "unknown_schema"}
    kept = decode_records(got.where("reason is null"), [("size", "double"), ("id", "string")]).collect()
    assert [(r.size, r.id) for r in kept] == [(1.5, "x")]
