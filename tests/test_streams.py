import datetime as dt
import os
from pyspark.sql import functions as F

from shoplake.functions.messages import encode_rows
from shoplake.schemas import ENVELOPE
from shoplake.streaming import telemetry as streams

T0 = dt.datetime(2025, 12, 1, 12, 0, 0)


def envelope(spark, orders, offset0=0):
    df = spark.createDataFrame(orders, "order_id string, customer_id string, order_date string, total_amount double")
    enc = encode_rows(df.withColumn("n", F.monotonically_increasing_id()), "orders", keep=["n"])
    return enc.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit("orders_topic").alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("n") + offset0).alias("offset"),
        F.lit(T0).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*ENVELOPE.fieldNames())


def write_events(spark, folder, rows):
    schema = "event_id long, ts timestamp, name string, metric_type string, value double, sample_rate double"
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/statsd_events.parquet")


def test_changelog_compaction_keeps_the_newest_rows(spark, scratch_dir):
    from pyspark.sql import types as T

    from shoplake.streaming.sinks import compact_changelog, latest_merge, latest_per_key, read_changelog, read_latest

    path = f"{scratch_dir}/changelog"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])

    def write_batch(batch_id, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/batch_id={batch_id}")

    for b in range(5):
        write_batch(b, [("a", b), (f"only{b}", b)] + ([("b", 10 * b)] if b % 2 == 0 else []))
    assert compact_changelog(spark, path, schema, latest_merge(["k"]), every=10) is None
    assert compact_changelog(spark, path, schema, latest_merge(["k"]), every=3) == 4
    assert compact_changelog(spark, path, schema, latest_merge(["k"]), every=3) is None
    write_batch(5, [("a", 50)])
    write_batch(6, [("c", 60)])
    expected = sorted(latest_per_key(read_changelog(spark, path, schema), ["k"]).collect())
    assert sorted(read_latest(spark, path, schema, ["k"]).collect()) == expected
    assert dict((r.k, r.v) for r in expected)["a"] == 50 and dict((r.k, r.v) for r in expected)["b"] == 40


def test_an_unfinished_snapshot_is_ignored(spark, scratch_dir):
    from pyspark.sql import types as T

    from shoplake.streaming.sinks import compact_changelog, latest_merge, read_latest

    path = f"{scratch_dir}/changelog"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    for b in range(6):
        spark.createDataFrame([(f"k{b}", b)], schema).write.parquet(f"{path}/batch_id={b}")
    # As a compaction leaves it that is cut off before its snapshot is entered as finished.
    spark.createDataFrame([("k0", 0)], schema).write.parquet(f"{path}_compacted/through-5-cut-off")
    assert read_latest(spark, path, schema, ["k"]).count() == 6
    assert compact_changelog(spark, path, schema, latest_merge(["k"]), every=3) == 5
    assert read_latest(spark, path, schema, ["k"]).count() == 6


def test_partial_sum_compaction(spark, scratch_dir):
    from pyspark.sql import types as T

    from shoplake.streaming.sinks import compact_changelog, read_compacted

    path = f"{scratch_dir}/partials"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("hi", T.DoubleType())])

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").cast("long").alias("n"), F.max("hi").alias("hi"))

    for b in range(6):
        spark.createDataFrame([("a", 1, float(b)), ("b", 2, 1.0)], schema).write.parquet(f"{path}/batch_id={b}")
        if b == 3:
            assert compact_changelog(spark, path, schema, merge, every=2) == 3
    got = {r.k: (r.n, r.hi) for r in read_compacted(spark, path, schema, merge).collect()}
    assert got == {"a": (6, 5.0), "b": (12, 1.0)}


def test_snapshot_stream_equals_batch_snapshots(spark, data_dir):
    import json

    from shoplake.plans import telemetry

    base = f"{data_dir}/sf0.01"
    batch = {r.scrape_id: json.loads(r.snapshot) for r in telemetry.metric_snapshot_json(spark, base).collect()}
    messages = streams.metric_snapshot_stream(spark, base, trigger={"availableNow": True}).collect()
    assert len(messages) == len(batch)
    assert all(m.topic == "statsd-metrics" and m.key is None for m in messages)
    assert {m.scrape_id: json.loads(m.value) for m in messages} == batch
    again = streams.metric_snapshot_stream(spark, base, trigger={"availableNow": True}).count()
    assert again == len(batch)  # a restart resends nothing
