"""Streaming jobs over StatsD events, metrics pages and JSON telemetry topics.

Each job is a checkpointed query. Windowed and per-series aggregations run in update
mode, with state bounded by a watermark where lateness has a limit; their rows land
in a per-batch changelog (a retried batch replaces its own folder) and readers take the
newest row per key. Deduplication keeps state only within its watermark.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.context import job_dir, read_table, spread
from shoplake.operators import exposition, statsd, telemetry
from shoplake.streaming.sinks import (
    await_all,
    compact_changelog,
    latest_merge,
    read_changelog,
    read_compacted,
    read_latest,
    start_changelog,
    start_parquet_append,
    table_stream,
)

STATSD_LATENESS = "6 hours"
HOST_METRIC_LATENESS = "48 hours"
SNAPSHOT_TOPIC = "statsd-metrics"
SNAPSHOT_TRIGGER = {"processingTime": "20 seconds"}


def _schema_of(spark: SparkSession, base: str, name: str) -> T.StructType:
    return read_table(spark, base, name).schema


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    return table_stream(spark, base, name, _schema_of(spark, base, name))


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return statsd.load_rules(read_table(spark, base, "statsd_rules"))


def _run(query) -> None:
    await_all([query])


def counter_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Scaled counter increments per one-minute event-time window and series.

    The stream aggregates per (minute, raw StatsD name): no regular expression runs per
    event, and state is kept per open window until the watermark (latest ts minus six
    hours) passes it, so events up to six hours late still count. Names are then mapped
    to series once per compacted row, and raw names of the same series are added up.
    """
    out = job_dir(spark, base, "counter_rate_per_minute")
    events = _stream(spark, base, "statsd_events")
    counters = events.where((F.col("metric_type") == "c") & ~F.isnan("value"))
    windowed = (
        counters.withWatermark("ts", STATSD_LATENESS)
        .groupBy(F.window("ts", "1 minute").alias("w"), "name")
        .agg(F.sum(statsd.scaled_increment()).alias("increments"), F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "name", "increments", "events")
    )
    _run(start_changelog(windowed, f"{out}/changelog", f"{out}/checkpoint"))
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("name", T.StringType()),
            T.StructField("increments", T.DoubleType()),
            T.StructField("events", T.LongType()),
        ]
    )
    compact_changelog(spark, f"{out}/changelog", schema, latest_merge(["window_start", "name"]))
    per_name = read_latest(spark, f"{out}/changelog", schema, ["window_start", "name"])
    mapped = statsd.map_names(per_name.withColumn("metric_type", F.lit("c")), _rules(spark, base))
    return mapped.groupBy("window_start", F.col("_name").alias("name"), F.col("_labels").alias("labels")).agg(
        F.sum("increments").alias("increments"), F.sum("events").cast("long").alias("events")
    )


def gauge_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Latest value of each gauge series, kept as state per raw StatsD name across micro-batches.

    A late event with an older ts never replaces a newer value. Raw names are mapped to
    series once per compacted row; the latest of a series' raw names wins.
    """
    out = job_dir(spark, base, "gauge_latest_stream")
    events = _stream(spark, base, "statsd_events").where(F.col("metric_type") == "g")
    latest = events.groupBy("name").agg(
        F.max_by(F.struct("value", "ts", "event_id"), F.struct("ts", "event_id")).alias("latest"),
        F.count(F.lit(1)).alias("events"),
    )
    _run(start_changelog(latest, f"{out}/changelog", f"{out}/checkpoint"))
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField(
                "latest",
                T.StructType(
                    [
                        T.StructField("value", T.DoubleType()),
                        T.StructField("ts", T.TimestampType()),
                        T.StructField("event_id", T.LongType()),
                    ]
                ),
            ),
            T.StructField("events", T.LongType()),
        ]
    )
    compact_changelog(spark, f"{out}/changelog", schema, latest_merge(["name"]))
    per_name = read_latest(spark, f"{out}/changelog", schema, ["name"])
    mapped = statsd.map_names(per_name.withColumn("metric_type", F.lit("g")), _rules(spark, base))
    series = mapped.groupBy(F.col("_name").alias("name"), F.col("_labels").alias("labels")).agg(
        F.max_by("latest", F.struct(F.col("latest.ts"), F.col("latest.event_id"))).alias("_l"),
        F.sum("events").cast("long").alias("events"),
    )
    return series.select("name", "labels", "_l.value", "_l.ts", "events")


def dedup_statsd_events(spark: SparkSession, base: str) -> DataFrame:
    """Events with repeated deliveries dropped; duplicates are remembered for six hours of event time."""
    out = job_dir(spark, base, "dedup_statsd_events")
    events = _stream(spark, base, "statsd_events")
    once = events.withWatermark("ts", STATSD_LATENESS).dropDuplicatesWithinWatermark(["event_id"])
    _run(start_parquet_append(once, f"{out}/events", f"{out}/checkpoint"))
    return spark.read.schema(_schema_of(spark, base, "statsd_events")).parquet(f"{out}/events")


def dedup_telemetry_stream(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry messages with repeated deliveries (same topic, partition, offset) dropped."""
    out = job_dir(spark, base, "dedup_telemetry_stream")
    messages = _stream(spark, base, "telemetry_messages")
    once = messages.withWatermark("timestamp", HOST_METRIC_LATENESS).dropDuplicatesWithinWatermark(
        ["topic", "partition", "offset"]
    )
    _run(start_parquet_append(once.select("topic", "partition", "offset", "timestamp", "value"), f"{out}/messages", f"{out}/checkpoint"))
    schema = T.StructType([f for f in _schema_of(spark, base, "telemetry_messages").fields])
    return spark.read.schema(schema).parquet(f"{out}/messages").select("topic", "partition", "offset", "timestamp", "value")


INDEX_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("index_time", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("metricset", T.StringType()),
        T.StructField("message_error", T.BooleanType()),
        T.StructField("doc", T.StringType()),
        T.StructField("index_name", T.StringType()),
    ]
)


def start_index_stream(spark: SparkSession, base: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to file the three telemetry topics below `out`, partitioned by daily index name."""
    rows = telemetry.index_rows(telemetry.json_topic_scan(_stream(spark, base, "telemetry_messages")))
    return start_parquet_append(rows, f"{out}/indices", f"{out}/checkpoint", trigger=trigger, partition_by=["index_name"])


def telemetry_index_stream(spark: SparkSession, base: str) -> DataFrame:
    """The three telemetry topics in one query, written partitioned by daily index name."""
    out = job_dir(spark, base, "telemetry_index_stream")
    _run(start_index_stream(spark, base, out))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/indices").select(*telemetry.INDEX_COLUMNS)


def host_cpu_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Host CPU load per one-minute event-time window, each delivery counted once.

    Deliveries are deduplicated in the stream with state bounded by a 48-hour watermark
    on event time. Each micro-batch then adds its partial sums per (host, minute) to a
    changelog; the result merges the partials, which is exact for count, sum and max.
    """
    out = job_dir(spark, base, "host_cpu_per_minute")
    scanned = telemetry.json_topic_scan(_stream(spark, base, "telemetry_messages"))
    samples = telemetry.cpu_samples(telemetry.expand_json_message(scanned))
    once = samples.withWatermark("event_ts", HOST_METRIC_LATENESS).dropDuplicatesWithinWatermark(
        ["topic", "partition", "offset"]
    )

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("host", F.date_trunc("minute", "event_ts").alias("window_start")).agg(
            F.count(F.lit(1)).alias("samples"), F.sum("pct").alias("pct_sum"), F.max("pct").alias("max_pct")
        )
        partial.write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}")

    query = (
        once.select("host", "event_ts", "pct", "topic", "partition", "offset")
        .writeStream.outputMode("append")
        .foreachBatch(write_partials)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    schema = T.StructType(
        [
            T.StructField("host", T.StringType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("samples", T.LongType()),
            T.StructField("pct_sum", T.DoubleType()),
            T.StructField("max_pct", T.DoubleType()),
        ]
    )
    def merge_partials(rows: DataFrame) -> DataFrame:
        return rows.groupBy("host", "window_start").agg(
            F.sum("samples").cast("long").alias("samples"), F.sum("pct_sum").alias("pct_sum"), F.max("max_pct").alias("max_pct")
        )

    compact_changelog(spark, f"{out}/partials", schema, merge_partials)
    merged = read_compacted(spark, f"{out}/partials", schema, merge_partials)
    return merged.select(
        "host", "window_start", "samples", (F.col("pct_sum") / F.col("samples")).alias("avg_pct"), "max_pct"
    )


def metric_snapshot_stream(spark: SparkSession, base: str, trigger: dict | None = None) -> DataFrame:
    """One snapshot message per landed scrape on the statsd-metrics topic.

    Runs every 20 seconds by default. Each micro-batch replaces its own output folder, so
    a retried batch resends nothing twice; the checkpoint makes a restart resend nothing.
    """
    out = job_dir(spark, base, "metric_snapshot_stream")
    scrapes = _stream(spark, base, "metric_scrapes")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds both the parsed lines and the list of scrapes: read it once.
        pages = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
        lines = exposition.scrape_lines(pages)
        by_name = exposition.metrics_by_name(exposition.metric_samples(lines))
        snaps = exposition.snapshots(pages, by_name)
        messages = snaps.select(
            "scrape_id",
            F.lit(SNAPSHOT_TOPIC).alias("topic"),
            F.lit(None).cast("binary").alias("key"),
            F.col("snapshot").alias("value"),
        )
        try:
            messages.write.mode("overwrite").parquet(f"{out}/messages/batch_id={batch_id}")
        finally:
            pages.unpersist()

    query = (
        scrapes.writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**(trigger or SNAPSHOT_TRIGGER))
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"snapshot stream failed: {query.exception()}")
    schema = T.StructType(
        [
            T.StructField("scrape_id", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.StringType()),
        ]
    )
    return read_changelog(spark, f"{out}/messages", schema).drop("batch_id")


MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def scrapes_to_index(spark: SparkSession, base: str) -> DataFrame:
    """Metrics pages sent as snapshots to the statsd-metrics topic, and the topic's documents filed in daily indices.

    Returns, per index, its documents, those without samples, and the samples in all of them. The first stream writes
    the topic's folder, the second reads it. The file sink's log tells which files are complete, and each stream has its
    own checkpoint, so each message is sent and filed once, wherever a run was cut off.
    """
    out = job_dir(spark, base, "scrapes_to_index")
    pages = exposition.page_snapshots(_stream(spark, base, "metric_scrapes").select("scrape_id", "ts", "body"))
    messages = pages.select(
        F.lit(SNAPSHOT_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("scrape_id").alias("offset"),
        F.col("ts").alias("timestamp"), F.col("snapshot").alias("value"),
    )
    _run(start_parquet_append(messages, f"{out}/topic", f"{out}/checkpoints/send"))
    sent = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{out}/topic")
    filed = telemetry.index_rows(telemetry.json_topic_scan(sent))
    _run(start_parquet_append(filed, f"{out}/indices", f"{out}/checkpoints/file", partition_by=["index_name"]))
    metrics = F.map_values(F.from_json("doc", "map<string,array<string>>"))
    samples = F.aggregate(metrics, F.lit(0).cast("long"), lambda n, own: n + F.size(own))
    indices = spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/indices")
    return indices.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("doc") == "{}").alias("empty_documents"), F.sum(samples).alias("samples")
    )
