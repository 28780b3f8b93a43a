"""Stream sources and sinks shared by the streaming jobs.

Sources: the Kafka source when a broker is given, else a folder of Parquet files read as
a file stream (new files are picked up; seen files are remembered in the checkpoint).

Sinks:
- append Parquet (exactly once through the file sink's own log),
- a per-batch changelog for aggregations in update mode: each micro-batch replaces its
  own ``batch_id=<n>`` folder, so a retried batch overwrites rather than duplicates, and
  readers take the newest row per key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType, **options) -> DataFrame:
    """Stream a table of a tables folder: ``<base>/<name>.parquet``, a folder of files or a single file."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    if "://" in base:  # as a pattern, the path may name a folder or a file
        return reader.parquet(f"{base.rstrip('/')}/{name}[.]parquet")
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], **options) -> DataFrame:
    """The Kafka source over the given topics, from the earliest offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


# For streams of thousands of small micro-batches, whose time goes into their logs. Every entry looks through
# the log's folder for old entries, so these are dropped early. Spark's usual way of writing an entry starts
# a process on a local disk to look for links; this one renames a finished file as well, but without that.
MANY_BATCHES = {
    "spark.sql.streaming.fileSource.log.cleanupDelay": "30s",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "30s",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings while streams run; those that the session has set itself stay."""
    own = {key: value for key, value in settings.items() if key not in spark.conf.getAll}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in own:
            spark.conf.unset(key)


def start_all(starts: Iterable[Callable[[], StreamingQuery]]) -> list[StreamingQuery]:
    """Start queries one after the other; if one can't start, stop those that have."""
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            queries.append(start())
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; if any fails, stop the others at once and raise its error."""
    try:
        running = list(queries)
        while running:  # in turns, so that a query that goes on doesn't hide another's failure
            running = [q for q in running if not q.awaitTermination(1)]
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def drain(queries: list[StreamingQuery]) -> None:
    """Let running queries work off all input, in the order in which they feed each other, then stop them.

    If any of them fails, all are stopped and its error is raised.
    """
    try:
        for query in queries:
            query.processAllAvailable()
            for other in queries:
                if other.exception() is not None:
                    raise RuntimeError(f"stream {other.name or other.id} failed: {other.exception()}")
    finally:
        for query in queries:
            query.stop()


def start_parquet_append(
    df: DataFrame, path: str, checkpoint: str, name: str | None = None, trigger: dict | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def changelog_writer(path: str):
    """``foreachBatch`` body writing each micro-batch to its own folder, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_changelog(
    df: DataFrame, path: str, checkpoint: str, output_mode: str = "update", trigger: dict | None = None
) -> StreamingQuery:
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(changelog_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a changelog, with their ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of an update-mode changelog."""
    others = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    newest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return newest.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


COMPACT_EVERY = 20


FINISHED = T.StructType([T.StructField("through", T.LongType()), T.StructField("folder", T.StringType())])


def _finished(path: str) -> str:
    """A table with a row for each compacted snapshot, added once the snapshot is complete."""
    return f"{path.rstrip('/')}_compacted/finished"


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int | None, str | None]:
    """The last batch that a complete snapshot covers, and its folder; unfinished snapshots don't count."""
    newest = read_changelog(spark, _finished(path), FINISHED).agg(F.max(F.struct("through", "folder"))).first()[0]
    return (newest["through"], newest["folder"]) if newest else (None, None)


def _max_batch(df: DataFrame) -> int | None:
    return df.agg(F.max("batch_id")).first()[0]


def read_compacted(spark: SparkSession, path: str, schema: T.StructType, merge) -> DataFrame:
    """Merged rows of a changelog: ``merge`` over its newest compacted snapshot plus only the
    batch folders written after it (pruned by ``batch_id``). ``merge`` maps rows with a
    ``batch_id`` column to rows of ``schema``."""
    through, folder = _newest_snapshot(spark, path)
    changes = read_changelog(spark, path, schema)
    if through is None:
        return merge(changes)
    newest_snapshot = spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(through).cast("long"))
    return merge(newest_snapshot.unionByName(changes.where(F.col("batch_id") > through)))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key of an update-mode changelog (see ``read_compacted``)."""
    return read_compacted(spark, path, schema, lambda rows: latest_per_key(rows, keys))


def compact_changelog(
    spark: SparkSession, path: str, schema: T.StructType, merge, every: int = COMPACT_EVERY
) -> int | None:
    """Write a compacted snapshot once ``every`` batches have accumulated since the last one.

    The snapshot holds ``merge`` of everything through batch N and lands in a folder of its
    own beside the changelog. Only then is it entered as finished, so a snapshot that was cut
    off is never read; nothing is deleted, later reads just skip the batches it covers.
    Returns N when a snapshot was written.
    """
    through, earlier = _newest_snapshot(spark, path)
    last = _max_batch(read_changelog(spark, path, schema))
    if last is None or (through is not None and last - through < every) or (through is None and last + 1 < every):
        return None
    folder = f"{path.rstrip('/')}_compacted/through-{last}-{uuid.uuid4().hex}"
    # batches that arrive meanwhile stay out of it
    changes = read_changelog(spark, path, schema).where(F.col("batch_id") <= last)
    if through is not None:
        snapshot = spark.read.schema(schema).parquet(earlier).withColumn("batch_id", F.lit(through).cast("long"))
        changes = snapshot.unionByName(changes.where(F.col("batch_id") > through))
    merge(changes).write.parquet(folder)
    spark.createDataFrame([(last, folder)], FINISHED).coalesce(1).write.mode("append").parquet(_finished(path))
    return last


def latest_merge(keys: list[str]):
    """Merge for update-mode changelogs: the newest row per key."""
    return lambda rows: latest_per_key(rows, keys)
