"""Merge the small files of closed daily indices while the index stream keeps writing.

The stream's files are never touched. A merge writes an index's documents into few large files beside them, then adds an
entry to the list of merges: the index, the small files that it stands for, and the folder of the large ones. Readers take
the newest entry of each index and, of the stream's files, those that no such entry names. So they see each document
once before, during and after a merge, and a merge that fails is in no entry. Late documents are in new small files,
which the next merge takes up.

Small files that an entry names may be deleted once nobody reads by an older list; this module deletes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import job_dir, read_table
from shoplake.operators import telemetry
from shoplake.streaming.sinks import await_all
from shoplake.streaming.telemetry import INDEX_SCHEMA, start_index_stream

FILE_BYTES = 128 << 20
STILL_OPEN = dt.timedelta(hours=48)  # after the end of its day, in which an index still gets documents
ENTRY = "index_name string, version int, folder string, replaced array<string>"


@dataclass
class Index:
    """What holds an index's documents now: files of the stream, and the newest merge if there is one."""

    small: list[str]
    version: int = 0
    folder: str | None = None
    replaced: tuple[str, ...] = ()


def current_indices(spark: SparkSession, root: str) -> dict[str, Index]:
    """The indices below `root` by name. Like any file listing of Spark, the names of their files pass through the driver."""
    try:
        entries = spark.read.schema(ENTRY).parquet(f"{root}/merges")
        # if two runs made the same version, the first folder by name counts; each entry is complete in itself
        newest = entries.groupBy("index_name").agg(F.min_by(F.struct("version", "folder", "replaced"), F.struct(-F.col("version"), "folder")).alias("x"))
        found = {r.index_name: Index([], r.x.version, r.x.folder, tuple(r.x.replaced)) for r in newest.collect()}
    except AnalysisException:  # no merge yet
        found = {}
    merged = {x for index in found.values() for x in index.replaced}
    for file in map(unquote, spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/indices").inputFiles()):
        if file not in merged:
            name = unquote(file.rsplit("/", 2)[1].removeprefix("index_name="))
            found.setdefault(name, Index([])).small.append(file)
    return found


def read_indices(spark: SparkSession, root: str, indices: dict[str, Index] | None = None) -> DataFrame:
    """All documents of the given indices (by default of all), each once, with the `file` that holds it and its `file_bytes`."""
    indices = current_indices(spark, root) if indices is None else indices
    rows = None
    small = [file for x in indices.values() for file in x.small]
    large = [x.folder for x in indices.values() if x.folder]
    for paths, base in ((small, f"{root}/indices"), (large, f"{root}/merged")):
        if paths:
            part = spark.read.schema(INDEX_SCHEMA).option("basePath", base).parquet(*paths)
            part = part.select(*telemetry.INDEX_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_bytes"))
            rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        rows = spark.createDataFrame([], INDEX_SCHEMA).select(*telemetry.INDEX_COLUMNS, F.lit("").alias("file"), F.lit(0).cast("long").alias("file_bytes"))
    return rows


def merge_indices(spark: SparkSession, root: str, names: set[str], file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of these indices where the stream has added any since the last merge."""
    indices = {name: x for name, x in current_indices(spark, root).items() if name in names and x.small}
    if not indices:
        return
    rows = read_indices(spark, root, indices)
    sizes = rows.groupBy("index_name", "file").agg(F.max("file_bytes").alias("size")).groupBy("index_name").agg(F.sum("size").alias("size")).collect()  # a row for each index
    # half as many files as the size allows, since merged ones are often smaller
    parts = {x.index_name: max(1, x.size // (2 * file_bytes)) for x in sizes}
    shares = spark.createDataFrame(list(parts.items()), "index_name string, parts long")
    spot = F.pmod(F.xxhash64("topic", "partition", "offset"), F.col("parts"))
    run = f"{root}/merged/run={uuid.uuid4().hex}"
    placed = rows.drop("file", "file_bytes").join(F.broadcast(shares), "index_name").withColumn("spot", spot)
    placed.repartition(sum(parts.values()), "index_name", "spot").drop("parts", "spot").write.partitionBy("index_name").parquet(run)
    entries = [(name, x.version + 1, f"{run}/index_name={name}", [*x.replaced, *x.small]) for name, x in indices.items()]
    _enter(spark, root, entries)


def _enter(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Make finished merges known, all at once: the list gets a single new file."""
    spark.createDataFrame(entries, ENTRY).coalesce(1).write.mode("append").parquet(f"{root}/merges")


def closed_indices(names: Iterable[str], latest: dt.datetime) -> set[str]:
    """Those whose UTC day, which their name ends with, was over more than STILL_OPEN before `latest`."""
    return {x for x in names if latest - dt.datetime.strptime(x[-10:] + "+0000", "%Y.%m.%d%z") > dt.timedelta(days=1) + STILL_OPEN}


def compact_indices(spark: SparkSession, base: str) -> DataFrame:
    """File new telemetry in its daily indices, merge the closed ones, and count the documents and files of each."""
    root = job_dir(spark, base, "compact_indices")
    await_all([start_index_stream(spark, base, root)])
    latest = read_table(spark, base, "telemetry_messages").agg(F.unix_micros(F.max("timestamp"))).first()[0]
    arrived = dt.datetime.fromtimestamp((latest or 0) / 1e6, dt.UTC)
    closed = closed_indices(current_indices(spark, root), arrived)
    merge_indices(spark, root, closed)
    counts = read_indices(spark, root).groupBy("index_name", "file").count()
    return counts.groupBy("index_name").agg(F.sum("count").alias("documents"), F.count("file").alias("files")).select(
        "index_name", F.col("index_name").isin(sorted(closed)).alias("closed"), "documents", "files"
    )
