"""Session-level helpers: where tables live and where jobs keep their own output.

Jobs that write (staging tables, stream checkpoints, star tables) put their files under
the folder named by the session's ``spark.checkpoint.dir``, which on a cluster is a shared
file system every executor can reach. Only a local-mode session without that setting
gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst prunes its columns and pushes filters into it."""
    return spark.read.parquet(table_path(base, name))


def require_columns(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fail early, with a readable message, when an input lacks required columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def shared_dir(spark: SparkSession) -> str:
    """Root folder for the output a job keeps between runs (staging, checkpoints, stores).

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local-mode
    session with neither gets one scratch folder per application; on a cluster the
    setting is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shoplake jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_SCRATCH:
        root = tempfile.mkdtemp(prefix="shoplake-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        _LOCAL_SCRATCH[app] = root
    return _LOCAL_SCRATCH[app]


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so runs over different inputs never share state."""
    located = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(located.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for one job's output over one input location."""
    return "/".join([shared_dir(spark), "jobs", source_tag(source), *parts])


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write rows that a job reads several times to a new folder, and read them from there.

    Costly columns are then computed once, and a lost executor costs only the tasks it had.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy per-row work.

    A small input that lands in fewer partitions than the cluster has cores is
    round-robin repartitioned; a large multi-file input already has enough partitions
    and is returned unchanged, so no shuffle is added at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the plan as it is
        return df
    if partitions * 2 <= cores:
        return df.repartition(cores)
    return df
