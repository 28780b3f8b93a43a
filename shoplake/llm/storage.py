"""Files that tasks write to and read from the shared folder of the cluster.

Spark's own writers make tables; these helpers are for file formats that Spark has no writer for.
They take any address that `pyarrow.fs` knows (a local path, file://, hdfs://, s3:// and so on).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shoplake.context import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder for one run, below the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as a table in the shared folder and read from there: work done once, however executors fare."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def put(address: str, parts: Iterable[bytes]) -> None:
    """Write a file that appears whole or not at all, so a repeated task replaces it by its equal."""
    files, path = fs.FileSystem.from_uri(address)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    task = TaskContext.get()
    draft = f"{path}.{task.taskAttemptId() if task else 0}.draft"
    with files.open_output_stream(draft, compression=None) as out:
        for part in parts:
            out.write(part)
    files.move(draft, path)


def opened(address: str):
    """The file as a stream of bytes."""
    files, path = fs.FileSystem.from_uri(address)
    return files.open_input_stream(path, compression=None)


def read_blocks(addresses: list[str]) -> Iterator[pa.Table]:
    """The tables of some Parquet files that Spark has stored, one at a time."""
    for address in addresses:
        files, path = fs.FileSystem.from_uri(address)
        yield pq.read_table(path, filesystem=files, partitioning=None)
