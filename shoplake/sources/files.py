"""Raw landed files: exposition pages fetched from an exporter, and CSV generations by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.landed import generation_of


def read_scrape_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed exposition file: ``scrape_id``, fetch time ``ts`` and ``body``.

    Each file is read whole (``wholetext``) by one task; the id is a hash of the file path,
    so re-reading the folder gives the same ids. The fetch time is the file's modification time.
    """
    pages = spark.read.text(folder, wholetext=True)
    meta = F.col("_metadata")
    return pages.select(
        F.xxhash64(meta.getField("file_path")).alias("scrape_id"),
        meta.getField("file_modification_time").alias("ts"),
        F.col("value").alias("body"),
    )


def latest_generation_file(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The newest ``<entity>_g<N>.csv`` file in a folder, by number; other files are ignored.

    Lists the folder with the binary-file source without reading file contents. Fails when
    no file carries a generation number.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"{entity}_g*.csv").load(folder)
    files = listing.select(F.col("path"), generation_of(F.col("path")).alias("generation")).where(
        F.col("generation").isNotNull()
    )
    newest = files.agg(F.max_by("path", "generation").alias("path"), F.max("generation").alias("generation"))
    g = F.col("generation")
    return newest.select(
        F.when(g.isNull(), F.raise_error(F.lit(f"no {entity}_g<N>.csv file in {folder}"))).otherwise(F.col("path")).alias("path"),
        g.cast("int").alias("generation"),
    )
