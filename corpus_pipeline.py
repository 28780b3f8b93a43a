"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes the session, the documents that the stage before it kept, and the folder of tables.
All but the last return documents with the columns they came with.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplake.context import read_table
from shoplake.llm import contamination, near_duplicates, packing, repeats, toxicity
from shoplake.llm.storage import stored
from shoplake.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't take for toxic."""
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")), "__toxicity")
    return scored.filter(scored["__toxicity"] < toxicity.THRESHOLD).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that earlier ones have."""
    return repeats.cut_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = contamination.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"), name="__found")
    return found.filter(~contamination.is_contaminated("__found")).drop("__found")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
