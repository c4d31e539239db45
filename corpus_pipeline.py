"""Convert raw documents into packed training sequences in five resumable stages.

Each stage takes the Spark session, the documents output by the previous stage, and the corpus
directory, which contains the quality labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.llm.decontamination import decontaminate
from tillrank.llm.near_duplicates import MinMaxHashConfig, drop_near_duplicates
from tillrank.llm.packing import pack_documents
from tillrank.llm.quality import fit_quality_model
from tillrank.llm.repeats import remove_repeats
from tillrank.llm.tables import read_table
from tillrank.sources import files
from tillrank.sources.workspace import Workspace

INPUT_TABLES = ("documents", "labels", "benchmark")
# About fifty short words. Longer repeats are copied passages rather than common phrases.
MIN_REPEAT_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop the documents it rejects."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(corpus, labels).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (80% similarity of five-word shingles)."""
    return drop_near_duplicates(docs, MinMaxHashConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute ``n_chars``."""
    trimmed_df = remove_repeats(docs, MIN_REPEAT_BYTES)
    return trimmed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token ids, into 1024-token sequences."""
    return pack_documents(docs, window=1024)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage is written as Parquet under ``output`` (by default a new subdirectory of the shared
    directory) and read back by the next. A rerun on unchanged inputs reuses completed stages.
    """
    paths = [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES]
    workspace = Workspace(
        spark, output, [(path, files.signature(spark, path)) for path in paths]
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(name, stage, spark, docs, sf_dir)
    return docs
