"""Helpers for reading corpus tables and for checkpointing and joining intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.session import materialize, ensure_min_partitions

BROADCAST_ROWS = 200_000
BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_texts(texts_df: DataFrame) -> DataFrame:
    """Repartition large rows across all task slots and cap Arrow batches at ``BATCH_BYTES``.

    With Spark's default limit of 64 MB, each task can hold several buffers of that size off-heap.
    The limit is a session setting and is not restored afterwards; it does not affect results.
    """
    texts_df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    return ensure_min_partitions(texts_df)


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files.

    Spark would otherwise keep them until the next garbage collection, by which time several
    copies of a corpus may have accumulated on the executors' disks.
    """
    materialized_df = materialize(table)
    table._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Prepare a materialized DataFrame of small rows for a join on potentially skewed keys.

    Broadcasts it if it has at most ``BROADCAST_ROWS`` rows. Otherwise adds a rebalance hint so
    that Spark can split skewed partitions.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df.hint("rebalance")
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_df`` on ``doc_id``, preserving all columns."""
    ids_df = broadcast_if_small(
        checkpoint(excluded_df.select(F.col("doc_id").alias("unwanted")))
    )
    return documents.join(
        ids_df, documents["doc_id"] == ids_df["unwanted"], "left_anti"
    )
