"""Helpers for reading a file stream and applying each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillrank.sources.shop import TABLE_SCHEMAS


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of a shop table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(input_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers at an interval such as '1 minute'.

    Without an interval, the query processes all available data and stops. On restart, Spark replays
    the uncommitted batch with the same rows and batch ID, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()
