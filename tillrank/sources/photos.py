"""Load a directory of photo files as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.sources import files


def read_photos(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read each file's relative ``path``, ``modified_at`` and ``content``."""
    files_df = spark.read.format("binaryFile").load(input_dir, recursiveFileLookup=True)
    relative_path_start = len(f"{files.qualify_path(spark, input_dir)}/") + 1
    return files_df.select(
        F.substr("path", F.lit(relative_path_start)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
