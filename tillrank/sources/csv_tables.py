"""Lossless CSV I/O that preserves null vs. empty strings, quotes, line breaks and whitespace."""

import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV directory, encoding null as an empty field and an empty string as ``""``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed value."""
    # Spark reads any field equal to nullValue as null, quoted or not. A random sentinel that
    # appears in no file ensures that only unquoted empty fields become null.
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
