"""Parse the CSV purchase feed into typed purchases and rejected lines with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, DATE_COL
from tillrank.session import materialize

LINE_KEY = ["file_name", "line_no"]
FIELDS = [DATE_COL, CUSTOMER_COL, ARTICLE_COL, "price", "sales_channel_id"]
PADDING_CHARS = " \t\r"

# Regex that each typed field must match before it is cast.
FIELD_PATTERNS = {
    DATE_COL: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    ARTICLE_COL: r"[0-9]{1,18}",
    "price": r"-?[0-9]+(\.[0-9]+)?",
    "sales_channel_id": r"[0-9]{1,2}",
}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of CSV files as feed rows: file_name, line_no, written_at and line.

    Large files are read in splits. A line's number is its position within its split plus the
    number of lines in the preceding splits.
    """
    lines_df = materialize(
        spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    split_offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("size").over(cumulative_window) - F.col("last_serial")
        )
    )
    return lines_df.join(split_offsets_df, ["file_name", "split"]).select(
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "written_at",
        "line",
    )


def _parse_field(field: str, data_type: str) -> Column:
    raw_col = F.col(field)
    return F.when(
        raw_col.rlike(rf"\A{FIELD_PATTERNS[field]}\z"), raw_col.try_cast(data_type)
    )


def parse_lines(feed_df: DataFrame) -> DataFrame:
    """Deduplicate and parse feed lines, adding a ``status`` and five typed fields.

    The fields are null unless the status is 'ok'. Headers and empty lines are skipped. A
    malformed price becomes null and does not cause the line to be rejected.
    """
    parts = F.split("line", ",", len(FIELDS) + 1)
    status = (
        F.when(F.size("parts") != len(FIELDS), "bad_shape")
        .when(F.isnull(DATE_COL), "bad_date")
        .when(F.col(CUSTOMER_COL) == "", "bad_customer")
        .when(F.isnull(ARTICLE_COL), "bad_article")
        .when(F.isnull("sales_channel_id"), "bad_channel")
        .otherwise("ok")
    )
    types = {
        DATE_COL: "date",
        ARTICLE_COL: "bigint",
        "price": "double",
        "sales_channel_id": "int",
    }
    return (
        feed_df.filter((F.col("line_no") != 1) & (F.col("line") != ""))
        .dropDuplicates(LINE_KEY)
        .withColumn("parts", parts)
        .withColumns(
            {
                f: F.btrim(F.get("parts", i), F.lit(PADDING_CHARS))
                for i, f in enumerate(FIELDS)
            }
        )
        .withColumns(
            {
                field: _parse_field(field, data_type)
                for field, data_type in types.items()
            }
        )
        .withColumn("status", status)
        .withColumns(
            {field: F.when(F.col("status") == "ok", F.col(field)) for field in FIELDS}
        )
        .drop("parts")
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid purchases with their source file and line number."""
    return parsed_df.filter(F.col("status") == "ok").select(
        *LINE_KEY, "written_at", *FIELDS
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and rejection reason."""
    return parsed_df.filter(F.col("status") != "ok").select(
        *LINE_KEY, "written_at", "status", "line"
    )
