"""Jobs that ingest CSV files into typed tables and incrementally update the purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.columns import DATE_COL, PAIR_KEY
from tillrank.functions.scalars import time_decay, utc_date
from tillrank.operators.periods import filter_complete_purchases
from tillrank.operators.quality import profile_columns
from tillrank.operators.recall import REPURCHASE_DECAY
from tillrank.session import materialize
from tillrank.sources import feed, files
from tillrank.sources.csv_tables import read_csv, write_csv
from tillrank.sources.photos import read_photos
from tillrank.sources.running_table import IncrementalTable
from tillrank.sources.shop import TABLE_SCHEMAS, ShopDataset
from tillrank.sources.workspace import Workspace

DIMENSION_TABLES = ("articles", "shoppers")
HISTORY_SCHEMA = "customer_id string, article_id bigint, units bigint, first_date date, last_date date"
LEDGER_SCHEMA = (
    "file_name string, line_no bigint, written_at timestamp, batch bigint, "
    "t_dat date, customer_id string, article_id bigint"
)


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse feed lines and materialize them for reuse, keeping raw text only for rejected lines."""
    rejected_text = F.when(F.col("status") != "ok", F.col("line"))
    return materialize(feed.parse_lines(lines).withColumn("line", rejected_text))


def ingest_purchase_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the purchase feed into a typed table, quarantining malformed lines.

    Returns every data line with its status, and with its typed fields if it was accepted.
    """
    parsed = _parse_and_materialize(ShopDataset(spark, data_dir)["purchase_feed"])
    workspace = Workspace(spark, output_dir)
    workspace.write_all(
        accepted_purchases=feed.accepted(parsed), quarantine=feed.rejected(parsed)
    )
    return parsed.select(*feed.LINE_KEY, "status", *feed.FIELDS)


def export_dimensions(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Export the article and customer tables as CSV directories that round-trip losslessly."""
    for table in DIMENSION_TABLES:
        write_csv(ShopDataset(spark, data_dir)[table], f"{csv_dir}/{table}.csv")


def load_dimensions(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``articles.csv`` and ``shoppers.csv`` into typed tables and profile each column."""
    workspace = Workspace(spark, output_dir)

    def load_table(table: str) -> DataFrame:
        df = read_csv(spark, f"{csv_dir}/{table}.csv", TABLE_SCHEMAS[table])
        return workspace.write(f"{table}.parquet", df)

    profile = profile_columns({table: load_table(table) for table in DIMENSION_TABLES})
    return profile.select(
        "table_name", "column_name", "n_rows", "n_null", "n_distinct", "n_chars"
    )


def import_shop(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make a shop from ``purchases.csv``, ``articles.csv``, ``shoppers.csv`` and ``photos``.

    The photo folder is optional. Purchases are stored in date order, so that later jobs can skip
    the old ones. Returns the number of purchase lines by status.
    """
    workspace = Workspace(spark, output_dir)
    load_dimensions(spark, raw_dir, workspace.folder)
    if files.exists(spark, f"{raw_dir}/photos"):
        workspace.write(
            "article_photos.parquet", read_photos(spark, f"{raw_dir}/photos")
        )
    parsed = _parse_and_materialize(feed.read_lines(spark, f"{raw_dir}/purchases.csv"))
    purchases = (
        feed.accepted(parsed).orderBy(DATE_COL, *feed.LINE_KEY).select(*feed.FIELDS)
    )
    workspace.write("purchases.parquet", purchases)
    workspace.write("quarantine", feed.rejected(parsed))
    return parsed.groupBy("status").count()


def _to_history_rows(purchases: DataFrame) -> DataFrame:
    date_cols = (F.col(DATE_COL).alias(name) for name in ("first_date", "last_date"))
    return purchases.select(*PAIR_KEY, F.lit(1).alias("units"), *date_cols)


def _merge_history(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_KEY).agg(
        F.sum("units").alias("units"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _sort_by_written_at(lines: DataFrame) -> DataFrame:
    return lines.orderBy("written_at", *feed.LINE_KEY)


def upsert_purchase_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the customer-article purchase history in daily batches.

    The history is bootstrapped from the purchases table and never rebuilt. A ledger tracks
    processed lines, so each file is applied exactly once even if it arrives late. New lines are
    batched by the UTC date of ``written_at``. Each batch is written to the ledger before it is
    applied to the history, so an interrupted run can resume. Returns the units, first and last
    purchase dates and repurchase score of every pair.
    """
    shop = ShopDataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    path = workspace.path
    history = IncrementalTable(
        spark, path("purchase_history"), HISTORY_SCHEMA, _merge_history
    )
    ledger = IncrementalTable(
        spark, path("merged_lines"), LEDGER_SCHEMA, _sort_by_written_at
    )
    history.upsert(
        0,
        _merge_history(_to_history_rows(filter_complete_purchases(shop["purchases"]))),
    )

    def apply_batch(batch_id: int) -> None:
        history.upsert(
            batch_id,
            _to_history_rows(ledger.unmerged_rows().filter(F.col("batch") == batch_id)),
        )

    last_batch_id = max(ledger.batches(), default=0)
    apply_batch(last_batch_id)
    new_lines = shop["purchase_feed"].join(
        ledger.unmerged_rows(), feed.LINE_KEY, "left_anti"
    )
    # Sort by timestamp before writing so that each daily read can skip other days' files.
    sorted_lines = _sort_by_written_at(feed.accepted(feed.parse_lines(new_lines)))
    pending = workspace.write(
        "pending_lines", sorted_lines.withColumn("day", utc_date("written_at"))
    )
    days = sorted(pending.select("day").distinct().collect())
    for batch_id, (day,) in enumerate(days, last_batch_id + 1):
        ledger.upsert(
            batch_id,
            pending.filter(F.col("day") == day).withColumn("batch", F.lit(batch_id)),
        )
        apply_batch(batch_id)

    latest_date = history.unmerged_rows().agg(F.max("last_date")).scalar()
    score = time_decay(F.datediff(latest_date, "last_date"), REPURCHASE_DECAY)
    return history.read().withColumn("repurchase_score", score)
