"""Streaming ingestion of the purchase feed, with incrementally updated daily volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillrank.columns import DATE_COL
from tillrank.functions.scalars import coalesce_zero, utc_date
from tillrank.session import materialize, side_by_side
from tillrank.sources import feed
from tillrank.sources.running_table import IncrementalTable, sum_by_keys
from tillrank.sources.workspace import Workspace
from tillrank.streaming.batches import start_foreach_batch

VOLUME_SCHEMA = "t_dat date, n_purchases bigint, n_late bigint, revenue double"
SEEN_LINES_SCHEMA = "file_name string, line_no bigint, written_at timestamp"
LATE_THRESHOLD_DAYS = 1


def _aggregate_daily_volumes(purchases_df: DataFrame) -> DataFrame:
    is_late = F.datediff(utc_date("written_at"), DATE_COL) > LATE_THRESHOLD_DAYS
    return purchases_df.groupBy(DATE_COL).agg(
        F.count("*").alias("n_purchases"),
        F.count_if(is_late).alias("n_late"),
        coalesce_zero(F.sum("price")).alias("revenue"),
    )


def _sort_by_written_at(seen: DataFrame) -> DataFrame:
    return seen.orderBy("written_at", *feed.LINE_KEY)


class FeedIngest:
    """Appends each line once to ``accepted_purchases`` or ``quarantine`` and updates daily volumes.

    Lines can be redelivered or arrive arbitrarily late, so no watermark could bound a state store.
    Deduplication uses a table of seen lines instead. A redelivered line keeps its original
    ``written_at``, so each batch scans only its own ``written_at`` range of that table.
    """

    def __init__(self, workspace: Workspace):
        spark, path = workspace.spark, workspace.path
        self.workspace = workspace
        self._seen = IncrementalTable(
            spark, path("seen_lines"), SEEN_LINES_SCHEMA, _sort_by_written_at
        )
        self._volumes = IncrementalTable(
            spark, path("daily_volumes"), VOLUME_SCHEMA, sum_by_keys(DATE_COL)
        )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over feed lines, resuming from the last checkpoint."""
        return start_foreach_batch(
            lines_df, self.apply, self.workspace.path("feed_progress"), every
        )

    def _unseen(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        written_at_micros = F.unix_micros("written_at")
        bounds = lines_df.agg(
            F.min(written_at_micros), F.max(written_at_micros)
        ).first()
        in_range = F.col("written_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )
        seen = self._seen.unmerged_rows(before=batch_id).filter(in_range)
        return lines_df.dropDuplicates(feed.LINE_KEY).join(
            seen, feed.LINE_KEY, "left_anti"
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of feed lines. A replayed batch overwrites its own partitions."""
        parsed_df = materialize(feed.parse_lines(self._unseen(lines_df, batch_id)))
        purchases_df = feed.accepted(parsed_df)
        write = self.workspace.write
        steps = {
            "accepted": lambda: write(
                f"accepted_purchases/batch={batch_id}", purchases_df
            ),
            "rejected": lambda: write(
                f"quarantine/batch={batch_id}", feed.rejected(parsed_df)
            ),
            "volumes": lambda: self._volumes.upsert(
                batch_id, _aggregate_daily_volumes(purchases_df)
            ),
            "seen": lambda: self._seen.upsert(batch_id, parsed_df),
        }
        side_by_side(self.workspace.spark, steps)

    def current(self) -> DataFrame:
        """Return the purchase count, late purchase count and revenue per purchase date."""
        return self._volumes.read()
