"""Incrementally update article popularity over a rolling two-week window of streamed purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillrank.columns import DATE_COL, PAIR_KEY
from tillrank.operators.periods import filter_complete_purchases
from tillrank.operators.recall import POPULARITY_DAYS, popularity_scores
from tillrank.sources.running_table import IncrementalTable, sum_by_keys
from tillrank.sources.workspace import Workspace
from tillrank.streaming.batches import start_foreach_batch

RECENT_PURCHASES_SCHEMA = (
    "t_dat date, customer_id string, article_id bigint, units bigint"
)


def _filter_recent(rows: DataFrame) -> DataFrame:
    """Keep rows within two weeks of the latest date and add a ``days_ago`` column."""
    latest_date = F.date_from_unix_date(
        F.lit(rows.agg(F.max(F.unix_date(DATE_COL))).first()[0])
    )
    recent_df = rows.filter(F.col(DATE_COL) >= F.date_sub(latest_date, POPULARITY_DAYS))
    return recent_df.withColumn("days_ago", F.datediff(latest_date, DATE_COL))


def _merge_recent(rows: DataFrame) -> DataFrame:
    return sum_by_keys(DATE_COL, *PAIR_KEY)(_filter_recent(rows).drop("days_ago"))


class PopularityTracker:
    """Publishes a new version of the ``article_popularity`` table after every micro-batch.

    ``Workspace.published`` returns the latest complete version, even while the next is written.
    The state holds units per day, customer and article for the last two weeks. The latest date
    never decreases, so older rows can be safely evicted, however late they arrive.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self._recent = IncrementalTable(
            workspace.spark,
            workspace.path("recent_purchases"),
            RECENT_PURCHASES_SCHEMA,
            _merge_recent,
        )

    def start(
        self, purchases_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over purchases, resuming from the last checkpoint."""
        input_df = filter_complete_purchases(purchases_df).select(DATE_COL, *PAIR_KEY)
        return start_foreach_batch(
            input_df, self.apply, self.workspace.path("popularity_progress"), every
        )

    def apply(self, purchases_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert one micro-batch of complete purchases and publish the new scores."""
        units_df = purchases_df.select(DATE_COL, *PAIR_KEY, F.lit(1).alias("units"))
        self._recent.upsert(batch_id, _merge_recent(units_df))
        self.workspace.publish("article_popularity", batch_id, self.current())

    def current(self) -> DataFrame:
        """Return popularity scores for articles bought within two weeks of the latest purchase."""
        return popularity_scores(_filter_recent(self._recent.unmerged_rows()), "units")
