"""Incrementally update co-purchase counts from a stream in which a basket may span batches."""

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillrank.columns import ARTICLE_COL, DATE_COL, PAIR_KEY
from tillrank.operators.codes import Codes
from tillrank.operators.periods import filter_complete_purchases
from tillrank.operators.recall import aggregate_basket_lines
from tillrank.operators.similarity import added_products
from tillrank.session import materialize, materialize_and_clean_up, temporary_tables
from tillrank.sources.running_table import IncrementalTable, sum_by_keys
from tillrank.sources.workspace import Workspace
from tillrank.streaming.batches import start_foreach_batch

BASKET_SCHEMA = "t_dat date, basket string, article_id bigint, units bigint"
PAIR_COUNT_SCHEMA = "article_id bigint, other_id bigint, pair_count bigint"
MAX_WAVES = 8
# Target basket lines per wave. Below this, intermediate files are too small to justify extra jobs.
WAVE_LINES = 4_000_000


def _merge_basket_lines(lines: DataFrame) -> DataFrame:
    """Merge basket lines and sort them by date to enable data skipping on date filters."""
    return sum_by_keys(DATE_COL, "basket", ARTICLE_COL)(lines).orderBy(
        DATE_COL, "basket", ARTICLE_COL
    )


def _date_in(days: Iterable[int]) -> Column:
    return F.col(DATE_COL).isin(
        [F.date_from_unix_date(F.lit(int(day))) for day in days]
    )


def _compute_pair_count_deltas(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Compute the pair count increments contributed by the added basket lines.

    The keys of the affected baskets are encoded as integers for the shuffle.
    """
    lines = stored.withColumn("added", F.lit(0)).unionByName(
        added.withColumn("added", F.col("units"))
    )
    matrix_entries_df = (
        Codes.of(added, "basket")
        .encode(lines, "basket")
        .groupBy(F.col(ARTICLE_COL).alias("row"), F.col("basket").alias("feature"))
        .agg(
            F.sum("units").cast("double").alias("weight"),
            F.sum("added").cast("double").alias("added"),
        )
    )
    deltas_df = added_products(matrix_entries_df).toDF(
        ARTICLE_COL, "other_id", "pair_count"
    )
    return deltas_df.sortWithinPartitions(ARTICLE_COL, "other_id")


class CopurchaseCounter:
    """Updates the stored pair counts with the co-purchases added by each micro-batch.

    Baskets are stored as rows and never expire, since purchases can arrive arbitrarily late. A
    batch reads only the stored baskets for its own dates and computes pair products for those it
    affects. Very large baskets are split into tiles to avoid task skew. Large batches are processed
    in waves (sequential chunks of dates), so only one wave's intermediate files are on disk at a
    time. Only the basket and pair count tables persist between batches.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        spark = workspace.spark
        self._baskets = IncrementalTable(
            spark, workspace.path("baskets"), BASKET_SCHEMA, _merge_basket_lines
        )
        self._counts = IncrementalTable(
            spark,
            workspace.path("pair_counts"),
            PAIR_COUNT_SCHEMA,
            sum_by_keys(ARTICLE_COL, "other_id"),
        )

    def start(self, purchases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over purchases, resuming from the last checkpoint."""
        input_df = filter_complete_purchases(purchases).select(DATE_COL, *PAIR_KEY)
        return start_foreach_batch(
            input_df, self.apply, self.workspace.path("copurchase_progress"), every
        )

    def apply(self, purchases: DataFrame, batch_id: int) -> None:
        """Idempotently update the pair counts with one micro-batch of complete purchases."""
        with temporary_tables():
            self._count(purchases, batch_id)

    def _count(self, purchases: DataFrame, batch_id: int) -> None:
        added = materialize(
            aggregate_basket_lines(purchases, DATE_COL).orderBy(
                DATE_COL, "basket", ARTICLE_COL
            )
        )
        num_lines, days = added.agg(
            F.count("*"), F.collect_set(F.unix_date(DATE_COL))
        ).first()
        stored = self._baskets.unmerged_rows(before=batch_id)
        num_lines += stored.filter(_date_in(days)).count()
        num_waves = max(1, min(math.ceil(num_lines / WAVE_LINES), MAX_WAVES, len(days)))
        delta_dfs = [
            materialize_and_clean_up(
                _compute_pair_count_deltas,
                stored.filter(date_filter),
                added.filter(date_filter),
            )
            for date_filter in map(_date_in, np.array_split(sorted(days), num_waves))
        ]
        self._counts.upsert(batch_id, reduce(DataFrame.union, delta_dfs))
        self._baskets.upsert(batch_id, added)

    def current(self, min_count: int = 3) -> DataFrame:
        """Return the article pairs co-purchased at least ``min_count`` times, smaller ID first."""
        return self._counts.read().filter(F.col("pair_count") >= min_count)
