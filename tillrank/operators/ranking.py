"""Top-N, dense rank and row number operators that avoid sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL
from tillrank.functions.scalars import rounded_sort_key
from tillrank.operators.skew import lookup_join, find_oversized_groups
from tillrank.session import materialize, create_small_dataframe

MAX_WINDOW_ROWS = 500_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit to each input partition before the shuffle, so a hot group shuffles
    at most ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def top_articles_per_customer(df: DataFrame, score_col: str, count: int) -> DataFrame:
    """Return each customer's top articles and their scores, breaking ties by ascending id."""
    top_articles = top_n_per_group(
        df, [CUSTOMER_COL], [rounded_sort_key(score_col).desc(), ARTICLE_COL], count
    )
    return top_articles.select(CUSTOMER_COL, ARTICLE_COL, score_col)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers across all partitions, in the given order.

    Range partitions are sorted and numbered in parallel, then offset by the total size of the
    preceding partitions. The offset table has one row per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets = []
    for partition_id, min_id, row_count in sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets.append((partition_id, start - min_id))
        start += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_range", "_shift")
    )


def with_dense_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Mapping[str, Column],
    window_rows: int = MAX_WINDOW_ROWS,
    members: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add a 1-based, ascending dense rank within each group for every named, non-null sort key.

    Groups of up to ``window_rows`` rows share one shuffle for all ranks and any group-level
    ``aggregates``. Larger groups are range-partitioned and ranked across the cluster. ``df`` is
    read twice, so either materialize it or pass a materialized ``members`` DataFrame with one
    row per row of ``df``.
    """
    group_cols = list(group_cols)
    window_exprs = {
        name: F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(key))
        for name, key in sort_keys.items()
    }
    window_exprs |= {
        name: agg_expr.over(Window.partitionBy(*group_cols))
        for name, agg_expr in aggregates.items()
    }
    hot_groups = find_oversized_groups(
        df if members is None else members, group_cols, window_rows
    )
    if hot_groups.isEmpty():
        return df.withColumns(window_exprs)

    hot_groups = materialize(hot_groups)
    df = df if members is None else materialize(df)
    hot_df = ranked_df = df.join(hot_groups, group_cols, "left_semi")
    for name, key in sort_keys.items():
        numbered_keys = with_global_row_number(
            hot_df.select(*group_cols, key.alias("_key")).distinct(),
            [*group_cols, "_key"],
            name,
        )
        group_offsets = numbered_keys.groupBy(*group_cols).agg(
            F.min(name).alias("_first")
        )
        ranks = lookup_join(numbered_keys, group_offsets, group_cols).select(
            *group_cols,
            "_key",
            (F.col(name) - F.col("_first") + 1).cast("int").alias(name),
        )
        ranked_df = (
            ranked_df.withColumn("_key", key)
            .join(ranks, [*group_cols, "_key"])
            .drop("_key")
        )
    for name, agg_expr in aggregates.items():
        ranked_df = lookup_join(
            ranked_df, hot_df.groupBy(*group_cols).agg(agg_expr.alias(name)), group_cols
        )
    return (
        df.join(hot_groups, group_cols, "left_anti")
        .withColumns(window_exprs)
        .unionByName(ranked_df)
    )
