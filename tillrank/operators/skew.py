"""Join and grouping helpers that keep partitions balanced when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.scalars import hash_bucket
from tillrank.session import materialize

MAX_BROADCAST_KEYS = 200_000
MAX_ROWS_PER_KEY = 200_000


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a fact table that may have hot keys to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough and otherwise splits skewed partitions,
    but only when both sides come directly from a shuffle. A lookup table just aggregated by the
    join key would reuse its partitioning and prevent the split, so it is rebalanced.
    """
    return fact_df.join(lookup_df.hint("rebalance"), on, how)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast a materialized key table if small, which Spark only detects after a shuffle."""
    return (
        F.broadcast(keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else keys_df.hint("rebalance")
    )


def find_oversized_groups(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the groups with over ``max_rows`` rows and the number of salt buckets each needs."""
    group_sizes = df.groupBy(*group_cols).count().filter(F.col("count") > max_rows)
    return group_sizes.select(
        *group_cols, F.ceil(F.col("count") / max_rows).alias("n_slices")
    )


def split_hot_keys(
    df: DataFrame, key: str, max_rows: int = MAX_ROWS_PER_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with regular keys and those with hot keys (over ``max_rows`` rows).

    The regular rows are partitioned by key, so any grouping that includes the key needs no further
    shuffle and keeps each key's results co-located. The hot rows stay spread across partitions.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(key))
    hot_keys = broadcast_if_small(
        materialize(find_oversized_groups(hashed_df, ["_hash"], max_rows))
    )
    regular_df, hot_df = (
        hashed_df.join(hot_keys, "_hash", how).drop("_hash") for how in ("anti", "semi")
    )
    return regular_df.repartition(key), hot_df


def salt_groups(
    df: DataFrame, group_cols: Sequence[str], salt_by: str, max_rows: int
) -> DataFrame:
    """Add ``slice`` and ``n_slices``, salting each group into buckets of about ``max_rows`` rows.

    The ``salt_by`` column must be unique within a group. Groups within the limit are not split
    and get slice 0.
    """
    return (
        lookup_join(
            df, find_oversized_groups(df, group_cols, max_rows), list(group_cols)
        )
        .fillna({"n_slices": 1})
        .withColumn("slice", hash_bucket(F.col("n_slices"), salt_by))
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_by: str, max_rows: int
) -> DataFrame:
    """Inner join on a key that may match very many right rows, each with a distinct ``salt_by``.

    Spark detects skew from a partition's input size, so it misses the fan-out such a key causes.
    The key's right rows are therefore salted, and its left rows are replicated to every bucket.
    """
    n_slices = F.coalesce("n_slices", F.lit(1))
    replicated_left = lookup_join(
        left, find_oversized_groups(right, [join_key], max_rows), join_key
    )
    replicated_left = replicated_left.select(
        *left.columns, F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice")
    )
    salted_right = salt_groups(right, [join_key], salt_by, max_rows)
    return replicated_left.join(salted_right, [join_key, "slice"]).drop(
        "slice", "n_slices"
    )
