"""Tests for the operators that keep a skewed key from overloading a single task."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.ranking import (
    with_global_row_number,
    top_n_per_group,
    with_dense_ranks,
)
from tillrank.operators.skew import lookup_join, salt_groups
from tillrank.operators.statistics import exact_median, compute_modes
from tillrank.session import create_small_dataframe
from tillrank.sources.shop import ShopDataset


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="module")
def facts(cluster):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    return cluster.range(0, 60_000, 1, 8).withColumns(
        {"key": skewed_key, "value": F.xxhash64("id") % 50}
    )


def test_lookup_join_allows_aqe_skew_join_against_aggregate(facts, capsys):
    joined_df = lookup_join(facts, facts.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_top_n_applies_partial_limit_before_shuffle(facts, capsys):
    top_n_per_group(facts, ["key"], ["value", "id"], 365).explain()
    assert "365, Partial" in capsys.readouterr().out


def test_date_filters_are_pushed_down_to_scan(spark, shop, capsys):
    PurchaseWindow(ShopDataset(spark, shop)["purchases"]).recent(14).select(
        "article_id"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(t_dat" in plan and "LessThanOrEqual(t_dat" in plan
    assert "price" not in plan


def test_only_oversized_groups_are_salted(facts):
    sizes_pdf = (
        salt_groups(facts, ["key"], "id", 1_000)
        .groupBy("key", "slice")
        .count()
        .toPandas()
    )
    assert sizes_pdf["count"].sum() == 60_000 and sizes_pdf["count"].max() < 1_200
    assert set(sizes_pdf[sizes_pdf.slice > 0].key) == {0}


def test_global_row_numbers_are_contiguous_across_partitions(facts):
    numbered_pdf = with_global_row_number(
        facts, ["value", "id"], "number", start=3
    ).toPandas()
    assert numbered_pdf.sort_values(["value", "id"]).number.tolist() == [
        *range(3, 60_003)
    ]


def test_dense_ranks_of_skewed_group_match_window_ranks(facts):
    sort_keys = {"up": F.col("value"), "down": F.struct(-F.col("id"))}
    ranked_pdf = with_dense_ranks(
        facts, ["key"], sort_keys, window_rows=100, peak=F.max("id")
    ).toPandas()
    groups = ranked_pdf.groupby("key")
    assert len(ranked_pdf) == 60_000
    assert (ranked_pdf.up == groups.value.rank("dense")).all()
    assert (ranked_pdf.down == groups.id.rank(ascending=False)).all()
    assert (ranked_pdf.peak == groups.id.transform("max")).all()


@pytest.mark.parametrize(
    "size, max_values", [(1, 100), (40, 100), (41, 100), (300, 50), (301, 50)]
)
def test_median_is_exact_for_low_and_high_cardinality(spark, size, max_values):
    values = np.random.default_rng(size).integers(0, 200, size) / 4
    df = create_small_dataframe(spark, [(None,), *zip(values)], "x double")
    assert exact_median(df, "x", max_values) == pd.Series(values).median()


def test_mode_breaks_ties_by_smallest_value_and_ignores_zero_weight_rows(spark):
    rows = [(5, None, 2), (-1, None, 1), (-1, None, 1), (None, None, 9), (-7, 4, 0)]
    df = create_small_dataframe(spark, rows, "a int, b int, votes bigint")
    assert compute_modes(df, ["a", "b"], "votes") == {"a": -1, "b": 0}
