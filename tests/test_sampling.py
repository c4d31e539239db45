"""Tests for random sampling: exact sample sizes, reproducibility and derived datasets."""

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, read_table, run_sql
from tillrank.operators.activity import allocate_level_quotas
from tillrank.operators.periods import PurchaseWindow
from tillrank.plans import preparation
from tillrank.plans.evaluation_sql import MODEL_METRICS
from tillrank.plans.periods_sql import PERIODS
from tillrank.session import create_small_dataframe


def test_period_boundaries(spark):
    latest_date = date(2024, 10, 16)
    rows = [
        (latest_date - timedelta(age_days), "c", age_days)
        for age_days in (0, 7, 11, 25, 26, 168, 169)
    ]
    rows += [(latest_date + timedelta(5), None, -5), (None, "c", -1)]
    window = PurchaseWindow(
        create_small_dataframe(
            spark, rows, "t_dat date, customer_id string, article_id bigint"
        )
    )
    assert {row.article_id for row in window.validation.collect()} == {0, 7}
    assert dict(window.training.select("article_id", "days_ago").collect()) == {
        11: 0,
        25: 14,
        26: 15,
        168: 157,
    }
    assert window.recent(14).count() == 2


@pytest.mark.parametrize("incomplete_days", [2, 30])
def test_period_boundaries_for_date_partitioned_table(spark, tmp_path, incomplete_days):
    latest_date = date(2024, 10, 16)
    rows = [
        (latest_date + timedelta(day_offset), None if day_offset > 0 else "c", 1)
        for day_offset in range(-40, incomplete_days)
    ]
    purchases_df = create_small_dataframe(
        spark, rows, "t_dat date, customer_id string, article_id bigint"
    )
    purchases_df.write.partitionBy("t_dat").parquet(str(tmp_path / "purchases"))
    window = PurchaseWindow(spark.read.parquet(str(tmp_path / "purchases")))
    assert (window.before_latest(0), window.latest_training) == (
        latest_date,
        latest_date - timedelta(8),
    )


@pytest.mark.parametrize(
    "sizes, picks, quotas",
    [
        ({"low": 3, "medium": 3, "high": 1}, 4, [1, 2, 1, 0, 0]),
        ({"low": 5, "high": 5}, 5, [3, 0, 2, 0, 0]),
        ({"high": 1, "extreme": 1}, 1, [0, 0, 1, 0, 0]),
    ],
)
def test_rounding_remainder_goes_to_largest_quota(sizes, picks, quotas):
    assert [*allocate_level_quotas(sizes, picks).values()] == quotas


def test_stratified_customer_sample_meets_quotas(spark, odd_shop):
    sample_pdf = preparation.sample_customers(spark, odd_shop).toPandas()
    target_size = len(sample_pdf) // 2
    cold_start_count = 15 * target_size // 100
    quotas = allocate_level_quotas(
        sample_pdf.activity_level.value_counts().to_dict(),
        target_size - cold_start_count,
    )
    assert sample_pdf.groupby("activity_level").regular_pick.sum().to_dict() == quotas
    assert (
        sample_pdf.total_purchases[sample_pdf.cold_pick].tolist()
        == [1] * cold_start_count
    )


def test_sampled_dataset_is_consistent_with_sampled_customers(
    spark, odd_shop, tmp_path
):
    actual = preparation.prepare_sampled_dataset(
        spark, odd_shop, str(tmp_path), target=200
    ).toArrow()
    expected_sql = f"""
        WITH {PERIODS}, chosen AS (
            SELECT *,
                count(*) FILTER (age_days > 7) OVER a >= 5 OR min(age_days) OVER a <= 7 AS kept
            FROM windowed SEMI JOIN found USING (customer_id) WINDOW a AS (PARTITION BY article_id)
        )
        SELECT customer_id, count(*) AS total_purchases,
            count(*) FILTER (kept AND age_days > 7) AS n_train,
            count(*) FILTER (age_days <= 7) AS n_val,
            coalesce(list_sort(list(article_id) FILTER (age_days <= 7)), []) AS purchased_articles
        FROM chosen GROUP BY customer_id
    """
    assert_same_rows(actual, run_sql(odd_shop, expected_sql, found=actual))
    metadata = json.loads((tmp_path / "dataset.json").read_text())
    assert 170 <= metadata["customers"] == len(actual) <= 200
    assert metadata["rows"]["train_purchases"] == sum(actual["n_train"].to_pylist())
    assert metadata["rows"] == {
        name: len(read_table(tmp_path, name)) for name in metadata["rows"]
    }
