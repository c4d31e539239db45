"""Tests for column profiling, type narrowing, approximate buyer counts and missing-value checks."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, get_data_dir, read_table, run_sql
from tillrank.operators.features import require_complete_features
from tillrank.operators.quality import profile_columns, with_narrow_types
from tillrank.plans import exploration, preparation
from tillrank.plans.exploration_sql import EXACT_ARTICLE_BUYERS
from tillrank.session import create_small_dataframe


def test_type_narrowing_requires_values_strictly_within_bounds(spark):
    cases = {
        "a bigint": ([-127, 126], "tinyint"),
        "b bigint": ([0, 127], "smallint"),
        "c int": ([-32_768, 0], "int"),
        "d int": ([0, 2**31 - 1], "bigint"),
        "e int": ([None, None], "bigint"),
        "f double": ([0.0, -1e38], "float"),
        "g double": ([0.0, 1e39], "double"),
        "h float": ([None, None], "double"),
        "i string": (["x", "x"], "category"),
        "j string": (["x", "x "], "string"),
        "k date": ([None, None], "date"),
    }
    rows = zip(*([*values, *[None] * 4] for values, _ in cases.values()))
    profile_df = with_narrow_types(
        profile_columns({"t": create_small_dataframe(spark, rows, ", ".join(cases))})
    )
    assert [row.narrow_type for row in sorted(profile_df.collect())] == [
        expected_type for _, expected_type in cases.values()
    ]


def test_column_profile_matches_pandas(spark, odd_shop):
    profile = exploration.column_type_profile(spark, odd_shop).collect()
    assert len(profile) == 37
    for table, column, *stats, _ in profile:
        values = read_table(odd_shop, f"{table}.parquet")[column]
        bounds = (
            [None, None] if values.dtype == object else [values.min(), values.max()]
        )
        assert stats == [values.nunique(), *bounds]


def test_type_narrowing_preserves_all_purchases(spark, odd_shop):
    narrowed_df = preparation.narrow_purchase_types(spark, odd_shop)
    assert [dtype for _, dtype in narrowed_df.dtypes] == [
        "date",
        "string",
        "bigint",
        "float",
        "tinyint",
    ]
    actual = narrowed_df.toArrow()
    assert_same_rows(
        actual, pq.read_table(f"{odd_shop}/purchases.parquet").cast(actual.schema)
    )


def test_approximate_buyer_counts_are_within_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    approx_pdf = (
        exploration.approx_article_buyers(spark, data_dir)
        .toPandas()
        .set_index("article_id")
        .sort_index()
    )
    exact_pdf = (
        run_sql(data_dir, EXACT_ARTICLE_BUYERS)
        .to_pandas()
        .set_index("article_id")
        .sort_index()
    )
    assert approx_pdf.n_purchases.equals(exact_pdf.n_purchases) and (
        approx_pdf == 0
    ).equals(exact_pdf == 0)
    assert ((approx_pdf - exact_pdf).abs() <= (0.05 * exact_pdf).clip(lower=2)).all(
        axis=None
    )


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_null_or_nan_feature_fails_the_job(spark, gap):
    features_df = create_small_dataframe(
        spark,
        [("c", 1, 2, gap)],
        "customer_id string, article_id bigint, a int, b double",
    )
    assert len(require_complete_features(features_df, ["a"]).collect()) == 1
    with pytest.raises(SparkRuntimeException, match="c and 1 have a gap"):
        require_complete_features(features_df, ["a", "b"]).collect()
