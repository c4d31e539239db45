"""Large tables avoid extra shuffles and use integer surrogate keys for long customer IDs."""

from datetime import date

import pytest

from tests.support import recorded_plans, write_retail_dataset
from tillrank.operators import features, near_customers
from tillrank.plans.features import build_feature_matrix, pair_history_features
from tillrank.session import create_small_dataframe

HOLDINGS_SCHEMA = "customer_id string, article_id bigint, units bigint"


def spy_on_customer_id_types(monkeypatch, module, function_name):
    """Patch a function to record the ``customer_id`` type of its first argument on each call."""
    seen_dtypes = []
    original_fn = getattr(module, function_name)

    def spy(df, *args):
        seen_dtypes.append(dict(df.dtypes)["customer_id"])
        return original_fn(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return seen_dtypes


def test_candidate_pairs_are_grouped_without_shuffle_after_explode(spark):
    rows = [(customer_id, 1, 1) for customer_id in range(3)]
    customer_articles_df = create_small_dataframe(
        spark, rows, "customer_id bigint, article_id bigint, size bigint"
    )
    candidate_pairs_df = near_customers.shortlist_meetings(customer_articles_df, 1, 12)
    pair_counts_df = candidate_pairs_df.groupBy("customer_id", "neighbour_id").count()
    plan = pair_counts_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate")[0]
    assert sorted(pair_counts_df.collect()) == [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 1),
        (2, 1, 1),
    ]


def write_tiny_dataset(data_dir, candidate_customer_ids):
    days_and_articles = [(1, 1), (2, 2), (2, 2), (20, 1)]
    return write_retail_dataset(
        data_dir,
        purchases=[
            {
                "t_dat": date(2024, 3, day),
                "customer_id": "a",
                "article_id": article_id,
                "price": 0.5,
            }
            for day, article_id in days_and_articles
        ],
        nominations=[
            {
                "customer_id": customer_id,
                "article_id": 1,
                "strategy": "popularity",
                "score": 1.0,
            }
            for customer_id in candidate_customer_ids
        ],
    )


def test_candidates_are_ranked_without_extra_shuffle(spark, tmp_path):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, -1)
    try:
        with recorded_plans(spark) as plans:
            (row,) = build_feature_matrix(
                spark, write_tiny_dataset(tmp_path, "a")
            ).collect()
    finally:
        spark.conf.unset(conf_key)
    (plan,) = (plan for plan in plans if "dense_rank" in plan)
    assert "Exchange" not in plan.split("dense_rank")[-1].split("Join")[0]
    assert (row.purchase_position, row.overall_rank) == (2, 1)


def test_pair_history_aggregates_by_integer_key_and_keeps_unknown_customers(
    spark, tmp_path, monkeypatch
):
    seen_dtypes = spy_on_customer_id_types(monkeypatch, features, "summarise_sales")
    actual = pair_history_features(
        spark, write_tiny_dataset(tmp_path, ["a", "a", "b", None])
    ).collect()
    positions = [(row.customer_id, row.purchase_position) for row in actual]
    assert sorted(positions, key=str) == [("a", 2), ("b", 365), (None, 365)]
    assert seen_dtypes == ["bigint"]
