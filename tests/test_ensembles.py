"""Tests for ranking metrics, ensemble weight search and stacking."""

import math

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import PAIR_KEY, run_sql
from tillrank.models import stacking
from tillrank.operators import metrics
from tillrank.operators.ensembles import ScoreBoard, performance_weights
from tillrank.plans.ensembles_sql import RESCALED_SCORES
from tillrank.session import create_small_dataframe
from tillrank.sources.shop import TABLE_SCHEMAS


def test_ranking_metrics_match_hand_computed_values(spark):
    positives = {"hits": {1, 3, *range(13, 27)}, "misses": {20}, "nothing": set()}
    rows = [
        ("m", customer_id, article_id, int(article_id in purchased), -article_id)
        for customer_id, purchased in positives.items()
        for article_id in range(1, 31)
    ]
    schema = "model string, customer_id string, article_id bigint, label int, pred_score double"
    hit_lists_df = metrics.build_hit_lists(create_small_dataframe(spark, rows, schema))
    precision_sum = 1 + 2 / 3
    map_variants = metrics.compute_map_variants(hit_lists_df).first()
    assert map_variants[1:] == pytest.approx(
        (
            2,
            1,
            precision_sum / 12,
            precision_sum / 4,
            precision_sum / 16,
            precision_sum / 2,
        )
    )
    ndcg = 1.5 / (1.5 + 1 / math.log2(3))
    assert metrics.compute_metrics_at_k(hit_lists_df, [3]).first()[2:] == pytest.approx(
        (precision_sum / 16, 2 / 9, 1 / 16, ndcg / 2)
    )


def test_score_board_ignores_invalid_scores_and_does_not_rescale_constants(spark):
    pairs_df = create_small_dataframe(
        spark, [("c", 1, 1), ("c", 1, 1), ("c", 2, 0)], TABLE_SCHEMAS["eval_pairs"]
    )
    score_rows = [
        ("c", 1, "a", math.nan),
        ("c", 1, "a", -2.0),
        ("c", 9, "a", 5.0),
        ("c", 1, "b.v2", 3.0),
        ("c", 2, "b.v2", 3.0),
    ]
    score_board = ScoreBoard.align(
        pairs_df,
        create_small_dataframe(spark, score_rows, TABLE_SCHEMAS["model_scores"]),
    )
    assert sorted(
        score_board.table.select("article_id", *score_board.rescaled.values()).collect()
    ) == [
        (1, 0, 3),
        (2, 1, 3),
    ]
    assert score_board.unscored().collect() == [("a", "c", 2, 0)]
    assert performance_weights({"a": 0.0, "b": 0.0}) == {"a": 0.5, "b": 0.5}


@pytest.fixture(scope="module")
def rescaled(odd_shop):
    scores_pdf = run_sql(odd_shop, f"WITH {RESCALED_SCORES} FROM rescaled").to_pandas()
    return scores_pdf.pivot(
        index=[*PAIR_KEY, "label"], columns="model", values="score"
    ).reset_index()
