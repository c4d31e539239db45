"""Stacking ensemble that trains a meta-classifier on the base rankers' scores."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from tillrank.columns import CUSTOMER_COL, PAIR_KEY
from tillrank.functions.scalars import hash_bucket, hash_uniform
from tillrank.models.boosting import BoostingSettings, train_booster
from tillrank.operators.ensembles import ScoreBoard
from tillrank.session import side_by_side

STACKING_SETTINGS = BoostingSettings(max_trees=100)
EARLY_STOPPING_FRACTION = 0.15


def compute_stacked_scores(
    scoreboard: ScoreBoard,
    num_folds: int = 3,
    settings: BoostingSettings = STACKING_SETTINGS,
) -> DataFrame:
    """Return each pair's out-of-fold purchase probability, with folds grouped by customer.

    A fraction of the training customers is held out for early stopping.
    """
    features = {
        f"score_{i}": score for i, score in enumerate(scoreboard.rescaled.values())
    }
    df = scoreboard.table.withColumns(features)
    fold = hash_bucket(num_folds, CUSTOMER_COL)
    is_holdout = hash_uniform(settings.seed, CUSTOMER_COL) < EARLY_STOPPING_FRACTION

    def score_fold(fold_id: int) -> DataFrame:
        train_df = df.filter((fold != fold_id) & bool(features))
        booster = train_booster(
            train_df.filter(~is_holdout),
            train_df.filter(is_holdout),
            [*features],
            settings,
        )
        return df.filter(fold == fold_id).select(
            *PAIR_KEY, "label", booster.score().alias("pred_score")
        )

    fold_jobs = {
        f"fold {fold_id}": partial(score_fold, fold_id) for fold_id in range(num_folds)
    }
    return reduce(DataFrame.union, side_by_side(df.sparkSession, fold_jobs).values())
