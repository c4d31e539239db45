"""Batch inference jobs that score new candidates with a saved ranker, without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.columns import PAIR_KEY
from tillrank.models.boosting import Booster
from tillrank.operators.periods import PurchaseWindow
from tillrank.plans.features import INPUT_TABLES, load_or_build_history
from tillrank.plans.rankers import CLASSIFIERS, Examples
from tillrank.sources import files
from tillrank.sources.scores import read_scores, write_scores
from tillrank.sources.shop import ShopDataset
from tillrank.sources.workspace import Workspace


def load_booster(spark: SparkSession, model_dir: str, model_name: str) -> Booster:
    """Load the named booster from a training job's output directory."""
    return Booster.from_bytes(
        Workspace(spark, model_dir).read_model(f"{model_name}.json")
    )


def _apply_saved_model(
    shop: ShopDataset,
    pairs: DataFrame,
    model_dir: str,
    model_name: str,
    output_dir: str | None,
) -> DataFrame:
    booster = load_booster(shop.spark, model_dir, model_name)
    workspace = Workspace(shop.spark, output_dir, shop.signature(*INPUT_TABLES))
    history = load_or_build_history(shop, PurchaseWindow(shop["purchases"]), workspace)
    pair_features = history.describe(pairs.select(*PAIR_KEY).distinct())
    booster.require_inputs(pair_features)
    scores = pair_features.select(*PAIR_KEY, booster.score().alias("pred_score"))
    return write_scores(workspace, model_name, scores)


def score_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    candidates: str,
    model: str = "standard",
) -> DataFrame:
    """Score the distinct pairs in a candidate table with a previously saved ranker.

    Features are computed from the shop's purchases. Imputation and categorical encoding use the
    values saved with the model, so no labels are read and nothing is fitted. ``candidates`` may
    also be a directory of tables, such as another job's ``scores``. Writes ``scores/<model>``.
    Fails if the model is missing or requires features that this job does not compute.
    """
    pairs = read_scores(spark, candidates)
    return _apply_saved_model(
        ShopDataset(spark, data_dir), pairs, model_dir, model, output_dir
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the input candidates and evaluation pairs with the saved standard classifier.

    The model is trained and saved in the ``training`` directory unless it already exists, then
    applied in a separate run in ``scoring``. Returns each pair's score alongside its score from
    the training run. The two must match for evaluation pairs; for all other pairs the training
    run score is null.
    """
    shop = ShopDataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model_name = "standard"
    model_dir = workspace.path("training")
    if not files.matching(spark, f"{model_dir}/scores/{model_name}/_FINISHED-*"):
        examples = Examples.prepare(spark, data_dir, model_dir)
        examples.store_scores(
            model_name,
            examples.train({model_name: CLASSIFIERS[model_name]})[model_name],
        )

    pairs = (
        shop["nominations"]
        .select(*PAIR_KEY)
        .union(shop["eval_pairs"].select(*PAIR_KEY))
    )
    scores = _apply_saved_model(
        shop, pairs, model_dir, model_name, workspace.path("scoring")
    )
    training_run_scores = read_scores(spark, f"{model_dir}/scores/{model_name}")
    training_run_scores = training_run_scores.select(
        *PAIR_KEY, F.col("pred_score").alias("training_run_score")
    )
    return scores.join(training_run_scores, PAIR_KEY, "left")
