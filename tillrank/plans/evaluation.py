"""Jobs that compute ranking metrics on the evaluation pairs.

Each job reads the ``model_scores`` input table, or a training job's output if ``scores`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.columns import CUSTOMER_COL
from tillrank.operators import metrics
from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.sampling import hold_out_customers
from tillrank.plans.ensembles import score_board
from tillrank.sources.shop import ShopDataset
from tillrank.sources.workspace import Workspace


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scores: str | None = None
) -> DataFrame:
    """Compare the rankers by MAP, precision, recall and NDCG at five values of k.

    Missing scores default to 0, and the affected pairs are written to ``unscored_pairs``.
    ``model_comparison.csv`` has one row per ranker, best first.
    """
    model_scores = score_board(spark, data_dir, scores)
    workspace = Workspace(spark, output_dir)
    outputs = workspace.write_all(
        model_metrics=metrics.compute_metrics_at_k(
            metrics.build_hit_lists(model_scores.rows(), exact_order=True)
        ),
        unscored_pairs=model_scores.unscored(),
    )
    unscored_counts = dict(outputs["unscored_pairs"].groupBy("model").count().collect())
    workspace.report(
        "unscored_pairs", dict.fromkeys(model_scores.models, 0) | unscored_counts
    )
    workspace.write_csv(
        "model_comparison.csv", metrics.build_comparison_table(outputs["model_metrics"])
    )
    return outputs["model_metrics"]


def evaluate_on_test_customers(
    spark: SparkSession, data_dir: str, *, scores: str | None = None
) -> DataFrame:
    """Compute metrics separately for validation and test customers to detect overfitting."""
    model_scores = score_board(spark, data_dir, scores)
    hit_lists_df = metrics.build_hit_lists(model_scores.rows(), exact_order=True).join(
        hold_out_customers(model_scores.table), CUSTOMER_COL
    )
    subset = F.when(F.col("held_out"), "test").otherwise("val")
    return metrics.compute_metrics_at_k(
        hit_lists_df.withColumn("subset", subset), by=["subset"]
    )


def map_variants(
    spark: SparkSession, data_dir: str, *, scores: str | None = None
) -> DataFrame:
    """Compute each ranker's MAP@12 under four definitions, for comparison with external results."""
    scores_df = score_board(spark, data_dir, scores).rows()
    return metrics.compute_map_variants(
        metrics.build_hit_lists(scores_df, exact_order=True)
    )


def evaluate_against_purchases(
    spark: SparkSession, data_dir: str, *, scores: str | None = None
) -> DataFrame:
    """Evaluate the rankers against all validation purchases, for cold-start and regular customers.

    Unlike label-based metrics, this includes purchases that candidate generation missed, so it
    reflects the end-to-end quality that customers would experience.
    """
    purchase_window = PurchaseWindow(ShopDataset(spark, data_dir)["purchases"])
    return metrics.metrics_against_purchases(
        score_board(spark, data_dir, scores).rows(), purchase_window
    )
