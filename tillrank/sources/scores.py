"""The common score table format, written by trainers and read by evaluation, blends and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.columns import PAIR_KEY
from tillrank.sources.workspace import Workspace


def write_scores(
    workspace: Workspace, model_name: str, scores_df: DataFrame
) -> DataFrame:
    """Write each pair's ``pred_score`` to ``scores/<model_name>`` and return the stored rows.

    The table has the ``model_scores`` columns, followed by any extra columns such as the label.
    """
    extra_cols = [
        name for name in scores_df.columns if name not in (*PAIR_KEY, "pred_score")
    ]
    output_df = scores_df.select(
        *PAIR_KEY, F.lit(model_name).alias("model"), "pred_score", *extra_cols
    )
    return workspace.write(f"scores/{model_name}", output_df).select(*scores_df.columns)


def read_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """Read one score table, or all tables under a directory such as a training job's ``scores``."""
    return spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        scores_dir
    )
