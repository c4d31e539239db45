"""Combine scores from multiple models over the same labelled pairs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.scalars import EPSILON, coalesce_zero
from tillrank.operators.metrics import compute_map_by_model
from tillrank.operators.ranking import with_dense_ranks
from tillrank.session import materialize

MAX_MODELS = 100

Weights = Mapping[str, float]


def union_model_scores(scores_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union labelled ``pred_score`` tables, adding each model's name as a ``model`` column."""
    model_dfs = (
        df.select(F.lit(model).alias("model"), *PAIR_KEY, "label", "pred_score")
        for model, df in scores_by_model.items()
    )
    return reduce(DataFrame.union, model_dfs)


def unpivot_scores(df: DataFrame, score_exprs: Mapping[str, Column]) -> DataFrame:
    """Unpivot named score expressions over labelled pairs into one row per model and pair."""
    map_args = [
        arg for model, score in score_exprs.items() for arg in (F.lit(model), score)
    ]
    exploded_scores = F.explode(F.create_map(*map_args).cast("map<string, double>"))
    long_df = df.select(
        *PAIR_KEY, "label", exploded_scores.alias("model", "pred_score")
    )
    return long_df.select("model", *PAIR_KEY, "label", "pred_score")


@dataclass(frozen=True)
class ScoreBoard:
    """A materialized table with one row per labelled pair and an array of all models' scores.

    This lets any blend be computed as a column expression, with no further joins.
    """

    models: list[str]
    table: DataFrame

    @classmethod
    def align(cls, pairs: DataFrame, scores: DataFrame) -> "ScoreBoard":
        """Collect each model's max non-NaN score for every distinct pair in a single shuffle."""
        model_rows = scores.select("model").distinct().limit(MAX_MODELS + 1).collect()
        if len(model_rows) > MAX_MODELS:
            raise ValueError(f"At most {MAX_MODELS} models can be compared at once.")
        models = sorted(name for (name,) in model_rows)
        non_nan_score = F.nanvl("pred_score", F.lit(None))
        max_scores = [
            F.max(F.when(F.col("model") == model, non_nan_score)) for model in models
        ]
        aligned_df = (
            scores.select(*PAIR_KEY, "model", "pred_score")
            .unionByName(pairs.select(*PAIR_KEY, "label"), allowMissingColumns=True)
            .groupBy(*PAIR_KEY)
            .agg(
                F.max("label").alias("label"),
                F.array(*max_scores).cast("array<double>").alias("scores"),
            )
        )
        return cls(models, materialize(aligned_df.filter(F.isnotnull("label"))))

    @property
    def raw(self) -> dict[str, Column]:
        """Each model's score column, with missing scores filled with 0."""
        return {
            model: coalesce_zero(F.col("scores")[i])
            for i, model in enumerate(self.models)
        }

    @cached_property
    def rescaled(self) -> dict[str, Column]:
        """Each model's score column, min-max scaled to [0, 1]. Constant scores are unchanged."""
        score_ranges = (
            self.rows().groupBy("model").agg(F.min("pred_score"), F.max("pred_score"))
        )
        raw_scores = self.raw
        return raw_scores | {
            model: (raw_scores[model] - min_score) / (max_score - min_score)
            for model, min_score, max_score in score_ranges.collect()
            if min_score < max_score
        }

    def rows(self) -> DataFrame:
        """Return the raw scores in long format, one row per model and pair."""
        return unpivot_scores(self.table, self.raw)

    def unscored(self) -> DataFrame:
        """Return one row per model and pair with a missing score."""
        nullable_scores = {
            model: F.col("scores")[i] for i, model in enumerate(self.models)
        }
        return (
            unpivot_scores(self.table, nullable_scores)
            .filter(F.isnull("pred_score"))
            .drop("pred_score")
        )

    def map_by_model(self, variant: str) -> dict[str, float]:
        """Compute MAP@12 for each individual model."""
        return compute_map_by_model(self.rows(), variant, self.models)

    def blend(self, weights: Weights) -> Column:
        """Return the weighted sum of the rescaled scores, ignoring weights for unknown models."""
        terms = (
            score * weights[m] for m, score in self.rescaled.items() if weights.get(m)
        )
        return sum(terms, F.lit(0.0))

    def with_fused_ranks(self) -> DataFrame:
        """Return the table with rank fusion columns ``borda_score`` and ``reciprocal_score``."""
        sort_keys = {
            f"_rank_{i}": F.struct((0.0 - score).alias("score"), ARTICLE_COL)
            for i, score in enumerate(self.raw.values())
        }
        ranks = [F.col(name) for name in sort_keys]
        return with_dense_ranks(self.table, [CUSTOMER_COL], sort_keys).select(
            *self.table.columns,
            (1 / sum((rank - 1 for rank in ranks), F.lit(1.0))).alias("borda_score"),
            sum((1 / rank for rank in ranks), F.lit(0.0)).alias("reciprocal_score"),
        )


def equal_weights(models: Sequence[str]) -> dict[str, float]:
    """Return uniform weights for the given models."""
    return {model: 1 / len(models) for model in models}


def performance_weights(metric_by_model: Weights) -> dict[str, float]:
    """Return weights proportional to each model's metric, or equal weights if the total is 0."""
    total = sum(metric_by_model.values())
    return (
        {m: value / total for m, value in metric_by_model.items()}
        if total
        else equal_weights([*metric_by_model])
    )


def select_best_model(metric_by_model: Weights) -> str | None:
    """Return the model with the highest metric to nine decimals, breaking ties alphabetically."""
    return max(
        sorted(metric_by_model),
        key=lambda model: round(metric_by_model[model], 9),
        default=None,
    )


def percent_improvement(value: float, baseline: float | None) -> float | None:
    """Return the percentage improvement over the baseline, or None if the baseline is None or 0."""
    if not baseline:
        return None
    gain = 100 * (value - baseline) / baseline
    return gain if abs(gain) >= EPSILON else 0.0
