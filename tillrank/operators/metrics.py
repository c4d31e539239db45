"""Ranking metrics. Scores have the schema (model, customer_id, article_id, label, pred_score)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.arrays import total
from tillrank.functions.scalars import coalesce_zero, rounded_sort_key
from tillrank.operators.candidates import count_ground_truth_articles
from tillrank.operators.periods import PurchaseWindow
from tillrank.operators.ranking import top_n_per_group

DEFAULT_TOP_K = 12
CUTOFFS = (1, 3, 5, 10, 12)
RANKING_KEY = ["model", CUSTOMER_COL]


def build_hit_lists(
    scores: DataFrame, k: int = DEFAULT_TOP_K, exact_order: bool = False
) -> DataFrame:
    """Return ``n_pairs``, ``n_positive`` and the ranks of the top-k ``hits`` per model and customer.

    All metrics are derived from these columns. Scores are compared at nine decimal places unless
    ``exact_order`` is set, and ties are broken by ascending article id.
    """
    score = F.col("pred_score") if exact_order else rounded_sort_key("pred_score")
    is_positive = F.col("label") == 1
    hits = (
        top_n_per_group(scores, RANKING_KEY, [score.desc(), ARTICLE_COL], k)
        .groupBy(*RANKING_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(is_positive, F.col("place")))).alias(
                "hits"
            )
        )
    )
    counts = scores.groupBy(*RANKING_KEY).agg(
        F.count("*").alias("n_pairs"), F.count_if(is_positive).alias("n_positive")
    )
    return counts.join(hits, RANKING_KEY)


def _summed_precision() -> Column:
    return total(F.transform("hits", lambda rank, index: (index + 1) / rank))


def _discounted_gain(ranks: Column | str) -> Column:
    return total(F.transform(ranks, lambda rank: 1 / F.log2(rank + 1)))


def mean_average_precision(variant: str, k: int = DEFAULT_TOP_K) -> Column:
    """Return an aggregate expression for MAP over hit lists.

    The variant determines the denominator and which customers are included:

    - 'min_k': divide by min(positives, k); average over customers with a hit.
    - 'truth': divide by the number of positives; average over customers with a hit.
    - 'hits_skip': divide by the number of hits; average over customers with a hit.
    - 'hits': divide by the number of hits; average over customers with a positive, scoring those
      without a hit as 0.
    """
    n_hits = F.size("hits")
    n_positive = F.col("n_positive")
    denominators = {
        "min_k": F.least(n_positive, F.lit(k)),
        "truth": n_positive,
        "hits_skip": n_hits,
        "hits": n_hits,
    }
    precision = F.when(n_hits > 0, _summed_precision() / denominators[variant])
    return coalesce_zero(
        F.avg(precision.when(n_positive > 0, 0.0) if variant == "hits" else precision)
    )


def compute_map_by_model(
    scores: DataFrame, variant: str, models: Sequence[str]
) -> dict[str, float]:
    """Return MAP@12 by model name, defaulting to 0 for any of ``models`` without scores."""
    map_by_model = (
        build_hit_lists(scores).groupBy("model").agg(mean_average_precision(variant))
    )
    return dict.fromkeys(models, 0.0) | dict(map_by_model.collect())


def compute_map(scores: DataFrame, variant: str) -> float:
    """Return MAP@12 for a single model's scores."""
    return compute_map_by_model(
        scores.withColumn("model", F.lit("only")), variant, ["only"]
    )["only"]


def compute_map_variants(hit_lists: DataFrame) -> DataFrame:
    """Compute all four MAP variants per model, with the customer counts they are averaged over."""
    return hit_lists.groupBy("model").agg(
        F.count_if(F.col("n_positive") > 0).alias("n_with_positive"),
        F.count_if(F.size("hits") > 0).alias("n_with_hit"),
        *(
            mean_average_precision(variant).alias(f"map_{variant}")
            for variant in ("min_k", "hits", "truth", "hits_skip")
        ),
    )


def compute_metrics_at_k(
    hit_lists: DataFrame, cutoffs: Sequence[int] = CUTOFFS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MAP, precision, recall and NDCG per model, ``by`` group and cutoff from a single ranking."""
    hits_at_k = hit_lists.withColumn("k", F.explode(F.lit(list(cutoffs)))).withColumn(
        "hits", F.filter("hits", lambda rank: rank <= F.col("k"))
    )
    n_hits = F.size("hits")
    n_positive = F.col("n_positive")
    n_recommended = F.least("n_pairs", "k")
    ideal_dcg = _discounted_gain(
        F.sequence(F.lit(1), F.least(n_positive, n_recommended))
    )
    ndcg = _discounted_gain("hits") / ideal_dcg
    return hits_at_k.groupBy("model", *by, "k").agg(
        mean_average_precision("truth").alias("map_at_k"),
        F.avg(n_hits / n_recommended).alias("precision_at_k"),
        coalesce_zero(F.avg(F.when(n_positive > 0, n_hits / n_positive))).alias(
            "recall_at_k"
        ),
        coalesce_zero(F.avg(F.when(n_positive > 0, ndcg))).alias("ndcg_at_k"),
    )


def build_comparison_table(
    metrics: DataFrame, cutoffs: Sequence[int] = CUTOFFS, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the output of ``compute_metrics_at_k`` to one row per ``by`` group and model.

    Within each group, models are sorted by descending MAP at the last cutoff.
    """
    pivot_aggs = [
        F.max(F.when(F.col("k") == k, F.col(f"{metric}_at_k"))).alias(
            f"{metric}_at_{k}"
        )
        for metric in ("map", "precision", "recall", "ndcg")
        for k in cutoffs
    ]
    pivoted = metrics.groupBy(*by, "model").agg(*pivot_aggs)
    return pivoted.orderBy(*by, F.desc(f"map_at_{cutoffs[-1]}"), "model")


def metrics_against_purchases(
    scores: DataFrame, purchase_window: PurchaseWindow
) -> DataFrame:
    """Compute MAP@12 and recall against all validation purchases, for cold-start and regular customers."""
    relabelled = scores.drop("label").join(
        purchase_window.truth.withColumn("label", F.lit(1)), PAIR_KEY, "left"
    )
    buyers = count_ground_truth_articles(purchase_window.truth).join(
        purchase_window.training.groupBy(CUSTOMER_COL).count(), CUSTOMER_COL, "left"
    )
    segment = F.when(F.col("count") > 1, "regular").otherwise("cold_start")
    n_purchased = F.col("purchased_count")
    return (
        build_hit_lists(relabelled, exact_order=True)
        .join(buyers, CUSTOMER_COL)
        .groupBy("model", segment.alias("segment"))
        .agg(
            F.count("*").alias("n_customers"),
            F.avg(
                _summed_precision() / F.least(n_purchased, F.lit(DEFAULT_TOP_K))
            ).alias("map_at_12"),
            F.avg(F.size("hits") / n_purchased).alias("recall_at_12"),
        )
    )


def build_recommendation_lists(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each customer's top-k article ids in rank order as a space-separated ``prediction``."""
    top_k = top_n_per_group(
        scores, [CUSTOMER_COL], [rounded_sort_key("pred_score").desc(), ARTICLE_COL], k
    )
    article_ids = F.sort_array(F.collect_list(F.struct("place", ARTICLE_COL)))[
        ARTICLE_COL
    ]
    return top_k.groupBy(CUSTOMER_COL).agg(
        F.array_join(article_ids.cast("array<string>"), " ").alias("prediction"),
        F.count("*").cast("int").alias("n_articles"),
    )
