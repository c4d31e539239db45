"""Merge per-strategy candidates into a single pool and evaluate its recall and coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.scalars import EPSILON, flag, coalesce_zero, safe_divide
from tillrank.operators.ranking import top_n_per_group
from tillrank.operators.skew import lookup_join
from tillrank.operators.statistics import with_global_aggregate

STRATEGIES = [
    "repurchase",
    "popularity",
    "copurchase",
    "userknn",
    "category",
    "text_similarity",
]
STRATEGY_SCORE_COLS = {strategy: f"{strategy}_score" for strategy in STRATEGIES}


def union_strategy_candidates(
    candidates_by_strategy: Mapping[str, DataFrame],
) -> DataFrame:
    """Union per-strategy candidate tables into (customer_id, article_id, strategy, score) rows."""
    strategy_dfs = (
        df.select(
            *PAIR_KEY,
            F.lit(strategy).alias("strategy"),
            F.col(STRATEGY_SCORE_COLS[strategy]).alias("score"),
        )
        for strategy, df in candidates_by_strategy.items()
    )
    return reduce(DataFrame.union, strategy_dfs)


def merge(strategy_candidates: DataFrame, score_threshold: float = 0.0) -> DataFrame:
    """Pivot to one row per pair with each strategy's max score (default 0) in one aggregation.

    ``n_strategies`` counts the scores above ``score_threshold``.
    """
    max_scores = [
        coalesce_zero(
            F.max(F.when(F.col("strategy") == strategy, F.col("score")))
        ).alias(score_col)
        for strategy, score_col in STRATEGY_SCORE_COLS.items()
    ]
    n_strategies = sum(
        flag(F.col(score_col) > score_threshold)
        for score_col in STRATEGY_SCORE_COLS.values()
    )
    return (
        strategy_candidates.groupBy(*PAIR_KEY)
        .agg(*max_scores)
        .withColumn("n_strategies", n_strategies)
    )


def summarise_strategy_overlap(candidates: DataFrame) -> DataFrame:
    """Return the count and percentage of candidates for each value of ``n_strategies``."""
    counts = candidates.groupBy("n_strategies").agg(F.count("*").alias("n_candidates"))
    percentage = (100 * F.col("n_candidates") / F.col("overall")).alias("pct")
    return with_global_aggregate(counts, F.sum("n_candidates")).select(
        *counts.columns, percentage
    )


def count_ground_truth_articles(ground_truth: DataFrame) -> DataFrame:
    """Count each customer's articles, given distinct ground-truth pairs."""
    return ground_truth.groupBy(CUSTOMER_COL).agg(F.count("*").alias("purchased_count"))


def _with_hits(candidates: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Filter candidates to customers in the ground truth and flag purchased pairs as ``hit``."""
    buyer_candidates = lookup_join(
        candidates,
        ground_truth.select(CUSTOMER_COL).distinct(),
        CUSTOMER_COL,
        "left_semi",
    )
    labelled = buyer_candidates.join(
        ground_truth.withColumn("hit", F.lit(True)), PAIR_KEY, "left"
    )
    return labelled.withColumn("hit", F.isnotnull("hit"))


def compute_recall_at_k(
    candidates: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int] = (12, 50, 100),
) -> DataFrame:
    """Compute mean recall@k over buyers at each cutoff, ranking candidates by ``n_strategies``."""
    top_candidates = top_n_per_group(
        candidates, [CUSTOMER_COL], [F.desc("n_strategies"), ARTICLE_COL], max(cutoffs)
    )
    hits = top_candidates.join(ground_truth, PAIR_KEY, "left_semi").groupBy(
        CUSTOMER_COL
    )
    hits = hits.agg(
        *(F.count_if(F.col("place") <= k).alias(f"hits_{k}") for k in cutoffs)
    )
    metric_structs = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_customers"),
            coalesce_zero(F.avg(safe_divide(f"hits_{k}", "purchased_count"))).alias(
                "mean_recall"
            ),
        )
        for k in cutoffs
    ]
    buyers = count_ground_truth_articles(ground_truth).join(hits, CUSTOMER_COL, "left")
    return buyers.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def coverage(candidates: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute the fraction of each buyer's purchases covered by their distinct candidates."""
    candidate_counts = (
        _with_hits(candidates, ground_truth)
        .groupBy(CUSTOMER_COL)
        .agg(
            F.count("*").alias("candidates_count"),
            F.count_if("hit").alias("items_in_candidates"),
        )
    )
    buyers = (
        count_ground_truth_articles(ground_truth)
        .join(candidate_counts, CUSTOMER_COL, "left")
        .fillna(0)
    )
    return buyers.withColumn(
        "coverage", F.col("items_in_candidates") / F.col("purchased_count")
    )


def backtest_strategies(candidates: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count each strategy's candidates for buyers, its hits, and the hits unique to it."""
    proposed_flags = {
        strategy: F.col(score_col) > EPSILON
        for strategy, score_col in STRATEGY_SCORE_COLS.items()
    }
    is_single_strategy = sum(map(flag, proposed_flags.values())) == 1
    metric_structs = [
        F.struct(
            F.lit(strategy).alias("strategy"),
            F.count_if(is_proposed).alias("n_proposed"),
            F.count_if(is_proposed & F.col("hit")).alias("n_hits"),
            F.count_if(is_proposed & F.col("hit") & is_single_strategy).alias(
                "n_sole_hits"
            ),
        )
        for strategy, is_proposed in proposed_flags.items()
    ]
    counts = (
        _with_hits(candidates, ground_truth)
        .agg(F.array(*metric_structs).alias("rows"))
        .select(F.inline("rows"))
    )
    return counts.withColumns(
        {
            "hit_rate": safe_divide("n_hits", "n_proposed"),
            "truth_share": safe_divide("n_hits", F.lit(ground_truth.count())),
        }
    )
