"""Ranking features of customers, articles and candidate pairs, all from training purchases.

The purchases are summed once per customer and article. Both sides' features are roll-ups of
that summary, so none of their distinct counts needs a pass of its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CATEGORY_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.scalars import (
    EPSILON,
    time_decay,
    flag,
    coalesce_zero,
    safe_divide,
    snap_to_zero,
)
from tillrank.operators.candidates import STRATEGY_SCORE_COLS
from tillrank.operators.ranking import top_n_per_group, with_dense_ranks
from tillrank.operators.recall import (
    POPULARITY_DAYS,
    POPULARITY_DECAY,
    normalised_popularity,
)
from tillrank.operators.skew import lookup_join
from tillrank.operators.statistics import exact_median, compute_modes
from tillrank.session import materialize

LAST_WEEK_DAYS = 7
TREND_DAYS = 15
# The position and the days given to an article that the customer never bought.
NEVER_BOUGHT_DAYS = 365
# Added to divisors that may be close to zero.
PRICE_GUARD, SCORE_GUARD = 0.01, 0.001

# The category codes that an article brings into the features.
ARTICLE_CODE_COLS = [
    "product_type_no",
    "graphical_appearance_no",
    "colour_group_code",
    "perceived_colour_value_id",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
]
DEMOGRAPHIC_COLS = ["age", "fn", "active"]
RANKED_SCORE_COLS = [
    score for name, score in STRATEGY_SCORE_COLS.items() if name != "text_similarity"
]

# The feature columns of the matrix by family, in their order.
FEATURE_FAMILIES = {
    "recall": [*STRATEGY_SCORE_COLS.values(), "n_strategies"],
    "pair_history": [
        "has_purchased_item",
        "purchase_position",
        "days_since_item_purchase",
        "category_match",
        "price_vs_user_avg",
        "is_cheaper_than_usual",
    ],
    "pair_rank": [
        "copurchase_score_normalized",
        "has_copurchase_signal",
        *(f"{score}_rank" for score in RANKED_SCORE_COLS),
        "overall_rank",
    ],
    "customer": [
        "n_purchases",
        "user_avg_price",
        "user_std_price",
        "user_min_price",
        "user_max_price",
        "days_since_first_purchase",
        "days_since_last_purchase",
        "purchase_frequency",
        "n_purchases_last_week",
        "avg_price_last_week",
        "is_active_last_week",
        "n_unique_articles",
        "n_unique_categories",
        "exploration_rate",
        *DEMOGRAPHIC_COLS,
        "purchase_trend",
    ],
    "article": [
        "total_sales",
        "n_unique_buyers",
        "item_avg_price",
        "item_std_price",
        "days_since_first_sale",
        "days_since_last_sale",
        "sales_frequency",
        "sales_last_week",
        "buyers_last_week",
        "sales_trend",
        "item_popularity_score",
    ],
    "article_code": ARTICLE_CODE_COLS,
}

_MIN_MAX_AGGS = {
    "first_days_ago": (F.max, "days_ago"),
    "last_days_ago": (F.min, "days_ago"),
    "min_price": (F.min, "price"),
    "max_price": (F.max, "price"),
}


def feature_names(*families: str) -> list[str]:
    """The columns of the given families, or of all."""
    return [
        name
        for family in families or FEATURE_FAMILIES
        for name in FEATURE_FAMILIES[family]
    ]


def _additive_aggs() -> dict[str, Column]:
    days_ago = F.col("days_ago")
    price = F.col("price")
    last_week = days_ago <= LAST_WEEK_DAYS
    popular = days_ago <= POPULARITY_DAYS
    return {
        "pairs": F.max(F.lit(1)),
        "units": F.count("*"),
        "priced": F.count(price),
        "price_sum": F.sum(price),
        "price_squares": F.sum(price * price),
        "week_pairs": F.max(flag(last_week)),
        "week_units": F.count_if(last_week),
        "week_priced": F.count(F.when(last_week, price)),
        "week_price_sum": F.sum(F.when(last_week, price)),
        "recent_units": F.count_if(days_ago <= TREND_DAYS),
        "older_units": F.count_if(days_ago.between(TREND_DAYS + 1, 2 * TREND_DAYS)),
        "weighted_purchases": F.sum(
            flag(popular) * time_decay(days_ago, POPULARITY_DECAY)
        ),
        "unique_buyers": F.max(flag(popular)),
    }


def summarise_sales(training: DataFrame) -> DataFrame:
    """The sums and extremes behind all features, per customer and article."""
    return training.groupBy(*PAIR_KEY).agg(
        *(figure.alias(name) for name, figure in _additive_aggs().items()),
        *(
            extreme(source).alias(name)
            for name, (extreme, source) in _MIN_MAX_AGGS.items()
        ),
    )


def _rollup_aggs() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _additive_aggs()),
        *(extreme(name).alias(name) for name, (extreme, _) in _MIN_MAX_AGGS.items()),
    ]


def _mean_price() -> Column:
    return snap_to_zero(F.try_divide("price_sum", "priced"))


def _price_stddev() -> Column:
    """The sample standard deviation. Equal prices give exactly 0, not the sums' rounding error."""
    variance = F.expr("(price_squares - price_sum * price_sum / priced) / (priced - 1)")
    varies = F.col("min_price") < F.col("max_price")
    return F.when(
        F.col("priced") > 1, snap_to_zero(flag(varies) * F.sqrt(F.abs(variance)))
    )


def _units_per_day() -> Column:
    return F.col("units") / (F.col("first_days_ago") + 1)


def _purchase_trend() -> Column:
    """The growth of purchases from the period before last to the last one."""
    return (F.col("recent_units") - F.col("older_units")) / (F.col("older_units") + 1)


def build_customer_purchase_features(
    sales: DataFrame, articles: DataFrame
) -> DataFrame:
    """The 'customer' features that come from purchases, and each one's ``favourite_category``."""
    by_category = sales.join(
        articles.select(ARTICLE_COL, CATEGORY_COL), ARTICLE_COL, "left"
    )
    standing = F.when(
        F.isnotnull(CATEGORY_COL),
        F.struct("units", -F.col(CATEGORY_COL).cast("bigint")),
    )
    return (
        by_category.groupBy(CUSTOMER_COL, CATEGORY_COL)
        .agg(*_rollup_aggs())
        .groupBy(CUSTOMER_COL)
        .agg(
            *_rollup_aggs(),
            F.count(CATEGORY_COL).alias("n_unique_categories"),
            F.max_by(CATEGORY_COL, standing).alias("favourite_category"),
        )
        .select(
            CUSTOMER_COL,
            F.col("units").alias("n_purchases"),
            _mean_price().alias("user_avg_price"),
            _price_stddev().alias("user_std_price"),
            snap_to_zero(F.col("min_price")).alias("user_min_price"),
            snap_to_zero(F.col("max_price")).alias("user_max_price"),
            F.col("first_days_ago").alias("days_since_first_purchase"),
            F.col("last_days_ago").alias("days_since_last_purchase"),
            _units_per_day().alias("purchase_frequency"),
            F.col("week_units").alias("n_purchases_last_week"),
            snap_to_zero(safe_divide("week_price_sum", "week_priced")).alias(
                "avg_price_last_week"
            ),
            flag(F.col("week_units") > 0).alias("is_active_last_week"),
            F.col("pairs").alias("n_unique_articles"),
            "n_unique_categories",
            (F.col("pairs") / F.col("units")).alias("exploration_rate"),
            _purchase_trend().alias("purchase_trend"),
            "favourite_category",
        )
    )


def build_customer_features(
    sales: DataFrame, shoppers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Habits with demographics. A missing age is the buyers' median, a missing flag 0."""
    people = shoppers.select(
        CUSTOMER_COL, *(F.col(name).cast("double") for name in DEMOGRAPHIC_COLS)
    )
    buyers = materialize(
        build_customer_purchase_features(sales, articles).join(
            people, CUSTOMER_COL, "left"
        )
    )
    return (
        buyers.fillna(0, ["fn", "active"])
        .withColumn("age", F.coalesce("age", F.lit(exact_median(buyers, "age"))))
        .select(CUSTOMER_COL, *FEATURE_FAMILIES["customer"], "favourite_category")
    )


def build_article_features(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """The 'article' and 'article_code' features of everything that sold in training."""
    totals = materialize(sales.groupBy(ARTICLE_COL).agg(*_rollup_aggs()))
    return totals.join(
        articles.select(ARTICLE_COL, *ARTICLE_CODE_COLS), ARTICLE_COL, "left"
    ).select(
        ARTICLE_COL,
        F.col("units").alias("total_sales"),
        F.col("pairs").alias("n_unique_buyers"),
        _mean_price().alias("item_avg_price"),
        _price_stddev().alias("item_std_price"),
        F.col("first_days_ago").alias("days_since_first_sale"),
        F.col("last_days_ago").alias("days_since_last_sale"),
        _units_per_day().alias("sales_frequency"),
        F.col("week_units").alias("sales_last_week"),
        F.col("week_pairs").alias("buyers_last_week"),
        _purchase_trend().alias("sales_trend"),
        snap_to_zero(normalised_popularity(totals)).alias("item_popularity_score"),
        *ARTICLE_CODE_COLS,
    )


def _compute_purchase_positions(training: DataFrame) -> DataFrame:
    """Where each article first appears among a customer's purchases, newest first.

    Positions are capped, so no more of a history than that is numbered.
    """
    newest = top_n_per_group(
        training, [CUSTOMER_COL], ["days_ago", ARTICLE_COL], NEVER_BOUGHT_DAYS
    )
    return newest.groupBy(*PAIR_KEY).agg((F.min("place") - 1).alias("position"))


def with_entity_features(
    pairs: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    by_customer: bool = False,
) -> DataFrame:
    """Add customer and article features to pairs; they are null for anyone without a history.

    The last join, whose features are never shuffled with the pairs, is by article or by customer.
    """
    if not by_customer:
        return lookup_join(
            lookup_join(pairs, customers, CUSTOMER_COL), articles, ARTICLE_COL
        )
    names = [
        ARTICLE_COL,
        CUSTOMER_COL,
        *pairs.columns,
        *customers.columns,
        *articles.columns,
    ]
    both = lookup_join(
        lookup_join(pairs, articles, ARTICLE_COL), customers, CUSTOMER_COL
    )
    return both.select(*dict.fromkeys(names))


@dataclass(frozen=True)
class PurchaseHistory:
    """The training purchases with their stored summary and the feature tables made from it."""

    training: DataFrame
    sales: DataFrame
    customers: DataFrame
    articles: DataFrame

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Add customer and article features, and the 'pair_history' that relates the two.

        Customers are joined last, which leaves each one's pairs together.
        """
        last_bought = self.sales.select(*PAIR_KEY, "last_days_ago")
        bought = last_bought.join(
            _compute_purchase_positions(self.training), PAIR_KEY, "left"
        )
        known = with_entity_features(
            pairs.join(bought, PAIR_KEY, "left"),
            self.customers,
            self.articles,
            by_customer=True,
        )
        surcharge = F.col("item_avg_price") - F.col("user_avg_price")
        relations = {
            "has_purchased_item": flag(F.isnotnull("last_days_ago")),
            "purchase_position": F.least("position", F.lit(NEVER_BOUGHT_DAYS)).cast(
                "int"
            ),
            "days_since_item_purchase": F.coalesce(
                "last_days_ago", F.lit(NEVER_BOUGHT_DAYS)
            ),
            "category_match": flag(F.col(CATEGORY_COL) == F.col("favourite_category")),
            "price_vs_user_avg": snap_to_zero(
                safe_divide(surcharge, F.col("user_std_price") + PRICE_GUARD)
            ),
            "is_cheaper_than_usual": flag(surcharge < -EPSILON),
        }
        return known.withColumns(relations).drop(
            "last_days_ago", "position", "favourite_category"
        )


def with_rank_features(pool: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Add the 'pair_rank' features, which compare a candidate with the customer's other ones.

    The pool is read several times, so pass a stored one, or else its stored ``pairs``.
    """
    descending = {f"{score}_rank": 0.0 - F.col(score) for score in RANKED_SCORE_COLS}
    descending["overall_rank"] = -F.col("n_strategies")
    copurchase = F.col("copurchase_score")
    return (
        with_dense_ranks(
            pool, [CUSTOMER_COL], descending, members=pairs, peak=F.max(copurchase)
        )
        .withColumn(
            "copurchase_score_normalized",
            safe_divide(copurchase, F.col("peak") + SCORE_GUARD),
        )
        .withColumn("has_copurchase_signal", flag(copurchase > 0))
        .select(*pool.columns, *FEATURE_FAMILIES["pair_rank"])
    )


def assemble_matrix(pool: DataFrame, history: PurchaseHistory) -> DataFrame:
    """Every candidate of a stored pool with the features of all families, and no gaps.

    A missing code becomes the most frequent one over the pool, any other gap 0.
    """
    votes = pool.groupBy(ARTICLE_COL).count().join(history.articles, ARTICLE_COL)
    matrix = with_rank_features(history.describe(pool), pool).select(
        *PAIR_KEY, *feature_names()
    )
    return require_complete_features(
        matrix.fillna(compute_modes(votes, ARTICLE_CODE_COLS, "count")).fillna(0),
        feature_names(),
    )


def require_complete_features(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """The same rows, but computing them fails at the first null or NaN among these features."""
    # NaN sorts above every number, so it is the greatest value wherever it occurs.
    values = ", ".join(f"coalesce(double({name}), double('NaN'))" for name in names)
    problem = F.raise_error(
        F.format_string("The features of %s and %d have a gap.", *PAIR_KEY)
    )
    checked = F.when(F.expr(f"isnan(greatest(0, {values}))"), problem).otherwise(
        F.col(ARTICLE_COL)
    )
    return matrix.withColumn(ARTICLE_COL, checked)


def profile_features(labelled: DataFrame, names: Sequence[str]) -> DataFrame:
    """Range, mean, variance and absolute correlation with the label; gaps count as 0."""
    values = labelled.unpivot("label", list(names), "feature", "value")
    value = coalesce_zero("value").cast("double")
    varies = (F.min(value) < F.max(value)) & (F.min("label") < F.max("label"))
    correlation = F.covar_samp(value, "label") / F.sqrt(
        F.var_samp(value) * F.var_samp("label")
    )
    return values.groupBy("feature").agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.var_samp(value).alias("variance"),
        F.when(varies, F.abs(correlation)).alias("abs_correlation"),
    )
