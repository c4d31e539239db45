"""Approximate nearest-neighbour search over customers, with cost linear in the number of purchases.

For a given overlap, the customers with the fewest other articles have the highest cosine
similarity. Each article and article pair therefore acts as a blocking key, with a shortlist of
the buyers who have the smallest article sets. A customer is compared only with the shortlists
of their own articles and article pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.columns import ARTICLE_COL, CUSTOMER_COL, PAIR_KEY
from tillrank.functions.scalars import rounded_sort_key
from tillrank.operators.codes import Codes
from tillrank.operators.ranking import top_n_per_group
from tillrank.operators.skew import lookup_join
from tillrank.session import materialize, get_parallelism

NEIGHBOUR_COL = "neighbour_id"
NEIGHBOUR_PAIR_COLS = [CUSTOMER_COL, NEIGHBOUR_COL, "size", "neighbour_size"]
SHORTLISTS_PER_TASK = 50_000
LIST_ARTICLES = 256


def shortlist_meetings(owned: DataFrame, count: int, paired_articles: int) -> DataFrame:
    """Return one row per customer, blocking key and candidate neighbour on that key's shortlist.

    ``owned`` holds materialized distinct (customer, article) pairs with the customer's set ``size``.
    Article pairs are formed from each customer's ``paired_articles`` most popular articles, where
    overlaps are most likely. Shortlists are exploded only after repartitioning by customer, so
    grouping the result needs no further shuffle.
    """
    with_popularity = lookup_join(
        owned, owned.groupBy(ARTICLE_COL).count(), ARTICLE_COL
    )
    popular = top_n_per_group(
        with_popularity, [CUSTOMER_COL], [F.desc("count"), ARTICLE_COL], paired_articles
    )
    article_pairs = (
        popular.groupBy(CUSTOMER_COL, "size")
        .agg(F.collect_list(ARTICLE_COL).alias("articles"))
        .select("*", F.explode("articles").alias(ARTICLE_COL))
        .select(
            CUSTOMER_COL, "size", ARTICLE_COL, F.explode("articles").alias("second")
        )
        .filter(F.col(ARTICLE_COL) < F.col("second"))
    )
    blocking_key = [ARTICLE_COL, "second"]
    customer_blocks = materialize(
        article_pairs.unionByName(owned.withColumn("second", F.col(ARTICLE_COL)))
    )
    shortlists = (
        top_n_per_group(
            customer_blocks, blocking_key, ["size", CUSTOMER_COL], count + 1
        )
        .groupBy(*blocking_key)
        .agg(F.collect_list(F.struct(CUSTOMER_COL, "size")).alias("listed"))
        .filter(F.size("listed") > 1)
        .selectExpr(
            *blocking_key, f"listed.{CUSTOMER_COL} AS ids", "listed.size AS sizes"
        )
    )
    n_partitions = max(
        get_parallelism(customer_blocks), customer_blocks.count() // SHORTLISTS_PER_TASK
    )
    exploded_neighbours = F.inline(F.arrays_zip("ids", "sizes")).alias(
        NEIGHBOUR_COL, "neighbour_size"
    )
    return (
        lookup_join(customer_blocks, shortlists, blocking_key, "inner")
        .repartition(n_partitions, CUSTOMER_COL)
        .select(*blocking_key, CUSTOMER_COL, "size", exploded_neighbours)
        .filter(F.col(CUSTOMER_COL) != F.col(NEIGHBOUR_COL))
    )


def with_set_sizes(purchases: DataFrame) -> DataFrame:
    """Materialize the distinct (customer, article) pairs with each customer's article set ``size``."""
    distinct_pairs = purchases.select(*PAIR_KEY).distinct()
    set_sizes = distinct_pairs.groupBy(CUSTOMER_COL).agg(F.count("*").alias("size"))
    return materialize(lookup_join(distinct_pairs, set_sizes, CUSTOMER_COL, "inner"))


def _neighbour_sort_key(key: Column) -> Column:
    """Return a struct that is greater for a higher similarity ``key``, then for a lower neighbour id."""
    return F.struct(key.alias("key"), (-F.col(NEIGHBOUR_COL)).alias("precedence"))


def _overlaps(meetings: DataFrame, owned: DataFrame) -> DataFrame:
    """Compute the exact number of ``shared`` articles for each customer pair in ``meetings``.

    The smaller set is joined to the larger as an array and intersected with it. If the larger set
    exceeds ``LIST_ARTICLES``, each article of the smaller set is joined against it row by row
    instead, which keeps the cost per pair low even for very large sets.
    """
    is_smaller = F.col("size") <= F.col("neighbour_size")
    on_smaller = F.when(is_smaller, F.col(CUSTOMER_COL)).otherwise(
        F.col(NEIGHBOUR_COL)
    ) == F.col("smaller")
    on_larger = F.when(is_smaller, F.col(NEIGHBOUR_COL)).otherwise(
        F.col(CUSTOMER_COL)
    ) == F.col("larger")
    both_small = F.greatest("size", "neighbour_size") <= LIST_ARTICLES
    small_sets = owned.filter(F.col("size") <= LIST_ARTICLES)
    article_arrays = materialize(
        small_sets.groupBy(CUSTOMER_COL).agg(F.collect_list(ARTICLE_COL))
    )
    array_overlaps = (
        meetings.filter(both_small)
        .join(article_arrays.toDF("smaller", "mine"), on_smaller)
        .join(article_arrays.toDF("larger", "theirs"), on_larger)
        .select(
            *NEIGHBOUR_PAIR_COLS,
            F.size(F.array_intersect("mine", "theirs")).alias("shared"),
        )
    )
    return array_overlaps.unionByName(
        meetings.filter(~both_small)
        .join(owned.select(*PAIR_KEY).toDF("smaller", "mine"), on_smaller)
        .join(
            owned.select(*PAIR_KEY).toDF("larger", "theirs"),
            on_larger & F.expr("mine = theirs"),
        )
        .groupBy(*NEIGHBOUR_PAIR_COLS)
        .agg(F.count("*").alias("shared"))
    )


def find_approximate_neighbours(
    purchases: DataFrame,
    count: int = 20,
    min_similarity: float = 0.01,
    paired_articles: int = 12,
) -> DataFrame:
    """Return up to ``count`` neighbours per customer, with the exact cosine similarity of their article sets.

    Shortlist matches give a lower bound on the overlap of two customers. The exact overlap is then
    computed for the top ``2 * count`` candidates by lower-bound similarity. That step is skipped
    when the bound already equals the size of the smaller set, and a candidate is pruned when even
    that maximum overlap would not put it in the top ``count``.
    """
    customer_articles = with_set_sizes(purchases)
    codes = Codes.of(customer_articles, CUSTOMER_COL, ordered=True)
    customer_articles = materialize(codes.encode(customer_articles, CUSTOMER_COL))
    matches = shortlist_meetings(customer_articles, count, paired_articles)
    norm = F.sqrt(F.col("size") * F.col("neighbour_size"))
    min_overlap = F.size(
        F.array_union(F.collect_set(ARTICLE_COL), F.collect_set("second"))
    )
    overlap_bounds = matches.groupBy(*NEIGHBOUR_PAIR_COLS).agg(
        min_overlap.alias("shared")
    )
    lower_bound = rounded_sort_key(F.col("shared") / norm)
    max_overlap = F.least("size", "neighbour_size")
    candidates = top_n_per_group(
        overlap_bounds, [CUSTOMER_COL], [lower_bound.desc(), NEIGHBOUR_COL], 2 * count
    )
    cutoff_key = F.when(F.col("place") == count, _neighbour_sort_key(lower_bound))
    candidates = materialize(
        candidates.withColumn(
            "last", F.max(cutoff_key).over(Window.partitionBy(CUSTOMER_COL))
        )
        .filter(
            F.isnull("last")
            | (
                _neighbour_sort_key(rounded_sort_key(max_overlap / norm))
                >= F.col("last")
            )
        )
        .select(*NEIGHBOUR_PAIR_COLS, "shared")
    )
    is_exact = F.col("shared") == max_overlap
    scored = (
        candidates.filter(is_exact)
        .unionByName(_overlaps(candidates.filter(~is_exact), customer_articles))
        .select(
            CUSTOMER_COL, NEIGHBOUR_COL, (F.col("shared") / norm).alias("similarity")
        )
        .filter(
            rounded_sort_key("similarity") >= rounded_sort_key(F.lit(min_similarity))
        )
    )
    nearest = top_n_per_group(
        scored,
        [CUSTOMER_COL],
        [rounded_sort_key("similarity").desc(), NEIGHBOUR_COL],
        count,
    )
    return codes.decode(
        codes.decode(nearest.drop("place"), CUSTOMER_COL), NEIGHBOUR_COL
    )
