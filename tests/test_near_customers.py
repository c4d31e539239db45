"""Neighbour search pairs customers by integer surrogate key and returns their original IDs."""

from tillrank.operators import near_customers
from tillrank.session import create_small_dataframe


def test_candidate_pairs_use_integer_keys_and_ties_break_by_customer_id(
    spark, monkeypatch
):
    seen_dtypes = set()
    original_fn = near_customers.shortlist_meetings

    def spy(customer_articles_df, *args):
        seen_dtypes.update(dict(customer_articles_df.dtypes).values())
        return original_fn(customer_articles_df, *args)

    monkeypatch.setattr(near_customers, "shortlist_meetings", spy)
    rows = [("9", 1), ("10", 1), ("10", 1), ("8", 1)]
    purchases_df = create_small_dataframe(
        spark, rows, "customer_id string, article_id bigint"
    )
    actual = near_customers.find_approximate_neighbours(purchases_df, count=1).collect()
    assert sorted(actual) == [("10", "8", 1), ("8", "10", 1), ("9", "10", 1)]
    assert seen_dtypes == {"bigint"}


def test_overlap_is_computed_only_for_unresolved_pairs_with_short_or_long_histories(
    spark, monkeypatch
):
    compared_sizes = []
    original_fn = near_customers._overlaps

    def spy(candidate_pairs_df, customer_articles_df):
        compared_sizes.extend(
            candidate_pairs_df.select("size", "neighbour_size").collect()
        )
        return original_fn(candidate_pairs_df, customer_articles_df)

    monkeypatch.setattr(near_customers, "_overlaps", spy)
    monkeypatch.setattr(near_customers, "LIST_ARTICLES", 4)
    article_sets = {
        "a": {0},
        "b": {0, 1, 2, 100},
        "c": {0, 1, 2, 101},
        "d": {*range(16)},
    }
    rows = [
        (customer_id, article_id)
        for customer_id in article_sets
        for article_id in article_sets[customer_id]
    ]
    purchases_df = create_small_dataframe(
        spark, rows, "customer_id string, article_id bigint"
    )
    actual = near_customers.find_approximate_neighbours(
        purchases_df, paired_articles=2
    ).collect()
    pairs = [
        (a, b, article_sets[a], article_sets[b])
        for a in article_sets
        for b in article_sets
        if a != b
    ]
    assert sorted(actual) == [
        (a, b, len(x & y) / (len(x) * len(y)) ** 0.5) for a, b, x, y in pairs
    ]
    assert sorted(compared_sizes) == sorted([(4, 4), (4, 16), (16, 4)] * 2)
