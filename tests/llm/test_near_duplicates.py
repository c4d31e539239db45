import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, collect_sorted_rows, table, words
from tillrank.llm import near_duplicates, tables
from tillrank.llm.components import connected_components
from tillrank.llm.near_duplicates import (
    MinMaxHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillrank.llm.texts import SpanHasher
from tillrank.session import create_small_dataframe


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows, shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        num_shingles = max(len(tokens) - shingle_words + 1, 1) if tokens else 0
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_words]) for i in range(num_shingles)
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_components(shingles, edges)
    return sorted(
        ((i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles), key=repr
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    base_words = words(103, 1)
    long_text = random_text(60_000, 2)
    texts = [None, "", " \t\n", None, "One two", "one\x0bTWO ", "two one"]
    texts += ["É", "é", "a\xa0b", "a b"]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:83]),
        " ".join(base_words[21:]),
        "ha " * 9,
        "ha " * 4,
    ]
    rows = list(
        enumerate(
            [*texts, long_text, f"{long_text} more", long_text[: len(long_text) // 2]],
            -3,
        )
    )
    result_df = find_near_duplicate_groups(
        table(spark, rows * 2 + [(None, long_text)]), MinMaxHashConfig(4)
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(rows, 4)


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "POSTINGS_PER_TASK", 7)
    rng = random.Random(1)
    base_words = words(80, 1)
    source_words = words(400, 2)
    texts = [" ".join(source_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        f"{random_text(60, 3)} {random_text(rng.randint(5, 20), 100 + i)}"
        for i in range(150)
    ]
    for _ in range(300):
        edit_positions = rng.sample(range(0, 80, 4), 3)
        texts.append(
            " ".join(
                "edit" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert collect_sorted_rows(
        find_near_duplicate_groups(table(spark, rows))
    ) == brute_force_duplicate_groups(rows, 5)


def test_finds_edges_between_non_hub_documents(spark):
    class SingleBucketConfig(MinMaxHashConfig):
        def buckets(self, signatures):
            return np.zeros((signatures.shape[1], 1), np.int64)

    rng = random.Random(2)
    source_words = words(1500, 1)
    starts = rng.sample(range(1400), 200)
    rows = [
        (start, " ".join(source_words[start : start + rng.randint(40, 70)]))
        for start in starts
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(table(spark, rows), SingleBucketConfig(bands=1))
    ) == brute_force_duplicate_groups(rows, 5)


@pytest.mark.parametrize("hub", [0, 2999])
def test_skew_join_splits_hot_hub_regardless_of_id(spark, hub, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "200k"
    )
    shingles = F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda n: F.xxhash64("id", n)
    )
    shingles_df = session.range(3000).select(
        F.col("id").alias("node"), shingles.alias("shingles")
    )
    pairs_df = shingles_df.select("node", F.lit(hub).cast("bigint").alias("hub"))
    edges_df = near_duplicates._verify_candidate_pairs(
        *map(tables.checkpoint, (pairs_df, shingles_df)), MinMaxHashConfig()
    )
    assert edges_df.collect() == [(hub, hub)]
    edges_df.explain()
    assert "(skew=true) [hub" in capsys.readouterr().out


def test_min_and_max_hashes_estimate_jaccard_similarity():
    config = MinMaxHashConfig(shingle_words=1, bands=2000)
    base_words = words(300, 1)
    texts = pa.array([" ".join(base_words[:240]), " ".join(base_words[60:])])
    hashes, offsets = config.sets(texts, SpanHasher())
    signatures = config.signatures(hashes, offsets[:-1])
    np.testing.assert_allclose(
        (signatures[:, 0] == signatures[:, 1]).mean(axis=0), 0.6, atol=0.03
    )


def test_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(1000), 150)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:140]),
        nodes[140:142],
    ]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=30
    )
    roots = reference_components(nodes, edges)
    assert sorted(result_df.collect()) == sorted(
        (n, root) for n, root in roots.items() if n != root
    )


def test_deduplication_preserves_columns_and_keeps_one_row_per_group(spark):
    text = random_text(50, 1)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (4, "other"),
        (4, "twice"),
        (5, None),
        (None, text),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert {row[:2] for row in deduplicated_df.collect()} == set(rows[1:])


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).count() == 0
