import numpy as np
import pytest

from tests.llm.support import random_text, collect_sorted_rows, table, words
from tests.support import read_table
from tillrank.llm import queries
from tillrank.llm.decontamination import (
    HammingIndex,
    decontaminate,
    find_leaks,
    weighted_jaccard,
    compute_window_simhashes,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 14])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64)
    bit_flips = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    probes = np.tile(fingerprints, 10) ^ bit_flips
    probe_indices, match_indices, _ = HammingIndex(fingerprints, radius).within_radius(
        probes
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(probe_indices, match_indices)) == set(zip(*expected))


@pytest.mark.parametrize("sizes", [[1, 10, 255], [7, 600]])
def test_window_simhashes_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(1).integers(1 << 64, size=1500, dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for size, actual in zip(sizes, compute_window_simhashes(hashes, sizes)):
        majority_bits = [
            bits[i : i + size].mean(axis=0) > 0.5 for i in range(1501 - size)
        ]
        assert np.array_equal(actual, np.packbits(majority_bits).view(np.uint64))


def test_weighted_jaccard_weights_shingles_by_frequency():
    assert weighted_jaccard(np.array([1, 1, 1, 2]), np.array([1, 2, 2, 3])) == 2 / 6


def test_detects_exact_and_edited_leaks_in_edge_case_rows(spark):
    short_words = words(12, 1, "äöüabc")
    long_words = words(300, 2)
    items = [
        (1, " ".join(short_words)),
        (2, " ".join(long_words)),
        (3, " ".join(long_words)),
        (4, None),
        (5, "a b"),
    ]
    edited_text = " ".join([*long_words[:150], "changed", *long_words[151:]])
    rows = [
        (1, f"{random_text(70_000, 3)} {' '.join(short_words)}"),
        (2, "“" + ",\xa0\n".join(short_words).upper() + "”"),
        (3, f"{random_text(10, 4)} {edited_text} {random_text(10, 5)}"),
        (
            4,
            f"{random_text(100, 6)} {' '.join(long_words[:200])} {random_text(100, 7)}",
        ),
        (5, " ".join(reversed(short_words))),
        (6, " ".join(short_words[:6])),
        (7, " ".join(short_words[6:])),
        (8, None),
        (9, ""),
        (10, "a b"),
        (None, " ".join(short_words * 2)),
    ]
    documents_df = table(spark, [*rows, rows[1]])
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    leaks_df = find_leaks(documents_df, benchmark_df, pass_bytes=700).drop("distance")
    assert collect_sorted_rows(leaks_df) == [
        (1, 1, 70_000, 1),
        (2, 1, 0, 1),
        (2, 1, 0, 1),
        (3, 2, 10, 291 / 301),
        (None, 1, 0, 1),
    ]
    clean_df = decontaminate(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {*range(4, 11), None}


def test_empty_tables(spark):
    rows = [(1, random_text(20, 1))]
    assert (
        find_leaks(table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)).count() == 0
    )
    assert (
        decontaminate(table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)).count()
        == 1
    )


def test_job_flags_documents_containing_benchmark_items(spark, shop):
    documents, items = (
        read_table(shop, f"{name}.parquet") for name in ("documents", "benchmark")
    )
    actual = documents.merge(
        queries.benchmark_leaks(spark, shop).toPandas(), how="outer"
    )
    expected_flags = [any(item in text for item in items.text) for text in actual.text]
    assert any(expected_flags) and list(actual.contaminated) == expected_flags
