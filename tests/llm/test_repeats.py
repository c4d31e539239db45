import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, table
from tests.support import read_table
from tillrank.llm import queries, repeats
from tillrank.llm.suffix_array import build_suffix_array
from tillrank.llm.texts import SpanHasher


def brute_force_repeat_masks(texts: list[str | None], length: int) -> list[np.ndarray]:
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    masks = [np.zeros(len(content), bool) for content in contents]
    for content, mask in zip(contents, masks):
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                mask[i : i + length] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def assert_repeats_match_brute_force(spark, rows, length, **kwargs):
    actual = repeats.find_repeats(table(spark, rows), length, **kwargs).collect()
    masks = brute_force_repeat_masks([text for _, text in rows], length)
    assert Counter(
        (*row.document[:2], *map(tuple, row.spans)) for row in actual
    ) == Counter((*row, *mask_to_spans(mask)) for row, mask in zip(rows, masks))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.text("abc\0", max_size=5), st.integers(1, 12)), max_size=12)
)
def test_suffix_array_sorts_repetitive_strings(parts):
    text = "".join(part * count for part, count in parts).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_suffix_array_sorts_long_text_in_batches():
    text = (random_text(1500, 1, letters="abc") * 2).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_hash_collisions_are_not_reported_as_repeats():
    # A Thue-Morse string and its complement collide under every polynomial hash modulo 2**64.
    thue_morse = np.array([i.bit_count() % 2 for i in range(2048)], np.uint16)
    symbols = np.concatenate([thue_morse + 1, 2 - thue_morse])
    hasher = SpanHasher()
    assert len(set(hasher.windows(symbols, 2048)[[0, 2048]])) == 1
    assert not repeats._find_repeated_windows(
        symbols, np.arange(4096) % 2048 == 0, 2048, hasher
    ).any()


def test_edge_case_rows_at_production_length(spark):
    passage = random_text(100, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, f"A{passage[:400]}B"),
        (4, f"C{passage[:400]}D"),
        (5, f"E{passage[:399]}F"),
        (6, passage[:200]),
        (7, passage[200:400]),
        (8, "x" * 400),
        (9, "y" * 401),
        (10, "ab" * 201),
        (11, "é" * 150 + random_text(30, 2)),
        (11, "é" * 150 + random_text(30, 2)),
        (11, random_text(90, 3)),
        (None, random_text(50, 4) + passage),
        (12, random_text(30_000, 5) + passage + "z" * 100_000 + random_text(200, 5)),
    ]
    assert_repeats_match_brute_force(spark, rows, 400)


def test_repartitions_skewed_anchors_without_losing_repeats(spark):
    rng = random.Random(1)
    passage = random_text(12, 1)
    affixes = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(400)]
    rows = [(i, affixes[i] + passage[: 20 + i % 40] + affixes[-i]) for i in range(300)]
    assert_repeats_match_brute_force(spark, rows, 32, crowd=3, block_pieces=4)


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = random_text(10, 1)
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ©{passage}è"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    documents_df = table(spark, rows)
    trimmed_df = repeats.remove_repeats(documents_df, 20)
    assert trimmed_df.columns == documents_df.columns
    assert {row[:2] for row in trimmed_df.collect()} == {
        (1, "one  end"),
        (2, "two "),
        *rows[3:],
    }


def test_empty_table_and_invalid_length(spark):
    assert repeats.remove_repeats(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        repeats.find_repeats(table(spark, []), 0)


def test_job_matches_brute_force(spark, small_shop):
    documents = read_table(small_shop, "documents.parquet")
    actual = {
        row.doc_id: row[1:]
        for row in queries.repeated_passages(spark, small_shop).collect()
    }
    masks = brute_force_repeat_masks(list(documents.text), 400)
    assert any(mask.any() for mask in masks)
    for doc_id, text, mask in zip(documents.doc_id, documents.text, masks, strict=True):
        digest = hashlib.sha256(
            np.frombuffer(text.encode(), np.uint8)[~mask]
        ).hexdigest()
        assert actual[doc_id] == (
            len(mask),
            mask.sum(),
            len(mask_to_spans(mask)),
            digest,
        )
