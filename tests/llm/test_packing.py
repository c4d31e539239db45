import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, collect_sorted_rows, table
from tests.support import read_table
from tillrank.llm import packing_plan, queries, tokens
from tillrank.llm.packing import assemble_sequences, pack_documents
from tillrank.llm.tokens import TextEncoder, read_tokenizer_definition

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\x1c\x85.,'|<>é漢😀1aZ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer_definition())


def reference_token_ids(encoder: TextEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_token_ids_match(encoder: TextEncoder, texts: list[str | None]):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])]
    assert actual == [reference_token_ids(encoder, text) for text in texts]


def sequence_lengths(chunks, window: int):
    chunks = chunks.sort_values(["sequence_id", "offset"])
    by_sequence = chunks.groupby("sequence_id")["length"]
    assert (by_sequence.cumsum() - chunks["length"] == chunks.offset).all()
    assert list(by_sequence.groups) == list(range(by_sequence.ngroups))
    assert chunks["length"].min() > 0 and by_sequence.sum().max() <= window
    return by_sequence.sum()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_token_ids_match(encoder, texts)


def test_encodes_words_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    encoder = TextEncoder(read_tokenizer_definition())
    for seed in (1, 2, 3, 2):
        assert_token_ids_match(encoder, [random_text(100, seed), random_text(50, 1)])
    assert len(encoder._remembered) == 100


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert_token_ids_match(
        TextEncoder(read_tokenizer_definition(str(path))),
        ["It's  Two.Words ", None, "é 12"],
    )


def test_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((20, 60))
    target = rng.normal(size=20)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and abs(neg_gradient @ solution) < 1e-8
    )


def test_nnls_packs_perfectly_packable_histogram():
    rng = np.random.default_rng(1)
    split_points = np.sort(rng.integers(1, 256, (50_000, 2)), axis=1)
    histogram = np.bincount(
        4 * np.diff(split_points, prepend=0, append=256).ravel(), minlength=1025
    )
    histogram[0], total = 0, histogram[1:].sum()
    patterns = list(packing_plan._iter_nnls_patterns(histogram))
    assert all(
        sum(lengths.elements()) == 1024 and lengths.total() <= 3
        for lengths, _ in patterns
    )
    assert 0 <= histogram.min() and histogram.sum() < 0.005 * total


def test_packing_preserves_tokens_of_edge_case_rows(spark, encoder):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(20_000, 1)),
    ]
    rows += [(i, "word " * 40) for i in range(10, 210)]
    chunks_df = pack_documents(table(spark, rows), window=64)
    assert (sequence_lengths(chunks_df.toPandas(), 64)[:-1] == 64).all()
    packed_bytes = b"".join(row.ids for row in assemble_sequences(chunks_df).collect())
    expected = Counter(
        i for _, text in rows for i in [*reference_token_ids(encoder, text), 0]
    )
    assert Counter(np.frombuffer(packed_bytes, "<u2").tolist()) == expected
    assert collect_sorted_rows(
        pack_documents(table(spark, rows[::-1]).repartition(11), 64)
    ) == collect_sorted_rows(chunks_df)


def test_job_packs_every_token_once_with_little_padding(spark, shop, encoder):
    documents = read_table(shop, "documents.parquet").set_index("doc_id")
    chunks = queries.packed_sequences(spark, shop).toPandas()
    assert sequence_lengths(chunks, 1024).mean() > 0.995 * 1024
    assert set(chunks.doc_id) == set(documents.index)
    for doc_id, doc_chunks in chunks.sort_values("start").groupby("doc_id"):
        token_ids = np.array(
            [*reference_token_ids(encoder, documents.text[doc_id]), 0], "<u4"
        )
        assert [*doc_chunks.start, len(token_ids)] == [
            0,
            *doc_chunks["length"].cumsum(),
        ]
        assert set(doc_chunks.doc_tokens) == {len(token_ids)}
        assert list(doc_chunks.ids_crc32) == [
            zlib.crc32(chunk) for chunk in np.split(token_ids, doc_chunks.start[1:])
        ]


def test_empty_table(spark):
    assert pack_documents(table(spark, [])).count() == 0
