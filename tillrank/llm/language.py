"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.functions.batches import to_numbers
from tillrank.llm.tables import repartition_texts
from tillrank.llm.texts import TEXT_BATCH_BYTES, sizes_to_offsets, slice_by_bytes

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_CELLS = 1 << 26
NUM_SHARDS = 16
SPACE = ord(" ")
NGRAM_COUNTS_SCHEMA = "lang string, shard bigint, counts array<bigint>"


def _iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield (first row index, lowercased texts) in chunks. Oversized texts span several chunks."""
    for rows in slice_by_bytes(texts):
        lowercased = pc.utf8_lower(texts[rows]).fill_null("").to_pylist()
        for start in range(0, max(map(len, lowercased)), TEXT_BATCH_BYTES):
            yield rows.start, [
                text[start : start + TEXT_BATCH_BYTES] for text in lowercased
            ]


@dataclass(frozen=True)
class NGramFeaturizer:
    """Extract all character n-grams up to length ``longest``, hashed to ``bits`` bits.

    Text is lowercased, and each run of non-letters between letters collapses to a single space.
    """

    longest: int = 4
    bits: int = 17

    def extract(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse features as (row indices, row offsets, buckets) per chunk and n-gram length.

        Texts with no letters produce no row.
        """
        for first_row, chunk in _iter_text_chunks(texts):
            codepoints = np.frombuffer(
                "".join(f" {t}" for t in chunk).encode("utf-32-le"), np.uint32
            )
            alphabet = np.arange(codepoints.max() + 1, dtype=np.uint32).view("U1")
            is_letter = np.strings.isalpha(alphabet).take(codepoints)
            keep_mask = is_letter | np.append(is_letter[1:], False)
            chars = np.where(is_letter, codepoints, np.uint32(SPACE))[keep_mask]
            lengths = np.add.reduceat(
                keep_mask, sizes_to_offsets([len(t) + 1 for t in chunk])[:-1], dtype=int
            )
            rows = np.flatnonzero(lengths)
            # Pad each text with spaces so that its trailing n-grams do not overlap the next text.
            pad_positions = np.repeat(np.cumsum(lengths[rows]), self.longest)
            chars = np.insert(chars, pad_positions, SPACE)
            text_mask = np.ones(len(chars), bool)
            text_mask[pad_positions + np.arange(len(pad_positions))] = False
            hashes = np.zeros(len(chars), np.uint32)
            for n in range(self.longest if len(rows) else 0):
                hashes[: len(chars) - n] ^= chars[n:]
                hashes *= np.uint32(0x9E3779B1)
                buckets = (hashes[text_mask] >> (32 - self.bits)).astype(np.intp)
                yield first_row + rows, sizes_to_offsets(lengths[rows])[:-1], buckets
                hashes ^= hashes >> 15


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and n-gram bucket log-likelihoods for each language."""

    features: NGramFeaturizer
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        log_joint = (
            np.zeros((len(self.languages), len(texts))) + self.log_priors[:, None]
        )
        has_features = np.zeros(len(texts), bool)
        for rows, starts, buckets in self.features.extract(texts):
            for lang_log_joint, log_likelihoods in zip(log_joint, self.log_chances):
                lang_log_joint[rows] += np.add.reduceat(
                    log_likelihoods.take(buckets), starts, dtype=np.float64
                )
                has_features[rows] = True
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if has_features.any():
            log_joint = log_joint[:, has_features]
            label_indices[has_features] = log_joint.argmax(axis=0)
            scores[has_features] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang`` and ``score`` (0 to 1) for each text, without truncating it.

        Ties are broken alphabetically by language. A text that is null or has no letters is
        labelled ``und`` with score 0, as is every text if the model has no languages.
        """
        model_args = self.features, self.languages, self.log_priors
        broadcast_likelihoods = spark.sparkContext.broadcast(self.log_chances)

        def classify(texts: pa.Array) -> pa.Array:
            return LanguageModel(*model_args, broadcast_likelihoods.value).classify(
                texts
            )

        return F.arrow_udf(classify, "lang string, score double")(
            F.make_valid_utf8(text)
        )


def _counts_to_batch(counts: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
    languages, shards = zip(*counts)
    return pa.record_batch(
        {"lang": languages, "shard": shards, "counts": list(counts.values())}
    )


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum count vectors by language and shard in a single streaming pass."""
    totals = {}
    for batch in batches:
        keys = zip(batch["lang"].to_pylist(), batch["shard"].to_pylist())
        for key, counts in zip(keys, batch["counts"]):
            totals[key] = totals.get(key, 0) + to_numbers(counts.values)
    for key, total in totals.items():
        yield _counts_to_batch({key: total})


def _count_ngrams(labelled_docs: DataFrame, featurizer: NGramFeaturizer) -> DataFrame:
    """Count n-gram bucket occurrences, split into ``NUM_SHARDS`` vectors per language."""

    def count_by_language(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(1 << featurizer.bits, np.int64)
                for _, _, buckets in featurizer.extract(texts):
                    counts += np.bincount(buckets, minlength=len(counts))
                shards = enumerate(np.split(counts, NUM_SHARDS))
                yield _counts_to_batch(
                    {(language, shard): shard_counts for shard, shard_counts in shards}
                )

    labelled_docs = repartition_texts(labelled_docs)
    partial_counts = labelled_docs.mapInArrow(
        lambda batches: _sum_counts(count_by_language(batches)), NGRAM_COUNTS_SCHEMA
    )
    return partial_counts.repartition("lang", "shard").mapInArrow(
        _sum_counts, NGRAM_COUNTS_SCHEMA
    )


def fit_language_model(
    documents: DataFrame,
    featurizer: NGramFeaturizer = NGramFeaturizer(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are all counted, and a null text contributes only to its language's prior.
    Empty input gives a model with no languages. The model is collected to the driver and broadcast,
    so a ``ValueError`` is raised if languages times buckets exceeds ``MAX_MODEL_CELLS``.
    """
    text = F.make_valid_utf8("text").alias("text")
    labelled_docs = documents.select(F.col("lang").cast("string").alias("lang"), text)
    labelled_docs = labelled_docs.dropna(subset="lang")
    max_languages = MAX_MODEL_CELLS >> featurizer.bits
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {featurizer.bits} hash bits."
        )

    shards = _count_ngrams(labelled_docs, featurizer).toArrow()
    shards = shards.sort_by([("lang", "ascending"), ("shard", "ascending")])
    counts = to_numbers(pc.list_flatten(shards["counts"])).reshape(
        -1, 1 << featurizer.bits
    )
    likelihoods = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        featurizer,
        list(doc_counts),
        np.log(priors),
        np.log(likelihoods).astype(np.float32),
    )
