"""Near-duplicate document clustering with min-max hashing (Ji et al., 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each
value matches between two sets with probability equal to their Jaccard similarity, so a signature
needs half the hashing of plain MinHash. Sets that match on a whole band share an LSH bucket.

Buckets are never expanded into all pairs, and their size is not capped:

1. Identical sets are deduplicated into a single node.
2. Each bucket member is compared with the bucket's hub (its most central member) on the full sets.
3. If a bucket's non-hub members still span several components, an edge may have been missed. An
   exact prefix filter on those members' rarest shingles finds the remaining candidate pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.batches import to_list_array
from tillrank.llm.components import connected_components
from tillrank.llm.tables import (
    broadcast_if_small,
    checkpoint,
    repartition_texts,
    exclude_documents,
)
from tillrank.llm.texts import (
    NON_WHITESPACE,
    SpanHasher,
    sizes_to_offsets,
    splitmix64,
    shingles,
    rebatch_by_bytes,
)
from tillrank.operators.ranking import top_n_per_group
from tillrank.operators.skew import lookup_join, salted_join

POSTINGS_PER_TASK = 1000


@dataclass(frozen=True)
class MinMaxHashConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the defaults, the probability that two sets exactly at the threshold share no bucket is
    about 5e-8 (at most 7e-7 for the smallest sets). Lower thresholds need more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    permutations_per_band: int = 2
    seed: int = 1

    def sets(
        self, texts: pa.Array, hasher: SpanHasher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words, offsets = hasher.words(texts, NON_WHITESPACE)
        word_counts = np.diff(offsets)
        pad_counts = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        padded = np.insert(words, np.repeat(offsets[1:], pad_counts), 0)
        hashes, offsets = shingles(
            padded, sizes_to_offsets(word_counts + pad_counts), self.shingle_words
        )
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][word_counts > 0]] = True
        return hashes[is_first], sizes_to_offsets(is_first)[offsets]

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum hash for each permutation and non-empty set."""
        num_perms = self.bands * self.permutations_per_band
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(num_perms, 2), dtype=np.uint32
        )
        values = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        signatures = np.empty((num_perms, len(starts), 2), np.uint32)
        for min_max, (multiplier, increment) in zip(signatures, coefficients):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            min_max[:, 0] = np.minimum.reduceat(permuted, starts)
            min_max[:, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each set."""
        keys = splitmix64(np.arange(self.bands, dtype=np.uint64))[:, None]
        for band_values in np.split(
            signatures.view(np.uint64)[..., 0], self.permutations_per_band
        ):
            keys = splitmix64(keys ^ band_values)
        return keys.T.view(np.int64)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that matches a set of ``size``, given their overlap."""
        return (
            F.floor(overlap.cast("bigint") * (100 + self.percent) / self.percent) - size
        )


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each shingle set."""
    prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = (
        hashes.cumsum(),
        splitmix64(hashes).cumsum(),
    )
    return pa.array(
        [digest.tobytes() for digest in np.diff(prefix_sums[offsets], axis=0)],
        pa.binary(),
    )


def _compute_sketches(texts: DataFrame, config: MinMaxHashConfig) -> DataFrame:
    """Compute the shingle set size, digest and LSH buckets for each id."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in rebatch_by_bytes(batches, "text"):
            hashes, offsets = config.sets(batch["text"], hasher)
            sizes = np.diff(offsets)
            buckets = np.zeros((len(batch), config.bands), np.int64)
            buckets[sizes > 0] = config.buckets(
                config.signatures(hashes, offsets[:-1][sizes > 0])
            )
            columns = [
                batch["node"],
                sizes,
                _compute_set_digests(hashes, offsets),
                to_list_array(buckets),
            ]
            yield pa.record_batch(columns, ["node", "size", "digest", "buckets"])

    schema = "node bigint, size bigint, digest binary, buckets array<bigint>"
    return top_n_per_group(
        repartition_texts(texts).mapInArrow(sketch_batches, schema),
        ["node"],
        ["digest"],
        1,
    )


def _compute_shingle_sets(
    texts: DataFrame, node_digests: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Compute the shingle sets of the texts whose node and digest appear in ``node_digests``."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in rebatch_by_bytes(batches, "text"):
            hashes, offsets = config.sets(batch["text"], hasher)
            shingle_sets = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            digest_matches = pc.equal(
                _compute_set_digests(hashes, offsets), batch["digest"]
            )
            yield pa.record_batch(
                {"node": batch["node"], "shingles": shingle_sets}
            ).filter(digest_matches)

    selected_texts = texts.join(broadcast_if_small(checkpoint(node_digests)), "node")
    return selected_texts.mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _assign_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair bucket members with their ``hub``, the member whose shared buckets are largest in total."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = lookup_join(memberships, shared_buckets, "bucket", "inner")
    members = checkpoint(members.select("bucket", "node", centrality))
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return lookup_join(members.drop("company"), hubs, "bucket", "inner").filter(
        "node != hub"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Return the distinct (``node``, ``hub``) pairs whose exact similarity meets the threshold.

    A single hub can appear in a large fraction of the pairs, so its set is joined last to avoid
    shuffling it once per pair. By then the rows carry the nodes' sets, so Spark's skew detection,
    which is based on bytes, reflects the hub's real cost and splits its partition.
    """
    overlap = F.size(F.array_intersect("shingles", "hub_set"))
    return (
        pairs.groupBy(F.least("node", "hub"), F.greatest("node", "hub"))
        .agg(F.min("node").alias("node"), F.max("hub").alias("hub"))
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("hub", "hub_set"), "hub")
        .filter(
            F.size("hub_set") <= config.largest_partner(F.size("shingles"), overlap)
        )
        .select("node", "hub")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, "node")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _build_prefix_index(shingle_sets: DataFrame, config: MinMaxHashConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a set shares with a near-duplicate.

    The overlap is then limited to that shingle and the more frequent ones, which gives ``reach``,
    an upper bound on the size of the matching set.
    """
    postings = shingle_sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    max_match_size = config.largest_partner(F.col("size"), F.col("remaining"))
    return (
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(max_match_size >= F.col("remaining"))
        .select("shingle", "node", "size", max_match_size.alias("reach"))
    )


def _filter_cross_component_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep the prefix entries that could link two components.

    ``majority`` flags the entries in the component that has the most entries for their shingle.
    """
    cross_component_shingles = (
        prefixes.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter(F.col("components") > 1)
    )
    return (
        lookup_join(prefixes, cross_component_shingles, "shingle", "inner")
        .filter("reach >= least_size AND size <= most_reach")
        .select(
            *prefixes.columns,
            (F.col("component") == F.col("largest")).alias("majority")
        )
    )


def _find_cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Find cross-component pairs that share a prefix shingle and satisfy both size bounds.

    In every such pair, one set is outside the shingle's largest component and the smaller set has
    ``reach >= size``. The join keys encode both conditions to avoid self-joining a large group.
    """
    allows_own_size = F.col("reach") >= F.col("size")
    probes = (
        prefixes.filter("NOT majority")
        .withColumn(
            "kind", F.explode(F.array_distinct(F.array(F.lit(True), ~allows_own_size)))
        )
        .select(
            F.xxhash64("shingle", "kind").alias("key"), F.struct("*").alias("other")
        )
    )
    candidates = prefixes.filter(allows_own_size | F.col("majority"))
    candidates = candidates.withColumn("key", F.xxhash64("shingle", allows_own_size))
    return (
        salted_join(probes, candidates, "key", "node", POSTINGS_PER_TASK)
        .filter(
            "component != other.component AND size <= other.reach AND other.size <= reach"
        )
        .select("node", F.col("other.node").alias("hub"))
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Return the connected component of each node that is connected to a smaller node id."""
    hub_pairs = checkpoint(_assign_bucket_hubs(nodes))
    candidate_nodes = hub_pairs.select(
        F.explode(F.array("node", "hub")).alias("node")
    ).distinct()
    node_digests = nodes.select("node", "digest").join(candidate_nodes, "node")
    shingle_sets = checkpoint(_compute_shingle_sets(texts, node_digests, config))
    components = connected_components(
        _verify_candidate_pairs(hub_pairs, shingle_sets, config)
    )

    split_buckets = (
        _with_component(hub_pairs, components)
        .groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        lookup_join(hub_pairs, split_buckets, "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    prefixes = _build_prefix_index(
        shingle_sets.join(broadcast_if_small(checkpoint(unresolved_nodes)), "node"),
        config,
    )
    candidate_prefixes = checkpoint(
        _filter_cross_component_prefixes(
            checkpoint(_with_component(prefixes, components))
        )
    )
    if candidate_prefixes.isEmpty():
        return components
    return connected_components(
        components.union(
            _verify_candidate_pairs(
                _find_cross_component_pairs(candidate_prefixes), shingle_sets, config
            )
        )
    )


def find_near_duplicate_groups(
    documents: DataFrame, config: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Each document is
    represented by the set of 64-bit hashes of the word shingles in its full ``text``; a text
    shorter than one shingle yields a single shingle. Documents are linked when their Jaccard
    similarity is at least ``config.percent`` percent. Each connected component is identified by
    its smallest id, which is the document that is kept.

    Null, empty and blank texts have an empty set and match nothing. Rows with a null id are
    ignored, and duplicate ids are resolved to the text with the smallest digest. Empty input
    returns no rows.
    """
    node_id = F.col("doc_id").cast("bigint").alias("node")
    texts = documents.select(
        node_id, F.col("text").cast("binary").alias("text")
    ).dropna(subset="node")
    sketches = checkpoint(_compute_sketches(texts, config))
    nodes = checkpoint(
        top_n_per_group(sketches.filter("size > 0"), ["digest"], ["node"], 1)
    )
    clustered_nodes = _with_component(
        nodes.select("node", "digest"), _cluster_nodes(nodes, texts, config)
    )
    component_id = F.coalesce("component", "node")
    return lookup_join(sketches, clustered_nodes.drop("node"), "digest").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Drop ids not kept by ``find_near_duplicate_groups``, preserving all columns and null ids."""
    return exclude_documents(
        documents, find_near_duplicate_groups(documents, config).filter("NOT kept")
    )
