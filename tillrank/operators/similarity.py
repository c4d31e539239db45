"""Exact similarities between the rows of a sparse matrix, without materializing all pairs.

A matrix is a DataFrame of unique (row, feature, weight) cells with positive weights: customers by
articles, articles by customers, or articles by baskets. Each cell is replicated to many tiles, so
string ids are encoded as integers before the shuffle. Rows with too many cells for a tile ("long"
rows, such as bestsellers) are excluded from the tiles and multiplied with a join instead.
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.arrays import dot
from tillrank.functions.batches import encode, index_in, to_numbers
from tillrank.functions.scalars import SCORE_ROUNDING_SCALE, rounded_sort_key
from tillrank.functions.sparse import SparseTile, top_k_per_row
from tillrank.operators.codes import Codes
from tillrank.operators.ranking import top_n_per_group
from tillrank.operators.skew import (
    broadcast_if_small,
    lookup_join,
    find_oversized_groups,
)
from tillrank.operators.tiles import Grid, multiply_cells
from tillrank.session import materialize, get_parallelism

# Minimum amount of work that justifies the overhead of another task.
TASK_CELLS, TASK_PRODUCTS = 100_000, 10_000_000
LONG_ROWS_PER_BLOCK = 4


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity score computed from the dot product and squared norms of two rows.

    Scores subject to floating-point error are compared at nine decimal places. Integers and
    ratios of integers are compared exactly.
    """

    score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    noisy: bool = False

    def key(self, score: np.ndarray | float) -> np.ndarray | float:
        return np.rint(score * SCORE_ROUNDING_SCALE) if self.noisy else score

    def column_key(self, score: Column) -> Column:
        return rounded_sort_key(score) if self.noisy else score


SIMILARITY_MEASURES = {
    "product": SimilarityMeasure(lambda product, left_sq_norm, right_sq_norm: product),
    "jaccard": SimilarityMeasure(
        lambda product, left_sq_norm, right_sq_norm: product
        / (left_sq_norm + right_sq_norm - product)
    ),
    "cosine": SimilarityMeasure(
        lambda product, left_sq_norm, right_sq_norm: product
        / (left_sq_norm * right_sq_norm) ** 0.5,
        noisy=True,
    ),
}


@dataclass(frozen=True)
class TilingConfig:
    """Size limits that control how the work is partitioned. They never affect results.

    Enable ``lists_first`` when most features have very few cells, as baskets do.
    """

    block_cells: int = 1_000_000
    tile_products: int = 500_000_000
    hub_rows: int = 2_000
    max_hubs: int = 16
    list_cells: int = 128
    tile_results: int = 2_000_000
    lists_first: bool = False


@dataclass(frozen=True)
class _SearchParams:
    """Neighbour count, similarity measure and thresholds for a nearest-neighbour search."""

    count: int
    measure: str
    min_product: float
    min_score: float

    def scored(self, products: DataFrame, cells: DataFrame) -> DataFrame:
        """Add ``score`` to each pair, dropping self-pairs and pairs below either threshold."""
        similarity = SIMILARITY_MEASURES[self.measure]
        sq_norms = cells.groupBy("row").agg(_squared_norm())
        pairs = products.filter(
            (F.col("product") >= self.min_product) & F.expr("row != neighbour")
        )
        if self.measure != "product":
            pairs = lookup_join(
                pairs, sq_norms.toDF("neighbour", "theirs"), "neighbour"
            )
            pairs = lookup_join(pairs, sq_norms.toDF("row", "mine"), "row")
        score = similarity.score(F.col("product"), F.col("mine"), F.col("theirs"))
        pairs = pairs.filter(
            similarity.column_key(score) >= similarity.column_key(F.lit(self.min_score))
        )
        return pairs.select("row", "neighbour", "product", score.alias("score"))

    def best(self, candidates: DataFrame) -> DataFrame:
        """Materialize the top neighbours of each row, with their rank in ``place``."""
        sort_key = SIMILARITY_MEASURES[self.measure].column_key(F.col("score"))
        return materialize(
            top_n_per_group(
                candidates, ["row"], [sort_key.desc(), "neighbour"], self.count
            )
        )


@dataclass(frozen=True)
class _Workload:
    """A matrix's cell count, hubs (features in very many rows) and non-hub product count."""

    cells: int
    hubs: list
    products: float

    @classmethod
    def of(cls, cells: DataFrame, tiling: TilingConfig) -> "_Workload":
        degrees = cells.groupBy("feature").agg(F.count("*").alias("rows"))
        degree_stats = degrees.agg(
            F.sum("rows"), F.sum(F.pow("rows", 2)), F.max("rows")
        ).first()
        n_cells, n_products, max_degree = (stat or 0 for stat in degree_stats)
        hubs = []
        if max_degree > tiling.hub_rows and tiling.max_hubs:
            hub_candidates = degrees.filter(F.col("rows") > tiling.hub_rows)
            hubs = (
                hub_candidates.orderBy(F.desc("rows"), "feature")
                .limit(tiling.max_hubs)
                .collect()
            )
        return cls(
            n_cells,
            [hub.feature for hub in hubs],
            n_products - sum(h.rows**2 for h in hubs),
        )

    def grid(self, n_left_cells: int, tiling: TilingConfig, parallelism: int) -> Grid:
        """Plan tiles bounded in cells and products, using full parallelism when worthwhile."""
        n_products = self.products * min(1, n_left_cells / max(self.cells, 1))
        max_useful_tasks = (
            n_left_cells + self.cells
        ) / TASK_CELLS + n_products / TASK_PRODUCTS
        min_tiles = max(
            min(parallelism, max_useful_tasks), n_products / tiling.tile_products
        )
        return Grid.covering(n_left_cells, self.cells, tiling.block_cells, min_tiles)

    def is_hub(self) -> Column:
        return F.col("feature").isin(self.hubs)

    def hub_weights(self, cells: DataFrame) -> DataFrame:
        """Return a dense array of hub weights for each row that has a hub feature."""
        weights = [
            F.max(F.when(F.col("feature") == hub, F.col("weight")).otherwise(0.0))
            for hub in self.hubs
        ]
        return (
            cells.filter(self.is_hub())
            .groupBy("row")
            .agg(F.array(*weights).alias("hubs"))
        )

    def held_hubs(self, cells: DataFrame) -> DataFrame:
        """Return a sparse array of (hub index, weight) for each row that has a hub feature."""
        hub_index = (
            F.array_position(F.array(*map(F.lit, self.hubs)), F.col("feature")) - 1
        )
        hub_entries = F.sort_array(
            F.collect_list(F.struct(hub_index.cast("int").alias("hub"), "weight"))
        )
        return cells.filter(self.is_hub()).groupBy("row").agg(hub_entries.alias("hubs"))


class _TileMatrix:
    """The cells on one side of a tile, with rows indexed in id order."""

    def __init__(self, cells: pa.Table, features: pa.Array):
        feature_indices = index_in(cells["feature"], features)
        self.cells = cells
        self.features = feature_indices
        is_shared = feature_indices >= 0
        if not is_shared.all():
            self.cells = cells.filter(is_shared)
            self.features = feature_indices[is_shared]
        self.rows, self.ids = encode(self.cells["row"])
        self.weights = to_numbers(self.cells["weight"])
        self.shape = (len(self.ids), len(features))

    def by_row(self, mask: np.ndarray | slice = slice(None)) -> SparseTile:
        return SparseTile.of(
            self.rows[mask], self.features[mask], self.weights[mask], self.shape
        )

    def by_feature(self) -> SparseTile:
        return SparseTile.of(self.features, self.rows, self.weights, self.shape[::-1])

    def side_by_side(
        self, left_weights: np.ndarray, right_weights: np.ndarray
    ) -> SparseTile:
        """Horizontally stack two sets of weights for the same cells, doubling the features."""
        n_rows, n_features = self.shape
        weights = np.concatenate([left_weights, right_weights])
        columns = np.concatenate([self.features, self.features + n_features])
        mask = weights > 0
        return SparseTile.of(
            np.tile(self.rows, 2)[mask],
            columns[mask],
            weights[mask],
            (n_rows, 2 * n_features),
        )

    def squares(self) -> np.ndarray:
        sq_norms = np.zeros(len(self.ids))
        sq_norms[self.rows] = to_numbers(self.cells["square"])
        return sq_norms

    def hubs(self, count: int) -> np.ndarray:
        weights = np.zeros((count, len(self.ids)))
        if count and self.cells["hubs"].null_count < len(self.cells):
            hub_lists = self.cells["hubs"].combine_chunks()
            hub_indices, hub_weights = map(to_numbers, hub_lists.flatten().flatten())
            weights[
                hub_indices, self.rows[to_numbers(hub_lists.value_parent_indices())]
            ] = hub_weights
        return weights


def _build_tile_matrices(
    left: pa.Table, right: pa.Table
) -> tuple[_TileMatrix, _TileMatrix]:
    features = left["feature"].unique()
    return _TileMatrix(left, features), _TileMatrix(right, features)


def _build_pair_table(
    left_matrix: _TileMatrix, right_matrix: _TileMatrix, found: list, values: list[str]
) -> pa.Table:
    """Drain the (row index, neighbour index, *values) chunks in ``found`` into an Arrow table.

    Each chunk becomes its own record batch, so the results are never held in memory twice.
    """
    if not found:
        found.append(
            [np.empty(0, dtype) for dtype in (int, int, *[float] * len(values))]
        )
    batches = []
    while found:
        row_indices, neighbour_indices, *columns = found.pop(0)
        ids = [
            left_matrix.ids.take(row_indices),
            right_matrix.ids.take(neighbour_indices),
        ]
        batches.append(pa.record_batch([*ids, *columns], ["row", "neighbour", *values]))
    return pa.Table.from_batches(batches)


def to_matrix_cells(
    df: DataFrame, row_col: str, feature: Column, weight: Column
) -> DataFrame:
    """Project a DataFrame to the (row, feature, weight) matrix schema."""
    return df.select(
        F.col(row_col).alias("row"),
        feature.alias("feature"),
        weight.cast("double").alias("weight"),
    )


def _squared_norm() -> Column:
    return F.sum(F.pow("weight", 2)).alias("square")


def _with_squared_norms(cells: DataFrame) -> DataFrame:
    return lookup_join(cells, cells.groupBy("row").agg(_squared_norm()), "row", "inner")


def _filter_to_probes(df: DataFrame, probes: DataFrame | None) -> DataFrame:
    return df if probes is None else lookup_join(df, probes, "row", "left_semi")


def _find_long_rows(cells: DataFrame, tiling: TilingConfig) -> list:
    """Collect the ids of rows that would dominate a block. There are at most a few per block."""
    max_cells = math.ceil(tiling.block_cells / LONG_ROWS_PER_BLOCK)
    return [
        group.row
        for group in find_oversized_groups(cells, ["row"], max_cells).collect()
    ]


def _dot_products_by_join(long_row_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Materialize the dot ``product`` of each long row with each ``neighbour``, itself included."""
    row_cells = long_row_cells.select("row", "feature", "weight")
    neighbour_cells = cells.select("row", "feature", "weight").toDF(
        "neighbour", "feature", "theirs"
    )
    pairs = lookup_join(neighbour_cells, row_cells, "feature", "inner").groupBy(
        "row", "neighbour"
    )
    return materialize(
        pairs.agg(F.sum(F.col("weight") * F.col("theirs")).alias("product"))
    )


def _symmetrise_products(products: DataFrame, is_long: Column) -> DataFrame:
    """Add the reverse pair for each product between a long row and a short row."""
    reversed_pairs = products.toDF("neighbour", "row", "product").filter(~is_long)
    return products.unionByName(reversed_pairs)


def find_nearest_neighbours(
    cells: DataFrame,
    count: int,
    measure: str,
    *,
    probes: DataFrame | None = None,
    min_product: float = 0,
    min_score: float = 0,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each row's ``count`` nearest neighbours as (row, neighbour, product, score, place).

    Neighbours are other rows that share a feature, and ties are broken by ascending id.
    ``probes``, a DataFrame with a single id column, restricts which rows are queried.

    With ``lists_first``, features with few cells are multiplied directly from their posting
    lists. Only rows that also have a more frequent feature are searched in tiles.
    """
    cells = materialize(cells)
    params = _SearchParams(count, measure, min_product, min_score)
    probes = None if probes is None else probes.toDF("row").distinct()
    if not tiling.lists_first:
        return _find_neighbours_in_tiles(cells, probes, params, tiling)
    frequent_features = materialize(
        find_oversized_groups(cells, ["feature"], tiling.list_cells)
    )
    if frequent_features.isEmpty():
        return params.best(
            params.scored(
                _filter_to_probes(_dot_products_from_posting_lists(cells), probes),
                cells,
            )
        )
    frequent_features = broadcast_if_small(frequent_features)
    tiled_rows = materialize(
        cells.join(frequent_features, "feature", "left_semi").select("row").distinct()
    )
    posting_products = _dot_products_from_posting_lists(
        cells.join(frequent_features, "feature", "left_anti")
    )
    posting_products = lookup_join(
        _filter_to_probes(posting_products, probes), tiled_rows, "row", "left_anti"
    )
    tiled_neighbours = _find_neighbours_in_tiles(
        cells, _filter_to_probes(tiled_rows, probes), params, tiling
    )
    return params.best(params.scored(posting_products, cells)).unionByName(
        tiled_neighbours
    )


def _pairs_from_posting_lists(cells: DataFrame, *values: str) -> DataFrame:
    """Pair up each feature's cells as ``mine`` (smaller row id) and ``theirs`` (larger row id)."""
    posting_list = F.sort_array(F.collect_list(F.struct("row", *values))).alias(
        "members"
    )
    following_cells = F.slice("members", F.col("place") + 2, F.size("members"))
    return (
        cells.repartition("feature")
        .groupBy("feature")
        .agg(posting_list)
        .select("members", F.posexplode("members").alias("place", "mine"))
        .select("mine", F.explode(following_cells).alias("theirs"))
    )


def _dot_products_from_posting_lists(cells: DataFrame) -> DataFrame:
    """Compute the dot ``product`` per ``row`` and ``neighbour``, shuffling only one direction."""
    both_directions = F.expr(
        "inline(array(struct(low AS a, high AS b), struct(high AS a, low AS b)))"
    )
    return (
        _pairs_from_posting_lists(cells, "weight")
        .groupBy(F.col("mine.row").alias("low"), F.col("theirs.row").alias("high"))
        .agg(F.sum(F.expr("mine.weight * theirs.weight")).alias("product"))
        .select(both_directions.alias("row", "neighbour"), "product")
    )


def _find_neighbours_in_tiles(
    cells: DataFrame,
    probes: DataFrame | None,
    params: _SearchParams,
    tiling: TilingConfig,
) -> DataFrame:
    """Find the neighbours of the distinct probes, or of all rows, from materialized cells.

    A hub would pair up every row that contains it. However, among rows with identical hub
    weights, a row with a smaller norm always scores at least as high on hubs alone. So only the
    ``count + 1`` smallest-norm rows of each such group need to be matched through a hub. The rest
    are matched through their other features, with their hub weights attached, which keeps every
    score and neighbour list exact.
    """
    count, measure, min_product, min_score = astuple(params)
    row_codes = Codes.of(cells, "row", ordered=True)
    feature_codes = Codes.of(cells, "feature")
    cells = materialize(feature_codes.encode(row_codes.encode(cells, "row"), "feature"))
    workload = _Workload.of(cells, tiling)
    n_hubs = len(workload.hubs)
    similarity = SIMILARITY_MEASURES[measure]
    long_rows = _find_long_rows(cells, tiling)
    is_long = F.col("row").isin(long_rows)
    short_row_cells = cells.filter(~is_long)
    left = (
        short_row_cells.withColumn("square", F.lit(0.0))
        if measure == "product"
        else _with_squared_norms(short_row_cells)
    )
    left = right = materialize(
        lookup_join(left, workload.held_hubs(short_row_cells), "row")
        if n_hubs
        else left
    )
    if n_hubs:
        right = _prune_hub_cells(left, workload.is_hub(), count + 1)
    if probes is not None:
        probes = row_codes.encode(probes, "row")
        left = materialize(_filter_to_probes(left, probes))
    n_left_cells, n_left_rows = left.agg(
        F.count("*"), F.approx_count_distinct("row")
    ).first()
    grid = workload.grid(n_left_cells, tiling, get_parallelism(cells))
    min_left_blocks = math.ceil(
        n_left_rows * min(count, tiling.block_cells) / tiling.tile_results
    )
    grid = replace(grid, left_blocks=max(grid.left_blocks, min_left_blocks))

    def find_top_k_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left_matrix, right_matrix = _build_tile_matrices(left, right)
        left_sq_norms = left_matrix.squares()
        right_sq_norms = right_matrix.squares()
        hub_weights = list(
            zip(left_matrix.hubs(n_hubs), right_matrix.hubs(n_hubs), strict=True)
        )
        self_indices = index_in(left_matrix.ids, right_matrix.ids)
        results = []
        for chunk in left_matrix.by_row().times(right_matrix.by_feature()):
            i, j = chunk.rows, chunk.columns
            product = chunk.values + sum(
                left_hub[i] * right_hub[j] for left_hub, right_hub in hub_weights
            )
            valid_indices = np.flatnonzero(
                (product >= min_product) & (j != self_indices[i])
            )
            i, j, product = i[valid_indices], j[valid_indices], product[valid_indices]
            score = similarity.score(product, left_sq_norms[i], right_sq_norms[j])
            sort_keys = similarity.key(score)
            top_k = top_k_per_row(i, sort_keys, count)
            top_k = top_k[sort_keys[top_k] >= similarity.key(min_score)]
            results.append([i[top_k], j[top_k], product[top_k], score[top_k]])
        return _build_pair_table(
            left_matrix, right_matrix, results, ["product", "score"]
        )

    id_type = dict(cells.dtypes)["row"]
    candidates = multiply_cells(
        left,
        right,
        grid,
        find_top_k_in_tile,
        f"row {id_type}, neighbour {id_type}, product double, score double",
    )
    if long_rows:
        products = _symmetrise_products(
            _dot_products_by_join(cells.filter(is_long), cells), is_long
        )
        candidates = candidates.unionByName(
            params.scored(_filter_to_probes(products, probes), cells)
        )
    return row_codes.decode(
        row_codes.decode(params.best(candidates), "row"), "neighbour"
    )


def _prune_hub_cells(cells: DataFrame, is_hub: Column, count: int) -> DataFrame:
    """Keep hub cells only for the ``count`` smallest-norm rows per set of hub weights.

    The remaining rows keep their hub weights in the ``hubs`` column instead.
    """
    rows_with_hubs = cells.filter(is_hub).select("row", "square", "hubs").distinct()
    smallest_norm_rows = top_n_per_group(
        rows_with_hubs, ["hubs"], ["square", "row"], count
    ).select("row", "place")
    return (
        lookup_join(cells, smallest_norm_rows, "row")
        .filter(F.isnotnull("place") | ~is_hub)
        .withColumn("hubs", F.when(F.isnull("place"), F.col("hubs")))
        .drop("place")
    )


def sum_cosines_by_feature(
    cells: DataFrame, queries: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """For each distinct (row, feature) query, sum the row's cosines to all rows with that feature.

    Cosines are pre-aggregated in the tile that computes them. The hub contribution is a dot
    product of two short vectors, so hubs are left out of the tile multiplication. Queries with a
    ``total`` of 0 may be omitted.
    """
    normalised_weight = F.col("weight") / F.sqrt("square")
    is_query = F.isnull("weight")
    feature_codes = Codes.of(cells, "feature")
    cells = materialize(feature_codes.encode(cells, "feature"))
    cells = materialize(
        _with_squared_norms(cells)
        .withColumn("weight", normalised_weight)
        .drop("square")
    )
    workload = _Workload.of(cells, tiling)
    queries = feature_codes.encode(queries.toDF("row", "feature"), "feature")
    left = lookup_join(
        cells.filter(~workload.is_hub()),
        queries.select("row").distinct(),
        "row",
        "left_semi",
    )
    left = materialize(left.unionByName(queries, allowMissingColumns=True))
    long_rows = _find_long_rows(
        cells.select("row").union(left.filter(is_query).select("row")), tiling
    )
    is_long = F.col("row").isin(long_rows)
    queries, left = left.filter(is_query).select("row", "feature"), left.filter(
        ~is_long
    )

    def sum_cosines_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left_matrix, right_matrix = _build_tile_matrices(left, right)
        weight_matrix = right_matrix.by_feature()
        ones = np.ones(len(weight_matrix.values))
        indicator_matrix = SparseTile(
            weight_matrix.rows, weight_matrix.columns, ones, weight_matrix.shape
        )
        query_mask = np.isnan(left_matrix.weights)
        query_indices = np.flatnonzero(query_mask)[
            np.argsort(left_matrix.rows[query_mask])
        ]
        rows = left_matrix.rows[query_indices]
        features = left_matrix.features[query_indices]
        totals = np.zeros(len(query_indices))
        for cosines in left_matrix.by_row(~query_mask).times(weight_matrix):
            if len(cosines.rows):
                query_slice = slice(
                    *np.searchsorted(rows, [cosines.rows[0], cosines.rows[-1] + 1])
                )
                totals[query_slice] = cosines.row_dots(
                    rows[query_slice], indicator_matrix, features[query_slice]
                )
        query_keys = left_matrix.cells.select(["row", "feature"]).take(query_indices)
        return query_keys.append_column("total", pa.array(totals)).filter(totals > 0)

    dtypes = dict(cells.dtypes)
    partial_sums = multiply_cells(
        left,
        cells.filter(~is_long),
        workload.grid(left.count(), tiling, get_parallelism(cells)),
        sum_cosines_in_tile,
        f"row {dtypes['row']}, feature {dtypes['feature']}, total double",
    )
    if long_rows:
        cosines = _dot_products_by_join(
            cells.filter(is_long & ~workload.is_hub()), cells
        )
        partial_sums = partial_sums.unionByName(
            _long_row_contributions(cells, queries, cosines, is_long)
        )
    if workload.hubs:
        partial_sums = partial_sums.unionByName(
            _hub_contributions(cells, queries, workload)
        )
    totals = partial_sums.groupBy("row", "feature").agg(F.sum("total").alias("total"))
    return feature_codes.decode(materialize(totals), "feature")


def _long_row_contributions(
    cells: DataFrame, queries: DataFrame, cosines: DataFrame, is_long: Column
) -> DataFrame:
    """Return the cosine terms for which the query row or its neighbour is a long row."""

    def join_on_feature(query_df: DataFrame, neighbour_cells: DataFrame) -> DataFrame:
        return query_df.join(
            neighbour_cells.select("feature", F.col("row").alias("neighbour")),
            "feature",
        )

    pairs = join_on_feature(queries.filter(is_long), cells).union(
        join_on_feature(queries.filter(~is_long), cells.filter(is_long))
    )
    joined_df = lookup_join(
        pairs, _symmetrise_products(cosines, is_long), ["row", "neighbour"], "inner"
    )
    return joined_df.select("row", "feature", F.col("product").alias("total"))


def _hub_contributions(
    cells: DataFrame, queries: DataFrame, workload: _Workload
) -> DataFrame:
    row_hub_weights = materialize(workload.hub_weights(cells))
    hub_sums = F.array(
        *(F.sum(F.col("hubs")[hub_index]) for hub_index in range(len(workload.hubs)))
    )
    feature_hub_sums = (
        cells.join(row_hub_weights, "row")
        .groupBy("feature")
        .agg(hub_sums.alias("holder_hubs"))
    )
    joined_df = lookup_join(
        queries.join(row_hub_weights, "row"), feature_hub_sums, "feature", "inner"
    )
    return joined_df.select("row", "feature", dot("hubs", "holder_hubs").alias("total"))


def added_products(
    cells: DataFrame,
    tiling: TilingConfig = TilingConfig(tile_products=20_000_000, max_hubs=0),
) -> DataFrame:
    """Compute the dot ``product`` delta of each ``row`` with each ``neighbour`` of larger id.

    The ``added`` column holds the newly added part of each cell's weight. The delta is
    added * current + previous * added, so products of two previous weights are never computed.
    Features with few cells are multiplied directly from their posting lists; only the others are
    replicated to tiles.
    """
    cells = materialize(cells)
    frequent_features = materialize(
        find_oversized_groups(cells, ["feature"], tiling.list_cells)
    )
    frequent_features = broadcast_if_small(frequent_features)
    posting_deltas = _dot_product_deltas(
        cells.join(frequent_features, "feature", "left_anti")
    )
    cells = materialize(cells.join(frequent_features, "feature", "left_semi"))
    cells = materialize(Codes.of(cells, "feature").encode(cells, "feature"))
    workload = _Workload.of(cells, tiling)

    def compute_deltas_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left_matrix, right_matrix = _build_tile_matrices(left, right)
        left_added, right_added = (
            to_numbers(matrix.cells["added"]) for matrix in (left_matrix, right_matrix)
        )
        left_factor = left_matrix.side_by_side(
            left_added, left_matrix.weights - left_added
        )
        id_ranks = encode(pa.chunked_array([left_matrix.ids, right_matrix.ids]))[0]
        left_ranks, right_ranks = np.split(id_ranks, [len(left_matrix.ids)])
        results = []
        for chunk in left_factor.times(
            right_matrix.side_by_side(right_matrix.weights, right_added).transposed()
        ):
            mask = left_ranks[chunk.rows] < right_ranks[chunk.columns]
            results.append([chunk.rows[mask], chunk.columns[mask], chunk.values[mask]])
        return _build_pair_table(left_matrix, right_matrix, results, ["product"])

    id_type = dict(cells.dtypes)["row"]
    grid = workload.grid(workload.cells, tiling, get_parallelism(cells))
    schema = f"row {id_type}, neighbour {id_type}, product double"
    deltas = posting_deltas.union(
        multiply_cells(cells, cells, grid, compute_deltas_in_tile, schema)
    )
    return deltas.groupBy("row", "neighbour").agg(F.sum("product").alias("product"))


def _dot_product_deltas(cells: DataFrame) -> DataFrame:
    """Compute each feature's contribution to the dot product deltas from its posting list."""
    delta = F.expr(
        "mine.added * theirs.weight + (mine.weight - mine.added) * theirs.added"
    )
    return (
        _pairs_from_posting_lists(cells, "weight", "added")
        .select(
            "mine.row", F.col("theirs.row").alias("neighbour"), delta.alias("product")
        )
        .filter(F.col("product") > 0)
    )
