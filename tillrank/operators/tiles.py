"""Tiled matrix multiplication, with one task per tile.

The rows of both matrices are hash-partitioned into blocks, and a tile pairs a left block with a
right block. Every output cell belongs to exactly one tile, where it is summed, filtered and
ranked, so only the retained cells are shuffled. Even a skewed key that holds a third of all rows
is distributed across all tiles like any other.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillrank.functions.batches import deserialize_table, serialize_table
from tillrank.functions.scalars import hash_bucket
from tillrank.operators.skew import lookup_join
from tillrank.session import materialize

# Up to this many blocks, replicating a cell to all is cheaper than a join to find which need it.
SMALL_BLOCK_COUNT = 4
MAX_PARTITIONS = 100_000

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Grid:
    """The number of blocks that the left and right matrices are partitioned into."""

    left_blocks: int
    right_blocks: int

    @classmethod
    def covering(
        cls, left_size: int, right_size: int, block_size: int, min_tiles: float
    ) -> "Grid":
        """Build a grid with blocks of at most ``block_size`` and at least ``min_tiles`` tiles."""
        left, right = (
            max(1, math.ceil(size / block_size)) for size in (left_size, right_size)
        )
        while left * right < min_tiles:
            if left_size / left >= right_size / right:
                left *= 2
            else:
                right *= 2
        return cls(left, right)

    @property
    def tiles(self) -> int:
        return self.left_blocks * self.right_blocks

    def tile(self, left_block: Column, right_block: Column) -> Column:
        return left_block.cast("bigint") * self.right_blocks + right_block


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Replicate each row once per block ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks) - 1))


def group_by_tile(df: DataFrame, num_tiles: int) -> GroupedData:
    """Group rows by ``tile`` ID, with one partition per tile up to ``MAX_PARTITIONS``."""
    # New attribute IDs avoid ambiguous columns when cogrouping a DataFrame with itself.
    df = df.toDF(*df.columns)
    if num_tiles > MAX_PARTITIONS:
        return df.repartition(MAX_PARTITIONS, "tile").groupBy("tile")
    tiled_df = df.withColumn("tile", F.col("tile").cast("int"))
    return tiled_df.repartitionById(num_tiles, "tile").groupBy("tile")


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    kernel: TileKernel,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup the left and right rows by ``tile`` ID and apply the kernel to each group."""
    return (
        group_by_tile(left, num_tiles)
        .cogroup(group_by_tile(right, num_tiles))
        .applyInArrow(kernel, schema)
    )


def materialize_blocks(
    df: DataFrame, num_blocks: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Materialize each ``tile`` as one serialized ``block``, sorted by ``sort_cols``."""

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in sort_cols])
        return pa.table({"block": [serialize_table(table)]})

    return materialize(
        group_by_tile(df, num_blocks).applyInArrow(serialize_block, "block binary")
    )


def apply_to_block_pairs(
    left: DataFrame, right: DataFrame, kernel: TileKernel, schema: str
) -> DataFrame:
    """Apply the kernel to the Cartesian product of the left and right materialized blocks.

    Each task reads its two blocks without a shuffle, so a row is stored on disk only once,
    regardless of how many blocks it is paired with.
    """

    def apply_kernel(pair: tuple) -> tuple[bytes]:
        return (
            serialize_table(kernel(*(deserialize_table(row.block) for row in pair))),
        )

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from deserialize_table(block.as_buffer()).to_batches()

    return (
        left.rdd.cartesian(right.rdd)
        .map(apply_kernel)
        .toDF("block binary")
        .mapInArrow(deserialize_blocks, schema)
    )


def multiply_cells(
    left: DataFrame, right: DataFrame, grid: Grid, kernel: TileKernel, schema: str
) -> DataFrame:
    """Apply a kernel to the tiles of two sparse matrices given as (row, feature, ...) cells.

    On a large grid, a cell is replicated only to tiles whose opposite block contains its feature,
    so shuffle volume depends on the sparsity of the data rather than the number of tiles.
    """
    left = left.withColumn("left_block", hash_bucket(grid.left_blocks, "row"))
    right = right.withColumn("right_block", hash_bucket(grid.right_blocks, "row"))

    def assign_tiles(
        cells_df: DataFrame, other_df: DataFrame, other_block_col: str, num_blocks: int
    ) -> DataFrame:
        if num_blocks <= SMALL_BLOCK_COUNT:
            cells_df = cells_df.withColumn(
                other_block_col, explode_block_ids(num_blocks)
            )
        else:
            cells_df = lookup_join(
                cells_df,
                other_df.select("feature", other_block_col).distinct(),
                "feature",
                "inner",
            )
        tile_id = grid.tile(F.col("left_block"), F.col("right_block"))
        return cells_df.withColumn("tile", tile_id).drop("left_block", "right_block")

    return apply_to_tiles(
        assign_tiles(left, right, "right_block", grid.right_blocks),
        assign_tiles(right, left, "left_block", grid.left_blocks),
        grid.tiles,
        kernel,
        schema,
    )
