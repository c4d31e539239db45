"""A persisted aggregate, updated incrementally by applying each numbered batch exactly once."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillrank.session import create_small_dataframe
from tillrank.sources import files


class _Part(NamedTuple):
    first: int
    last: int


def _get_active_parts(committed_parts: list[_Part], before: float) -> list[_Part]:
    """Return the fewest parts that cover each batch below ``before`` exactly once, oldest first."""
    parts = []
    for part in reversed(committed_parts):
        if part.last < before:
            parts.insert(0, part)
            before = part.first
    return parts


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class IncrementalTable:
    """A merge-on-read table of Parquet parts, each holding the changes from a range of batches.

    ``merge_fn`` combines rows with the same key, for example by summing their counts. A change
    therefore updates an existing key or inserts a new one, and only the batch itself has to be
    written. Once there are ``fold_after`` parts, the small ones are compacted; a large part is
    rewritten only when the later parts add up to at least its size. A part becomes visible once
    its commit marker is written, and superseded parts are retained for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fold_after: int = 16,
    ):
        self.spark = spark
        self.folder = table_dir
        self.schema = StructType.fromDDL(schema)
        self.merge, self.fold_after = merge_fn, fold_after

    def _path(self, part: _Part) -> str:
        return f"{self.folder}/{part.first}-{part.last}"

    def _finished(self) -> list[_Part]:
        markers = files.matching(self.spark, f"{self.folder}/*/_FINISHED")
        parts = (
            _Part(*map(int, marker.split("/")[-2].split("-"))) for marker in markers
        )
        return sorted(parts, key=lambda part: part.last)

    def _rows(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*map(self._path, parts))

    def _worth_folding(self, parts: list[_Part]) -> list[_Part]:
        if len(parts) < self.fold_after:
            return []
        sizes = [files.signature(self.spark, self._path(part))[0] for part in parts]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[next(compactable_indices, -1) :]

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches."""
        return [part.last for part in self._finished()]

    def unmerged_rows(self, before: float = math.inf) -> DataFrame:
        """Return the stored rows unmerged, so callers can filter them first.

        Only batches with an ID below ``before`` are included.
        """
        return self._rows(_get_active_parts(self._finished(), before))

    def read(self) -> DataFrame:
        """Return the current rows, merged to one per key."""
        return self.merge(self.unmerged_rows())

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply a batch unless it is already committed. Batch IDs must increase from 0."""
        committed_parts = self._finished()
        if any(part.last == batch_id for part in committed_parts):
            return
        if committed_parts and batch_id < committed_parts[-1].last:
            raise ValueError(
                f"Batch {batch_id} cannot follow {self._path(committed_parts[-1])}."
            )
        df = changes_df.to(self.schema)
        first_batch_id = batch_id
        if to_compact := self._worth_folding(
            _get_active_parts(committed_parts, batch_id)
        ):
            df = self.merge(df.union(self._rows(to_compact)))
            first_batch_id = to_compact[0].first
        path = self._path(_Part(first_batch_id, batch_id))
        df.write.mode("overwrite").parquet(path, compression="zstd")
        files.write_bytes(self.spark, f"{path}/_FINISHED", b"")
