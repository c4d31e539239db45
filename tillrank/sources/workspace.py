"""Manage a job's output directory: tables, resumable stages, CSV exports and JSON reports."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillrank.session import trigger_shuffle_cleanup, get_shared_dir, side_by_side
from tillrank.sources import files

log = logging.getLogger(__name__)

# Below this table size, cleaning up shuffle files is not worth the GC pause.
LARGE_TABLE_BYTES = 32 << 20


class Workspace:
    """Named outputs under ``folder``, which defaults to a new subdirectory of the shared directory.

    ``made_from`` describes the run's inputs and settings. A table is considered complete only when
    its directory contains a commit marker with the hash of that description. The marker is written
    last, so partially written tables and tables built from other inputs are never reused.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, made_from: Any = None
    ):
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_dir(spark)}/tillrank-{uuid.uuid4().hex}"
        )
        self._marker = (
            f"_FINISHED-{hashlib.sha256(repr(made_from).encode()).hexdigest()[:16]}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def _claim(self, name: str) -> str:
        """Reserve and return an output path, failing if it holds anything but an earlier output."""
        ownership_marker = self.path(f"_outputs/{name}")
        if not files.exists(self.spark, ownership_marker):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is in the way and is not a job's output."
                )
            files.write_bytes(self.spark, ownership_marker, b"")
        return self.path(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, overwriting any previous version, and return the stored rows."""
        df.write.mode("overwrite").parquet(self._claim(name))
        files.write_bytes(self.spark, self.path(f"{name}/{self._marker}"), b"")
        if files.signature(self.spark, self.path(name))[0] >= LARGE_TABLE_BYTES:
            trigger_shuffle_cleanup(self.spark)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        steps = {name: partial(self.write, name, df) for name, df in tables.items()}
        return side_by_side(self.spark, steps)

    def stage(
        self, name: str, build_fn: Callable[..., DataFrame], *args: Any
    ) -> DataFrame:
        """Reuse the named table if it is complete; otherwise write ``build_fn(*args)`` to it."""
        if files.exists(self.spark, self.path(f"{name}/{self._marker}")):
            log.info("Reusing %s", self.path(name))
            return self.spark.read.parquet(self.path(name))
        return self.write(name, build_fn(*args))

    def stage_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run independent stages concurrently."""
        steps = {
            name: partial(self.stage, name, build_fn)
            for name, build_fn in builders.items()
        }
        return side_by_side(self.spark, steps)

    def write_model(self, name: str, content: bytes) -> bytes:
        """Write a serialized model and return the bytes read back from storage."""
        files.write_bytes(self.spark, self.path(f"models/{name}"), content)
        return self.read_model(name)

    def read_model(self, name: str) -> bytes:
        """Read a serialized model from this workspace."""
        path = self.path(f"models/{name}")
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"There is no saved model at {path}.")
        return files.read_bytes(self.spark, path)

    def publish(self, name: str, version: int, df: DataFrame) -> None:
        """Write a new version of a table, retaining earlier versions for in-flight readers."""
        self.stage(f"{name}/version={version}", lambda: df)

    def published(self, name: str) -> DataFrame:
        """Read the latest fully published version of a table."""
        markers = files.matching(
            self.spark, self.path(f"{name}/version=*/{self._marker}")
        )
        if not markers:
            raise FileNotFoundError(
                f"No version of {self.path(name)} is published yet."
            )
        latest = max(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )
        return self.spark.read.parquet(self.path(f"{name}/version={latest}"))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a directory of CSV files with headers, preserving row order across files."""
        df.write.mode("overwrite").csv(self._claim(name), header=True, escape='"')

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log the metrics and save them as ``<name>.json``."""
        log.info("%s: %s", name, json.dumps(metrics, default=str))
        report_json = json.dumps(metrics, indent=2, default=str)
        files.write_bytes(self.spark, self.path(f"{name}.json"), report_json.encode())

    def read_report(self, name: str) -> dict[str, Any]:
        """Return the metrics of a saved report, or an empty dict if it does not exist."""
        path = self.path(f"{name}.json")
        return (
            json.loads(files.read_bytes(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )
