"""Default Spark configuration and session utilities shared by all jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import RDD, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


class _CheckpointContext:
    """Holds the ``CheckpointScope`` of the innermost ``temporary_tables`` block.

    Task closures are pickled with everything they reference. A ``ContextVar`` is not picklable,
    so this object is serialized without its state.
    """

    def __init__(self):
        self.scratch: ContextVar[CheckpointScope | None] = ContextVar(
            "scratch", default=None
        )

    def __reduce__(self):
        return type(self), ()


_checkpoint_context = _CheckpointContext()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("tillrank").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss.

    Upstream shuffle files are removed immediately; Spark would keep them until the next GC.
    """
    get_shared_dir(table.sparkSession)
    fresh_df = table.select("*")
    checkpointed_df = fresh_df.checkpoint()
    source_rdd = fresh_df.rdd
    # Traverse the lineage first: only dependencies that have been resolved are cleaned up.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=True)
    if scope := _checkpoint_context.scratch.get():
        scope.track(checkpointed_df)
    return checkpointed_df


class CheckpointScope:
    """Tracks the checkpoints of one loop iteration so they can be deleted once superseded."""

    def __init__(self):
        self._folders: list[str] = []

    def materialize(self, table: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame and retain it until the next ``clear``."""
        return self.track(materialize(table))

    def track(self, checkpointed_df: DataFrame) -> DataFrame:
        """Register a newly checkpointed DataFrame for deletion on the next ``clear``."""
        self._folders.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df

    def adopt(self, rdd: RDD) -> None:
        """Register an RDD's completed checkpoint for deletion on the next ``clear``."""
        self._folders.append(rdd.getCheckpointFile())

    def clear(self) -> None:
        """Delete all tracked checkpoints. Their data can no longer be read afterwards."""
        while self._folders:
            sc = SparkContext.getOrCreate()
            path = sc._jvm.org.apache.hadoop.fs.Path(self._folders.pop())
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in this block on exit, so results must be saved elsewhere."""
    scope = CheckpointScope()
    token = _checkpoint_context.scratch.set(scope)
    try:
        yield
    finally:
        _checkpoint_context.scratch.reset(token)
        scope.clear()


def materialize_and_clean_up(
    build_fn: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize ``build_fn(*args)`` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with temporary_tables():
        return outer_context.run(materialize, build_fn(*args))


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Request a JVM garbage collection so Spark's ContextCleaner drops unused shuffle files."""
    spark._jvm.System.gc()


def get_parallelism(table: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return table.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(table: DataFrame) -> DataFrame:
    """Ensure a scanned table has at least one partition per task slot before costly row work."""
    num_slots = get_parallelism(table)
    return (
        table.repartition(num_slots)
        if table.rdd.getNumPartitions() < num_slots
        else table
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def side_by_side(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Any]],
    max_workers: int | None = None,
) -> dict[str, Any]:
    """Run independent steps concurrently and return their results by name.

    All steps run at the same time unless ``max_workers`` sets a limit.
    """
    with ThreadPoolExecutor(max_workers or max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
