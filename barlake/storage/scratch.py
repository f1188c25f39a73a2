"""Scratch storage that is shared by all executors and survives executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from barlake.storage.files import ManagedFolder, child

_single_machine_root: str | None = None
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch scope", default=None
)


def set_single_machine_root(path: str | None) -> None:
    """Set the fallback scratch root for local-mode sessions without a checkpoint directory."""
    global _single_machine_root
    _single_machine_root = path


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. The library never picks one itself."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = _single_machine_root
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    DataFrames may read from them lazily, so write or collect results inside the block. Paths
    allocated before the block belong to the enclosing scope.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Allocate a new directory under the shared root. It is created on first write."""
    folder = ManagedFolder(spark, child(get_shared_root(spark), "barlake"), label)
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch directory path, valid until the caller's `scratch_scope` exits."""
    return scratch_folder(spark, label).path


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute aggregates during the write to avoid an extra pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_exprs), path), observation.get


def materialize_with_count(
    rows: DataFrame, path: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count all rows written, or only those matching `condition`."""
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df, metrics = materialize_with_metrics(
        rows, path, {"rows": count_expr}
    )
    return materialized_df, metrics["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        # Already cached by the caller, who may still need it, so don't unpersist.
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationState:
    """Materialized state of an iterative algorithm. Each iteration replaces the previous one."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._current: ManagedFolder | None = None

    def store(
        self, rows: DataFrame, counting: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Write the next state using `materialize_with_count` and delete the previous one."""
        folder = scratch_folder(self._spark, self._label)
        result = materialize_with_count(rows, folder.path, counting)
        if self._current:
            self._current.remove()
        self._current = folder
        return result
