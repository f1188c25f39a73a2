"""Tables that store one row per key and are updated by merging changes."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from barlake.functions.names import quoted
from barlake.operators.joins import filter_by_keys
from barlake.storage.files import exists, list_partition_keys
from barlake.storage.partitioned import (
    PartitionColumns,
    add_files,
    append_nonempty_rows,
    get_partition_columns,
    prepare_for_writing,
    read_selected_partitions,
    read_partitioned,
    validate_partition_names,
    replace_partitions,
)
from barlake.storage.scratch import (
    new_scratch_path,
    materialize_with_count,
    scratch_scope,
)

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

# Maximum number of affected partitions to list in an IN filter. Above this, a join is used.
MAX_FILTER_PARTITIONS = 20_000

# Maximum number of top-level directories to list individually. Above this, the whole table is listed.
_MAX_EXPLICIT_FOLDERS = 128

_PARTITION = "_partition"


class _Partition(NamedTuple):
    """A partition's top-level key, and a hash of all its keys for matching it with one predicate.

    A hash collision is harmless: the other partition is just rewritten unchanged.
    """

    folder: str
    code: int


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned Parquet table whose partition columns (`by`) are derived from each row's key."""

    path: str
    schema: StructType
    by: PartitionColumns
    named_partitions: int = MAX_FILTER_PARTITIONS

    def read(self, spark: SparkSession) -> DataFrame:
        return read_partitioned(spark, self.path, self.schema, self.by)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFn,
        change_filter: MergeFn | None = None,
    ) -> None:
        """Merge changes (one row per key), rewriting only the affected partitions.

        `merge_fn(stored, changes)` returns the new contents of those partitions. If it is
        idempotent, so is the merge, which can then be rerun after an interruption at any point.
        The optional `change_filter(stored, changes)` drops no-op changes, so that partitions
        without effective changes are not rewritten.

        Changes with a new top-level partition key cannot affect existing rows. They are appended
        first, as is, without being merged or staged.
        """
        spark = changes.sparkSession
        with scratch_scope():
            changes, change_count = self._stored(changes)
            if not change_count:
                return
            if not exists(spark, self.path):
                append_nonempty_rows(changes, self.path, self.by)
                return
            prepare_for_writing(spark, self.path, self.by)
            validate_partition_names(
                spark, self.path, get_partition_columns(self.by)[0]
            )
            partitions = self._named(changes)
            if partitions is not None:
                existing_keys = list_partition_keys(
                    spark, self.path, get_partition_columns(self.by)[0]
                )
                existing_partitions = [
                    partition
                    for partition in partitions
                    if partition.folder in existing_keys
                ]
                if len(existing_partitions) < len(partitions):
                    change_count -= add_files(
                        changes.filter(~self._is_in(existing_partitions)),
                        self.path,
                        self.by,
                    )
                    changes, partitions = (
                        changes.filter(self._is_in(existing_partitions)),
                        existing_partitions,
                    )
                if not change_count:
                    return
            stored = self._touched(self._listed(spark, partitions), changes, partitions)
            if change_filter:
                changes, remaining_count = self._stored(change_filter(stored, changes))
                if not remaining_count:
                    return
                if remaining_count < change_count:
                    stored = self._touched(stored, changes, self._named(changes))
            merged_df = merge_fn(stored, changes)
            replace_partitions(merged_df.select(*self.schema.names), self.path, self.by)

    def _stored(self, changes: DataFrame) -> tuple[DataFrame, int]:
        """Write changes to scratch and count them. Caching would prevent partition pruning in joins."""
        path = new_scratch_path(changes.sparkSession, "changes")
        return materialize_with_count(changes.select(*self.schema.names), path)

    def _named(self, changes: DataFrame) -> list[_Partition] | None:
        """Collect the affected partitions, or return None if there are more than `named_partitions`."""
        partitions_df = changes.selectExpr(self._keys()[0], self._code()).distinct()
        arrow_table = partitions_df.limit(self.named_partitions + 1).toArrow()
        if len(arrow_table) > self.named_partitions:
            return None
        return list(
            map(_Partition, arrow_table[0].to_pylist(), arrow_table[1].to_pylist())
        )

    def _listed(
        self, spark: SparkSession, partitions: list[_Partition] | None
    ) -> DataFrame:
        """Read the partitions' top-level directories if there are few, otherwise the whole table."""
        top_level_keys = {partition.folder for partition in partitions or ()}
        if 0 < len(top_level_keys) <= _MAX_EXPLICIT_FOLDERS:
            return read_selected_partitions(
                spark, self.path, self.schema, self.by, top_level_keys
            )
        return self.read(spark)

    def _touched(
        self, stored: DataFrame, changes: DataFrame, partitions: list[_Partition] | None
    ) -> DataFrame:
        """Filter the stored rows to the partitions affected by the changes."""
        if partitions is not None:
            return stored.filter(self._is_in(partitions))
        partition_hash = expr(self._code()).alias(_PARTITION)
        hashed_df = stored.select("*", partition_hash)
        return filter_by_keys(
            hashed_df, changes.select(partition_hash), _PARTITION
        ).drop(_PARTITION)

    def _is_in(self, partitions: list[_Partition]) -> Column:
        hashes = ", ".join(str(partition.code) for partition in partitions)
        return expr(f"{self._code()} IN ({hashes})") if partitions else lit(False)

    def _code(self) -> str:
        return f"xxhash64({', '.join(self._keys())})"

    def _keys(self) -> list[str]:
        """Return SQL casting each partition key to string. Null maps to '', as they share a directory."""
        return [
            f"coalesce(string({quoted(column)}), '')"
            for column in get_partition_columns(self.by)
        ]


def upsert_by_key(*key_columns: str) -> MergeFn:
    """Return a merge function in which a change always replaces the stored row with the same key."""

    def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.join(
            changes.select(*key_columns), list(key_columns), "left_anti"
        ).unionByName(changes)

    return upsert
