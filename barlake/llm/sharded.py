"""Key-value tables that map 64-bit hashes to numbers, range-partitioned by hash.

A corpus has about as many n-grams as words, and the overhead of one Spark row per n-gram would far
exceed the key size. Instead, one row holds a task's sorted keys for one shard and their values,
both compressed. Aggregation and lookup are then a `groupBy` and a `cogroup` on the shard. Each task
sends a key only once, so frequent n-grams do not cause skew.

The numbers of senders and shards both grow with the corpus, so one row per sender-shard pair would
scale quadratically. Above a fan-out limit, keys are therefore shuffled through relay stages. A
sender partitions by shard range, and a relay merges the rows of a group of senders for one range
and repartitions them into narrower ranges. Responses follow the same route in reverse. Results do
not depend on the route.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from barlake.llm.frames import PACKED_ROW_WRITE_OPTIONS, write_table
from barlake.llm.words import distinct, find_run_starts
from barlake.storage.scratch import new_scratch_path, scratch_scope

SHARD_SCHEMA = "shard bigint, keys binary, values binary"

# In rows sent to a relay, `shard` identifies a range of shards.
PARTIAL_SUM_SCHEMA = f"{SHARD_SCHEMA}, sender bigint"
REQUEST_SCHEMA = "shard bigint, keys binary, sender bigint"
_RESPONSE_SCHEMA = "sender bigint, shard bigint, values binary"


@dataclass(frozen=True)
class Route:
    """A plan to route `loads` tasks' worth of keys to `shards` shards via `relays` more stages."""

    shards: int
    fan_out: int
    relays: int
    loads: int

    @property
    def onward(self) -> "Route":
        return replace(self, relays=self.relays - 1)

    def ranges_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.shards) >> 32).view(
            np.int64
        ) // self._span

    @property
    def lanes(self) -> int:
        """The number of sender groups (lanes) per range, chosen so each group fits in one task."""
        return 1 + self.loads * self._span // self.shards

    def lane(self) -> Column:
        return pmod(xxhash64("sender"), lit(self.lanes))

    @property
    def _span(self) -> int:
        return self.fan_out**self.relays


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding limits: the approximate maximum keys per shard and the maximum rows per sender."""

    keys_per_shard: int = 2_000_000
    fan_out: int = 8192

    def __post_init__(self) -> None:
        if self.keys_per_shard < 1 or self.fan_out < 2:
            raise ValueError(
                "a shard holds at least one key, and the fan-out is at least 2"
            )

    def route(self, num_shards: int, num_keys: int) -> Route:
        """Plan a route for `num_keys` keys with the fewest relays and an even fan-out per stage."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= num_shards)
        fan_out = next(n for n in count(1) if n**num_stages >= num_shards)
        return Route(
            num_shards, fan_out, num_stages - 1, num_keys // (2 * self.keys_per_shard)
        )


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping bytes by position improves compression."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T)
        .view(dtype)
        .ravel()
    )


def partition_by_route(
    keys: np.ndarray, route: Route, sender: int, values: np.ndarray | None = None
) -> pa.Table:
    """Partition sorted keys into one row per next hop. `values` has shape (width, len(keys))."""
    shard_ids = route.ranges_of(keys)
    starts = find_run_starts(shard_ids)
    parts = list(map(slice, starts, [*starts[1:], len(keys)]))
    deltas = [pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts]
    columns = {"shard": shard_ids[starts], "keys": pa.array(deltas, pa.binary())}
    if values is not None:
        columns["values"] = pa.array(
            [pack(values[:, part]) for part in parts], pa.binary()
        )
    return pa.table({**columns, "sender": np.full(len(starts), sender, np.int64)})


def entries(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate the keys and values of all rows, with `width` values per key."""
    return np.concatenate([np.empty(0, np.uint64), *_keys(rows)]), _unpack_values(
        rows, width
    )


def sum_by_key_local(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sums of their values."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[:, order], starts, axis=1)


def sum_by_key(
    partial_sums: DataFrame,
    route: Route,
    width: int,
    finalize: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Aggregate partial sums into one row per shard. `finalize` maps the sums to stored values."""

    def relay(group: pa.Table) -> pa.Table:
        keys, sums = sum_by_key_local(*entries(group, width))
        return partition_by_route(keys, route.onward, group["lane"][0].as_py(), sums)

    def merge(shard: pa.Table) -> pa.Table:
        keys, sums = sum_by_key_local(*entries(shard, width))
        return partition_by_route(
            keys, route, 0, finalize(sums) if finalize else sums
        ).drop_columns("sender")

    if not route.relays:
        return partial_sums.groupBy("shard").applyInArrow(merge, SHARD_SCHEMA)
    by_relay = partial_sums.withColumn("lane", route.lane()).groupBy("shard", "lane")
    return sum_by_key(
        by_relay.applyInArrow(relay, PARTIAL_SUM_SCHEMA), route.onward, width, finalize
    )


def look_up(
    requests: DataFrame, table: DataFrame, route: Route, width: int
) -> DataFrame:
    """Look up each request's keys in `table` and materialize the responses. Missing keys get 0.

    Each shard is replicated to all of its lanes. Relays deduplicate keys across their senders.
    """
    grouped_requests = requests.withColumn("lane", route.lane()).groupBy(
        "shard", "lane"
    )

    def get_distinct_keys(group: pa.Table) -> np.ndarray:
        return distinct(np.concatenate(list(_keys(group))))

    def relay(group: pa.Table) -> pa.Table:
        return partition_by_route(
            get_distinct_keys(group), route.onward, group["lane"][0].as_py()
        )

    def respond_from_relay(group: pa.Table, relayed_responses: pa.Table) -> pa.Table:
        return _build_responses(
            group, get_distinct_keys(group), answers(relayed_responses, width)
        )

    def respond_from_shard(group: pa.Table, shard: pa.Table) -> pa.Table:
        keys, values = entries(shard, width)
        order = np.argsort(keys, kind="stable")
        return _build_responses(group, keys[order], values[:, order])

    output_path = new_scratch_path(requests.sparkSession, "replies")
    with scratch_scope():
        if route.relays:
            relayed_responses = look_up(
                grouped_requests.applyInArrow(relay, REQUEST_SCHEMA),
                table,
                route.onward,
                width,
            )
            with_parent_range = relayed_responses.withColumn(
                "range", expr(f"shard DIV {route.fan_out}")
            )
            grouped_values, respond = (
                with_parent_range.groupBy("range", "sender"),
                respond_from_relay,
            )
        else:
            lanes = sequence(lit(0).cast("bigint"), lit(route.lanes - 1))
            replicated = table.withColumn("lane", explode(lanes))
            grouped_values, respond = (
                replicated.groupBy("shard", "lane"),
                respond_from_shard,
            )
        responses = grouped_requests.cogroup(grouped_values).applyInArrow(
            respond, _RESPONSE_SCHEMA
        )
        return write_table(responses, output_path, **PACKED_ROW_WRITE_OPTIONS)


def answers(responses: pa.Table, width: int) -> np.ndarray:
    """Unpack the values returned to one sender, in the order of its sorted keys."""
    return _unpack_values(responses.sort_by("shard"), width)


def _build_responses(
    requests: pa.Table, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    # Append an all-zero sentinel entry as the default for missing keys.
    keys = np.append(keys, np.uint64(0))
    values = np.column_stack([values, np.zeros(len(values))])
    packed_values = []
    for requested_keys in _keys(requests):
        indices = np.searchsorted(keys[:-1], requested_keys)
        packed_values.append(
            pack(values[:, np.where(keys[indices] == requested_keys, indices, -1)])
        )
    responses = requests.select(["sender", "shard"])
    return responses.append_column("values", pa.array(packed_values, pa.binary()))


def _keys(rows: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.cumsum(unpack(deltas.as_py(), np.uint64)) for deltas in rows["keys"])


def _unpack_values(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    parts = (
        unpack(part.as_py(), np.float64).reshape(width, -1) for part in rows["values"]
    )
    return np.concatenate([np.empty((width, 0)), *parts], axis=1)
