"""Sharding by consistent hashing with bounded loads, using only built-in DataFrame functions.

Each shard has many virtual nodes on a ring of 64-bit hashes, and a key maps to the next node clockwise. If that
node's shard is full, the key overflows clockwise to the first node whose shard has capacity. Keys between the same
two nodes (an arc) follow the same probe sequence, so overflow is computed from a few counts per arc and each row's
shard is derived from its rank. The amount of data collected or broadcast is bounded by the ring size.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.llm.groups import skew_aware_join
from siftwork.operators.ordering import with_row_number
from siftwork.sources.workspace import checkpoint

FIRST_POSITION = -(1 << 63)
LAST_POSITION = (1 << 63) - 1
# Key groups with at least this many rows form a single run per arc, so the number of runs is bounded by the ring size.
LARGE_GROUP_THRESHOLD = 32


class Run(NamedTuple):
    """`size` rows of one arc with consecutive ranks starting at `first`, in groups of `unit` rows that share a key."""

    arc: int
    unit: int
    first: int
    size: int


def _create_integer_df(
    spark: SparkSession, rows: Iterable[Sequence[int]], *column_names: str
) -> DataFrame:
    row = F.explode(
        F.from_json(F.lit(json.dumps(list(rows))), "array<array<bigint>>")
    ).alias("row")
    df = spark.range(1, numPartitions=1).select(row)
    return checkpoint(
        df.select(
            *[
                F.col("row")[index].alias(name)
                for index, name in enumerate(column_names)
            ]
        )
    )


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted node positions and the shard of each node. Adding shards never moves existing nodes."""
    shard = F.floor(F.col("id") / virtual_nodes)
    replica = F.col("id") % virtual_nodes
    nodes = sorted(
        spark.range(n_shards * virtual_nodes)
        .select(F.xxhash64(shard, replica), shard)
        .collect()
    )
    return [node[0] for node in nodes], [node[1] for node in nodes]


def _with_ring_arc(df: DataFrame, node_positions: list[int]) -> DataFrame:
    """Add `arc`, the index of the next node clockwise from `position`, using an equi-join on its leading bits."""
    arc_ranges = zip(
        [*range(len(node_positions)), 0],
        [FIRST_POSITION, *(p + 1 for p in node_positions)],
        [*node_positions, LAST_POSITION],
    )

    def leading_bits(column_name: str) -> Column:
        return F.shiftright(column_name, 64 - len(node_positions).bit_length())

    arcs = _create_integer_df(df.sparkSession, arc_ranges, "arc", "low", "high")
    binned_arcs = arcs.withColumn(
        "cell", F.explode(F.sequence(leading_bits("low"), leading_bits("high")))
    )
    joined = df.withColumn("cell", leading_bits("position")).join(
        F.broadcast(binned_arcs), "cell"
    )
    return joined.where(F.col("position").between(F.col("low"), F.col("high"))).drop(
        "cell", "low", "high"
    )


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _place_runs_clockwise(
    pending: list[Run], node_shards: list[int], capacities: list[int], whole: bool
) -> list[tuple[int, Run]]:
    """Probe the ring clockwise one node per step, assigning as many rows of each run as the node's shard can hold.

    If `whole` is true, key groups are never split. Updates `capacities` and `pending` in place; rows that fit in
    no shard remain in `pending`.
    """

    def min_chunk_size(run: Run) -> int:
        return (
            1
            if not whole
            else run.size if run.unit == LARGE_GROUP_THRESHOLD else run.unit
        )

    assignments = []
    for step in count():
        if min(map(min_chunk_size, pending), default=math.inf) > max(capacities):
            return assignments
        current_runs, pending[:] = list(pending), []
        for run in current_runs:
            shard = node_shards[(run.arc + step) % len(node_shards)]
            if n_assigned := min(
                run.size, capacities[shard] - capacities[shard] % min_chunk_size(run)
            ):
                capacities[shard] -= n_assigned
                assignments.append((shard, run._replace(size=n_assigned)))
            if n_assigned < run.size:
                pending.append(
                    run._replace(
                        first=run.first + n_assigned, size=run.size - n_assigned
                    )
                )


def _assign_runs_to_shards(
    runs: list[Run], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple[int, Run]]:
    """Yield (shard, run segment) assignments, placing larger key groups first.

    Each group size is also capped at an even share per shard, to avoid fragmenting the remaining capacity.
    """
    for group_size in sorted({run.unit for run in runs}, reverse=True):
        pending = [run for run in runs if run.unit == group_size]
        if 1 < group_size < LARGE_GROUP_THRESHOLD:
            quota = group_size * math.ceil(
                sum(run.size for run in pending) / group_size / len(capacities)
            )
            for shard, segment in _place_runs_clockwise(
                pending,
                node_shards,
                [min(quota, capacity) for capacity in capacities],
                whole=True,
            ):
                capacities[shard] -= segment.size
                yield shard, segment
        for whole in (True, False):
            yield from _place_runs_clockwise(pending, node_shards, capacities, whole)


def _iter_slot_ranges(
    assignments: Iterable[tuple[int, Run]],
) -> Iterator[tuple[int, ...]]:
    """Yield (arc, first rank, last rank, shard, first slot) for each assigned run segment."""
    next_slot = Counter()
    for shard, run in sorted(assignments):
        yield run.arc, run.first, run.first + run.size - 1, shard, next_slot[shard]
        next_slot[shard] += run.size


def assign_shards(
    df: DataFrame,
    key: ColumnOrName,
    n_shards: int,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and a gapless, zero-based `slot` within it, replacing any columns with those names.

    No shard gets more than `1 + slack` times the mean row count, rounded up; with zero slack, shard sizes differ
    by at most one. Adding a shard moves the keys that map to its nodes, plus some overflow keys; more slack means
    fewer of the latter. Rows with the same key, including null, are co-located unless no shard has capacity for
    them; groups of 32 or more rows are treated as one group per arc. Duplicate rows each get their own slot, and
    the result does not depend on input order.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = df.sparkSession
    node_positions, node_shards = _build_hash_ring(spark, n_shards, virtual_nodes)
    hashed = df.select(
        F.xxhash64(named(key)).alias("position"), F.struct("*").alias("row")
    )
    hashed = hashed.withColumns(
        {"tie": F.xxhash64(F.col("row").cast("string")), "task": F.spark_partition_id()}
    )
    duplicate_keys = checkpoint(
        hashed.groupBy("position")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    hashed = skew_aware_join(hashed, duplicate_keys, ["position"], ["tie"], "left")
    hashed = hashed.withColumn(
        "unit", F.least(F.coalesce("size", F.lit(1)), F.lit(LARGE_GROUP_THRESHOLD))
    )
    ranked = with_row_number(
        _with_ring_arc(hashed, node_positions),
        ["arc", "unit", "position", "tie", "task"],
        into="rank",
    )

    run_stats = ranked.groupBy("arc", "unit").agg(F.min("rank"), F.count("*")).collect()
    runs = sorted(Run(*run) for run in run_stats)
    assignments = _assign_runs_to_shards(
        runs,
        node_shards,
        _compute_shard_capacities(sum(run.size for run in runs), n_shards, slack),
    )
    segments = _create_integer_df(
        spark,
        _iter_slot_ranges(assignments),
        "arc",
        "first",
        "last",
        "shard",
        "first_slot",
    )
    rank = F.col("rank")
    assigned = ranked.join(F.broadcast(segments), "arc").where(
        rank.between(F.col("first"), F.col("last"))
    )
    return assigned.select(
        *[
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ],
        F.col("shard").cast("int"),
        (F.col("first_slot") + rank - F.col("first")).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, with file names sorting in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
