"""Exact similarity join over shingle multisets (bags), computed in bounded-size tiles.

A bag is stored as a sorted `tokens` array with one token per shingle occurrence, so multiset intersection
reduces to set intersection of the tokens.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwork.llm.arrays import flatten_list_array, counts_to_offsets
from siftwork.llm.components import DisjointSets
from siftwork.llm.groups import broadcast_if_small, skew_aware_join
from siftwork.operators.joins import TILE_COLUMNS, tile_join_inputs
from siftwork.sizing import get_shuffle_partitions
from siftwork.sources.workspace import Scratch

ROUNDING_TOLERANCE = 1e-6


class _TileEntry(NamedTuple):
    tile: int
    probe: bool
    component: int
    tokens: np.ndarray


def _iter_tile_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileEntry]:
    for batch in batches:
        tokens, offsets = flatten_list_array(batch["tokens"])
        tokens, key_columns = tokens.to_numpy(), [
            batch[name].to_pylist() for name in ("tile", "probe", "component")
        ]
        yield from map(
            _TileEntry,
            *key_columns,
            [tokens[start:end] for start, end in pairwise(offsets)]
        )


def _compare_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's build side and stream its probe side, skipping edges between already connected components."""
    union_find = DisjointSets()
    edges = []
    build_tile_id = None
    for (tile_id, is_probe), entries in groupby(
        _iter_tile_entries(batches), attrgetter("tile", "probe")
    ):
        if not is_probe:
            build_entries, build_tile_id = list(entries), tile_id
            build_tokens = np.concatenate([entry.tokens for entry in build_entries])
            build_sizes = np.array([len(entry.tokens) for entry in build_entries])
        elif tile_id == build_tile_id:
            for probe in entries:
                is_match = (
                    probe.tokens.take(
                        np.searchsorted(probe.tokens, build_tokens), mode="clip"
                    )
                    == build_tokens
                )
                overlap = np.add.reduceat(
                    is_match, counts_to_offsets(build_sizes)[:-1], dtype=np.int64
                )
                for build_idx in np.flatnonzero(
                    overlap / (build_sizes + len(probe.tokens) - overlap) >= threshold
                ):
                    if union_find.unite(
                        probe.component, build_entries[build_idx].component
                    ):
                        edges.append(
                            {
                                "node": probe.component,
                                "other": build_entries[build_idx].component,
                            }
                        )
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def find_verified_edges(
    build_df: DataFrame,
    probe_df: DataFrame,
    bags_df: DataFrame,
    threshold: float,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (`node`, `other`) connecting all components with similar build and probe bags in the same group.

    Both sides have `group`, `node` and `component` columns. Each bag is shuffled once per tile rather than once per
    pair, and candidate pairs are never materialized as rows.
    """
    build_df, probe_df = tile_join_inputs(build_df, probe_df, ["group"], tile_rows)
    entries_df = build_df.withColumn("probe", F.lit(False)).unionByName(
        probe_df.withColumn("probe", F.lit(True))
    )
    entries_df = scratch.save(
        entries_df.select(
            F.xxhash64("group", *TILE_COLUMNS).alias("tile"),
            "probe",
            "node",
            "component",
        )
    )
    tiles_df = bags_df.join(broadcast_if_small(entries_df), "node").repartition(
        get_shuffle_partitions(bags_df.sparkSession), "tile"
    )
    sorted_df = tiles_df.sortWithinPartitions("tile", "probe")
    return scratch.save(
        sorted_df.mapInArrow(
            partial(_compare_tiles, threshold), "node long, other long"
        )
    )


def filter_multi_component_groups(
    df: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Keep rows whose group spans multiple components, adding `main`, the component of a pseudorandom member."""
    groups_df = df.groupBy(key).agg(
        F.count("*").alias("size"),
        F.min_by("component", F.xxhash64("node")).alias("main"),
        (F.min("component") != F.max("component")).alias("several"),
    )
    return skew_aware_join(
        df, scratch.save(groups_df.where("several").drop("several")), [key], ["node"]
    ).drop("size")


def find_candidate_nodes(
    nodes_df: DataFrame, bags_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return nodes of the materialized `nodes_df` (`node`, `component`) that may match a node in another component.

    Uses prefix filtering. With tokens sorted rarest first, the overlap of two bags is at most the length of either
    suffix starting at their first shared token, which bounds the weight of any match found at that token. Bags that
    share only a common passage or template fail the bound. The filter takes linear work and has no false negatives.
    """
    tokens_df = bags_df.join(broadcast_if_small(nodes_df), "node").select(
        "node",
        "component",
        F.size("tokens").alias("weight"),
        F.explode("tokens").alias("token"),
    )
    token_stats_df = tokens_df.groupBy("token").agg(
        F.count("*").alias("size"), F.min("weight").alias("lightest")
    )
    shared_tokens_df = skew_aware_join(
        tokens_df,
        scratch.save(token_stats_df.where(F.col("size") > 1)),
        ["token"],
        ["node"],
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("size"), "token")
    )
    max_match_weight = (
        suffix_length * (1 + 1 / threshold) - F.col("weight") + ROUNDING_TOLERANCE
    )
    prefix_df = shared_tokens_df.withColumn(
        "open", max_match_weight >= F.greatest("lightest", threshold * F.col("weight"))
    )
    prefix_df = scratch.save(
        prefix_df.where("open").select("node", "component", "token")
    )
    return scratch.save(
        filter_multi_component_groups(prefix_df, "token", scratch)
        .select("node")
        .distinct()
    )
