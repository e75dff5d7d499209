"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Texts with identical bags (shingle
   multisets) collapse into one node.
2. Nodes that match in a band share a bucket. Verify each node against the bucket's pivot, its most central
   member. This costs one comparison per (node, pivot) pair and connects nearly every group of duplicates.
3. Resolve buckets whose non-pivot members still span several components exactly: an overlap bound prunes most
   of their nodes, and the rest are compared across components in tiles.

Every similar pair that shares a bucket therefore ends up in the same class, with no cap on bucket size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwork.llm.arrays import (
    splitmix64,
    build_list_array,
    map_text_batches,
    mix64,
    counts_to_offsets,
    get_ragged_indices,
    find_run_starts,
)
from siftwork.llm.bagminhash import compute_signatures
from siftwork.llm.components import connected_components, with_component_labels
from siftwork.llm.documents import ROW_KEY_COLUMNS, filter_kept_rows, select_keyed_texts
from siftwork.llm.groups import broadcast_if_small, skew_aware_join
from siftwork.llm.overlap import (
    filter_multi_component_groups,
    find_candidate_nodes,
    find_verified_edges,
)
from siftwork.llm.words import TokenizedTexts
from siftwork.sizing import get_shuffle_partitions
from siftwork.sources.workspace import Scratch, checkpoint

TILE_ROWS = 128
MIN_PIVOT_TILE_ROWS, TILES_PER_TASK = 16, 16
# Two independent sums over a bag's shingle hashes form an order-independent 128-bit fingerprint.
BAG_KEY_COLUMNS = ["bag_sum", "bag_check"]
SKETCH_SCHEMA = "doc_id long, row_id long, text_hash long, bag_sum long, bag_check long, buckets array<long>"


def _sort_within_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    return values


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle in each text."""
    text_indices, shingles = TokenizedTexts(pc.utf8_lower(texts)).shingles(
        shingle_words
    )
    shingles = _sort_within_lists(
        shingles, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )
    run_starts = find_run_starts(shingles + text_indices.view(np.uint64))
    return (
        text_indices[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(text_indices)),
    )


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, rows: dict
) -> dict:
    n_texts, (text_indices, shingles, counts) = len(rows["text"]), _count_shingles(
        rows["text"], shingle_words
    )
    signatures = compute_signatures(
        text_indices, shingles, counts, n_texts, bands * band_rows
    )
    buckets = splitmix64(
        signatures.reshape(n_texts, bands, band_rows).sum(axis=2), np.arange(bands)
    )
    checksums = np.zeros((len(BAG_KEY_COLUMNS), n_texts), np.int64)
    for checksum, hashes in zip(checksums, (shingles, mix64(shingles))):
        np.add.at(checksum, text_indices, hashes.view(np.int64) * counts)
    buckets = build_list_array(
        buckets.view(np.int64).ravel(), bands * np.arange(n_texts + 1)
    )
    return {**rows, **dict(zip(BAG_KEY_COLUMNS, checksums)), "buckets": buckets}


def _compute_bag_tokens(shingle_words: int, rows: dict) -> dict:
    text_indices, shingles, counts = _count_shingles(rows["text"], shingle_words)
    shingle_indices, occurrence_indices = get_ragged_indices(counts)
    offsets = counts_to_offsets(
        np.bincount(text_indices[shingle_indices], minlength=len(rows["text"]))
    )
    return {
        **rows,
        "tokens": build_list_array(
            _sort_within_lists(
                splitmix64(shingles[shingle_indices], occurrence_indices).view(
                    np.int64
                ),
                offsets,
            ),
            offsets,
        ),
    }


def _get_bucket_members(nodes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `bucket`, `node` and `pivot` for multi-node buckets. The pivot is the member with the most collisions."""
    exploded_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    sizes_df = scratch.save(
        exploded_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("company")
    members_df = scratch.save(
        skew_aware_join(exploded_df, sizes_df, ["bucket"], ["node"]).select(
            "bucket", "node", centrality
        )
    )
    pivot = F.max(F.struct("company", "node"))["node"].alias("pivot")
    pivots_df = scratch.save(
        members_df.groupBy("bucket").agg(F.count("*").alias("size"), pivot)
    )
    return scratch.save(
        skew_aware_join(members_df, pivots_df, ["bucket"], ["node"]).select(
            "bucket", "node", "pivot"
        )
    )


def _find_pivot_edges(
    members_df: DataFrame, bags_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    def select_join_side(df: DataFrame, node_col: str) -> DataFrame:
        return df.select(
            F.col("pivot").alias("group"),
            F.col(node_col).alias("node"),
            F.col(node_col).alias("component"),
        )

    pairs_df = scratch.save(members_df.select("pivot", "node").distinct())
    # Only the pivot is held in memory, so tiles just need to be small enough to balance the load across tasks.
    tile_rows = max(
        MIN_PIVOT_TILE_ROWS,
        pairs_df.count()
        // (TILES_PER_TASK * get_shuffle_partitions(bags_df.sparkSession)),
    )
    return find_verified_edges(
        select_join_side(pairs_df, "pivot").distinct(),
        select_join_side(pairs_df, "node"),
        bags_df,
        threshold,
        tile_rows,
        scratch,
    )


def _find_remaining_edges(
    members_df: DataFrame, bags_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame | None:
    unresolved_df = scratch.save(
        filter_multi_component_groups(members_df, "bucket", scratch).drop("main")
    )
    if unresolved_df.isEmpty():
        return None
    unresolved_nodes_df = scratch.save(
        unresolved_df.select("node", "component").distinct()
    )
    candidate_nodes_df = find_candidate_nodes(
        unresolved_nodes_df, bags_df, threshold, scratch
    )
    if candidate_nodes_df.isEmpty():
        return None
    candidates_df = filter_multi_component_groups(
        unresolved_df.join(broadcast_if_small(candidate_nodes_df), "node"),
        "bucket",
        scratch,
    )
    candidates_df = scratch.save(candidates_df.withColumnRenamed("bucket", "group"))
    non_main_df = candidates_df.where(F.col("component") != F.col("main"))
    edges_df = find_verified_edges(
        non_main_df, candidates_df, bags_df, threshold, TILE_ROWS, scratch
    )
    return None if edges_df.isEmpty() else edges_df


def _assign_duplicate_classes(rows: DataFrame, scratch: Scratch) -> DataFrame:
    representative = F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id")).alias("first")
    classes_df = scratch.save(
        rows.groupBy("component").agg(F.count("*").alias("size"), representative)
    )
    return skew_aware_join(rows, classes_df, ["component"], ROW_KEY_COLUMNS).select(
        "doc_id",
        "text_hash",
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (F.struct(*ROW_KEY_COLUMNS, "doc_id") == F.col("first")).alias("kept"),
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 5,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `class_id`, `class_size` and `kept` for each input row.

    Two texts share an edge if the Jaccard similarity of their lowercased shingle multisets is at least `threshold`,
    and a class is a connected component. Every edge is verified exactly. A pair with similarity s shares no band
    with probability (1 - s^band_rows)^bands: three in a million at s = 0.8 with the defaults.

    `class_id` is the smallest id in the class, and that row is kept. Null ids sort last and ties are broken by text
    hash, so identical rows get the same flag. A text shorter than one shingle counts as a single shingle. Null,
    empty and blank texts form one class.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts_df = select_keyed_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches_df = scratch.save(
            map_text_batches(
                texts_df,
                partial(_compute_sketches, shingle_words, bands, band_rows),
                SKETCH_SCHEMA,
            )
        )
        nodes_df = sketches_df.groupBy(BAG_KEY_COLUMNS).agg(
            F.count("*").alias("size"),
            F.min(F.struct(*ROW_KEY_COLUMNS, "buckets")).alias("row"),
        )
        nodes_df = scratch.save(
            nodes_df.select(
                F.monotonically_increasing_id().alias("node"),
                *BAG_KEY_COLUMNS,
                "size",
                "row.*",
            )
        )
        members_df = _get_bucket_members(nodes_df, scratch)

        member_keys_df = scratch.save(
            nodes_df.join(members_df.select("node").distinct(), "node").select(
                *ROW_KEY_COLUMNS, "node"
            )
        )
        node_texts_df = (
            texts_df.join(broadcast_if_small(member_keys_df), ROW_KEY_COLUMNS)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        bags_df = scratch.save(
            map_text_batches(
                node_texts_df,
                partial(_compute_bag_tokens, shingle_words),
                "node long, tokens array<long>",
            )
        )

        non_pivots_df = members_df.where(F.col("node") != F.col("pivot"))
        labels_df = connected_components(
            _find_pivot_edges(non_pivots_df, bags_df, threshold, scratch), scratch
        )
        nodes_df = with_component_labels(
            nodes_df.select("node", *BAG_KEY_COLUMNS, "size"), labels_df, "node"
        )
        non_pivots_df = scratch.save(
            with_component_labels(non_pivots_df.drop("pivot"), labels_df, "node")
        )
        if (
            edges_df := _find_remaining_edges(
                non_pivots_df, bags_df, threshold, scratch
            )
        ) is not None:
            nodes_df = with_component_labels(
                scratch.save(nodes_df),
                connected_components(edges_df, scratch),
                "component",
            )

        labelled_df = skew_aware_join(
            sketches_df.drop("buckets"),
            scratch.save(nodes_df.drop("node")),
            BAG_KEY_COLUMNS,
            ROW_KEY_COLUMNS,
        )
        return checkpoint(
            _assign_duplicate_classes(
                scratch.save(
                    labelled_df.select("doc_id", *ROW_KEY_COLUMNS, "component")
                ),
                scratch,
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicates` class, preserving all columns."""
    return filter_kept_rows(docs, near_duplicates(docs, **options))
