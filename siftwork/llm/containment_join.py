"""Join-based containment search for benchmarks whose sketches are too large to broadcast.

Documents are scanned once. During the scan, a Bloom filter of the item MinHash values discards nearly all block
MinHash values, and only documents with at least one hit are materialised, as shingle hashes. Their MinHash values
are joined with those of the items, and each candidate pair is verified by joining on shingles. An undersized filter
materialises more documents but never drops a match.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.llm.arrays import (
    flatten_list_array,
    build_list_array,
    map_text_batches,
    get_ragged_indices,
)
from siftwork.llm.block_minhash import (
    MIN_SKETCH_PER_MISSING,
    BOILERPLATE_ITEM_THRESHOLD,
    Shape,
    iter_block_minhashes,
    tokenize_normalized,
    generate_hash_multipliers,
)
from siftwork.llm.bloom import BloomFilter
from siftwork.llm.documents import ROW_KEY_COLUMNS
from siftwork.llm.words import TokenizedTexts
from siftwork.operators.joins import join_lookup
from siftwork.sizing import repartition_by_key, create_small_df
from siftwork.sources.workspace import checkpoint

MATCH_SCHEMA = "doc_id long, row_id long, text_hash long, item_hash long, n_shared long, containment double"
CANDIDATE_KEY_COLUMNS = [*ROW_KEY_COLUMNS, "width"]
CANDIDATE_SCHEMA = "doc_id long, row_id long, text_hash long, width long, minima array<long>, shingles array<long>"

# Sketch parameters for each item partition, keyed by shingle width in words and then by size class (ascending).
ShapesByWidth = dict[int, dict[int, Shape]]


def _group_hashes_by_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.ListArray:
    order = np.argsort(text_indices, kind="stable")
    return build_list_array(
        hashes[order].view(np.int64),
        np.searchsorted(text_indices[order], np.arange(n_texts + 1)),
    )


def _explode_item_shingles(items_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per item and distinct `shingle`, with the item's distinct shingle count as `size`."""

    def compute_shingles(columns: dict) -> dict:
        words = tokenize_normalized(columns["text"])
        shingles = _group_hashes_by_text(
            *words.shingles(shingle_words), len(words.counts)
        )
        return {
            "item_hash": columns["item_hash"],
            "width": np.minimum(words.counts, shingle_words),
            "shingles": shingles,
        }

    shingled_df = map_text_batches(
        repartition_by_key(items_df, "item_hash"),
        compute_shingles,
        "item_hash long, width long, shingles array<long>",
    )
    deduped_df = shingled_df.withColumn(
        "shingles", F.array_distinct("shingles")
    ).withColumn("size", F.size("shingles"))
    return checkpoint(
        deduped_df.select(
            "item_hash", "width", "size", F.explode("shingles").alias("shingle")
        )
    )


def _build_item_sketches(shingles_df: DataFrame, threshold: float) -> DataFrame:
    """Build each item's `sketch` by dropping as many boilerplate shingles as `threshold` allows.

    `share` is the minimum fraction of the sketch that a matching document must contain.
    """
    frequencies_df = shingles_df.groupBy("shingle").agg(F.count("*").alias("holders"))
    flagged_df = join_lookup(
        shingles_df,
        checkpoint(
            frequencies_df.where(F.col("holders") >= BOILERPLATE_ITEM_THRESHOLD)
        ),
        ["shingle"],
    )
    max_missing = F.col("size") * (1 - threshold)
    target_size = F.greatest(
        F.count_if(F.col("holders").isNull()),
        F.floor(MIN_SKETCH_PER_MISSING * max_missing) + 1,
    )
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle"))
    )["shingle"]
    grouped_by_item = flagged_df.groupBy("item_hash", "width", "size")
    sketches_df = grouped_by_item.agg(
        F.slice(shingles_by_frequency, 1, target_size.cast("int")).alias("sketch")
    )
    sketch_size = F.size("sketch")
    return checkpoint(
        sketches_df.withColumns(
            {
                "share": 1 - max_missing / sketch_size,
                "size_class": F.length(F.bin(sketch_size)),
            }
        )
    )


def _shapes(sketches_df: DataFrame, miss_rate: float) -> ShapesByWidth:
    """Compute sketch parameters per item partition. The collect is small: at most 31 size classes per width."""
    partition_stats_df = sketches_df.groupBy("width", "size_class").agg(
        F.min(F.size("sketch")), F.min("share")
    )
    shapes = {}
    for width, size_class, min_shingles, min_containment in sorted(
        partition_stats_df.collect()
    ):
        shapes.setdefault(width, {})[size_class] = Shape.for_items(
            min_shingles, min_containment, miss_rate
        )
    return shapes


def _compute_item_minhashes(sketches_df: DataFrame, shapes: ShapesByWidth) -> DataFrame:
    """Return one row per item and hash function, with the MinHash value as `minimum`.

    The block size is added to each value so that different item partitions do not share join keys.
    """

    def compute_minhashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            partition_keys = zip(
                batch["width"].to_pylist(), batch["size_class"].to_pylist()
            )
            block_sizes, n_hashes = np.array(
                [shapes[width][size_class] for width, size_class in partition_keys],
                np.uint64,
            ).T
            hashes, offsets = flatten_list_array(batch["sketch"])
            for hash_idx, multiplier in enumerate(
                generate_hash_multipliers(int(n_hashes.max()))
            ):
                minhashes = (
                    np.minimum.reduceat(
                        hashes.to_numpy().view(np.uint64) * multiplier, offsets[:-1]
                    )
                    + block_sizes
                )
                minhash_batch = batch.select(["item_hash", "width"]).append_column(
                    "minimum", pa.array(minhashes.view(np.int64))
                )
                yield minhash_batch.filter(hash_idx < n_hashes)

    return checkpoint(
        sketches_df.mapInArrow(
            compute_minhashes, "item_hash long, width long, minimum long"
        )
    )


def _prefilter_texts(
    keys: pa.Table,
    words: TokenizedTexts,
    width: int,
    shapes: list[Shape],
    bloom_filter: BloomFilter,
) -> pa.Table:
    """Return the texts with at least one block MinHash value that passes the Bloom filter.

    A block that spans several texts is attributed to all of them.
    """
    text_indices, shingles = words.shingles(width)
    hit_texts, hit_minhashes = [], []
    for shape_idx, minhashes in iter_block_minhashes(shingles, shapes):
        block_size = shapes[shape_idx].block
        hit_blocks = bloom_filter.passing(minhashes + block_size)
        first_text, last_text = text_indices.take(
            [hit_blocks * block_size, (hit_blocks + 1) * block_size - 1], mode="clip"
        )
        hit_idx, text_offset = get_ragged_indices(last_text - first_text + 1)
        hit_texts.append(first_text[hit_idx] + text_offset)
        hit_minhashes.append(minhashes[hit_blocks[hit_idx]] + block_size)
    hit_texts = np.concatenate(hit_texts)
    return (
        keys.append_column("width", pa.array(np.full(len(keys), width)))
        .append_column(
            "minima",
            _group_hashes_by_text(hit_texts, np.concatenate(hit_minhashes), len(keys)),
        )
        .append_column(
            "shingles", _group_hashes_by_text(text_indices, shingles, len(keys))
        )
        .take(np.unique(hit_texts))
    )


def _find_candidate_texts(
    texts_df: DataFrame, shapes: ShapesByWidth, bloom_filter: BloomFilter
) -> DataFrame:
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def prefilter_batch(columns: dict) -> dict:
        keys = pa.table({name: columns[name] for name in ("doc_id", *ROW_KEY_COLUMNS)})
        words = tokenize_normalized(columns["text"])
        candidates = pa.concat_tables(
            [
                _prefilter_texts(
                    keys,
                    words,
                    width,
                    list(shapes_by_size.values()),
                    broadcast_filter.value,
                )
                for width, shapes_by_size in shapes.items()
            ]
        )
        return {
            name: candidates[name].combine_chunks() for name in candidates.column_names
        }

    return checkpoint(map_text_batches(texts_df, prefilter_batch, CANDIDATE_SCHEMA))


def find_matches_by_join(
    texts_df: DataFrame,
    items_df: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
    max_filter_bytes: int,
) -> DataFrame:
    """Return the text-item pairs whose `containment` is at least `threshold`, with schema `MATCH_SCHEMA`.

    `texts_df` must have the row key columns, and `items_df` must be deduplicated.
    """
    item_shingles_df = _explode_item_shingles(items_df, shingle_words)
    sketches_df = _build_item_sketches(item_shingles_df, threshold)
    if not (shapes := _shapes(sketches_df, miss_rate)):
        return create_small_df(texts_df.sparkSession, [], MATCH_SCHEMA)
    item_minhashes_df = _compute_item_minhashes(sketches_df, shapes)
    candidate_texts_df = _find_candidate_texts(
        texts_df,
        shapes,
        BloomFilter(item_minhashes_df.select("minimum"), max_filter_bytes),
    )

    text_minhashes_df = candidate_texts_df.select(
        *CANDIDATE_KEY_COLUMNS, F.explode(F.array_distinct("minima")).alias("minimum")
    )
    hits_df = join_lookup(
        text_minhashes_df, item_minhashes_df, ["width", "minimum"], "inner"
    )
    candidate_pairs_df = checkpoint(
        hits_df.select(*ROW_KEY_COLUMNS, "item_hash").distinct()
    )
    text_shingles_df = candidate_texts_df.join(
        candidate_pairs_df.select(ROW_KEY_COLUMNS).distinct(),
        ROW_KEY_COLUMNS,
        "left_semi",
    ).select(
        *CANDIDATE_KEY_COLUMNS, F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    shared_shingles_df = join_lookup(
        candidate_pairs_df, item_shingles_df, ["item_hash"], "inner"
    ).join(text_shingles_df, [*CANDIDATE_KEY_COLUMNS, "shingle"], "left_semi")
    overlap_df = shared_shingles_df.groupBy(
        *CANDIDATE_KEY_COLUMNS, "item_hash", "size"
    ).agg(F.count("*").alias("n_shared"))
    scored_df = overlap_df.withColumn("containment", F.col("n_shared") / F.col("size"))
    verified_df = checkpoint(scored_df.where(F.col("containment") >= threshold))
    matches_df = join_lookup(
        candidate_texts_df.select("doc_id", *CANDIDATE_KEY_COLUMNS),
        verified_df,
        CANDIDATE_KEY_COLUMNS,
        "inner",
    )
    return matches_df.select(
        "doc_id", *ROW_KEY_COLUMNS, "item_hash", "n_shared", "containment"
    )
