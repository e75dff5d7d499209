"""Benchmark decontamination using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which approaches zero when a short item is compared with a long document.
Items are therefore partitioned by size, in powers of two, and for each partition the documents are sketched in
blocks of a matching size. If a document contains a fraction t of an item's q shingles, in any positions, then
each hash function gives the item the same MinHash as one of the blocks of b shingles with a probability of at
least t q / (q + b - 1). This bound determines the number of hash functions per partition. Candidates are then
verified against the full document.

Boilerplate shared by many items, such as a question template, would make all of them candidates at once. It is
excluded from their sketches, and t becomes the fraction of the remaining shingles that a match must contain.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.llm.arrays import (
    map_text_batches,
    broadcast_worker_resource,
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
from siftwork.llm.containment_join import MATCH_SCHEMA, find_matches_by_join
from siftwork.llm.documents import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    row_id,
    text_hash,
    sanitized_text,
    drop_rows_by_key,
)
from siftwork.llm.groups import broadcast_if_small
from siftwork.llm.words import TokenizedTexts
from siftwork.operators.joins import join_lookup
from siftwork.sources.workspace import checkpoint

PREFILTER_SLOTS_PER_KEY = 16
INDEX_BYTES_PER_ITEM = 4 << 10
INDEX_BYTES_PER_TEXT_BYTE = 32


def _iter_item_sketches(
    items: dict[int, np.ndarray], threshold: float
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Yield each item, its shingles with as much boilerplate removed as possible, and the adjusted threshold."""
    unique_shingles, item_counts = np.unique(
        np.concatenate(list(items.values())), return_counts=True
    )
    for item, shingles in items.items():
        frequencies = item_counts[np.searchsorted(unique_shingles, shingles)]
        max_missing = len(shingles) * (1 - threshold)
        sketch_size = max(
            np.sum(frequencies < BOILERPLATE_ITEM_THRESHOLD),
            int(MIN_SKETCH_PER_MISSING * max_missing) + 1,
        )
        rarest_shingles = shingles[np.argsort(frequencies, kind="stable")[:sketch_size]]
        yield item, rarest_shingles, 1 - max_missing / len(rarest_shingles)


class _PartitionIndex:
    """Inverted index from MinHash value to item, for items of similar size."""

    def __init__(
        self, items: dict[int, np.ndarray], threshold: float, miss_rate: float
    ):
        self.shape = Shape.for_items(
            min(map(len, items.values())), threshold, miss_rate
        )
        multipliers = generate_hash_multipliers(self.shape.n_hashes)[:, None]
        minhashes = np.concatenate(
            [(multipliers * shingles).min(axis=1) for shingles in items.values()]
        )
        order = np.argsort(minhashes)
        self._minima, self._items = (
            minhashes[order],
            np.repeat(list(items), self.shape.n_hashes)[order],
        )
        self._sieve = np.zeros(
            1 << (PREFILTER_SLOTS_PER_KEY * len(minhashes)).bit_length(), bool
        )
        self._sieve[self._slots(minhashes)] = True

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self._sieve) - 1)

    def look_up(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `minhashes` that match an indexed item, and the matching items."""
        positions = np.flatnonzero(self._sieve[self._slots(minhashes)])
        start, end = (
            np.searchsorted(self._minima, minhashes[positions], side)
            for side in ("left", "right")
        )
        hit_indices, offsets = get_ragged_indices(end - start)
        return positions[hit_indices], self._items[start[hit_indices] + offsets]


class _LshEnsemble:
    """LSH ensemble with one index per size partition, for items whose shingles have `width` words."""

    def __init__(
        self,
        width: int,
        items: dict[int, np.ndarray],
        threshold: float,
        miss_rate: float,
    ):
        self._width = width
        self._shingles = items
        self._threshold = threshold
        items_by_size, min_thresholds = {}, {}
        for item, shingles, item_threshold in _iter_item_sketches(items, threshold):
            size = len(shingles).bit_length()
            items_by_size.setdefault(size, {})[item], min_thresholds[size] = (
                shingles,
                min(item_threshold, min_thresholds.get(size, 1)),
            )
        self._partitions = [
            _PartitionIndex(items_by_size[size], min_thresholds[size], miss_rate)
            for size in sorted(items_by_size)
        ]

    def _hits(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (start offset, block size, item) for each block that shares a MinHash value with an item."""
        shapes = [partition.shape for partition in self._partitions]
        hits = set()
        for partition_idx, minhashes in iter_block_minhashes(shingles, shapes):
            (positions, items), block_size = (
                self._partitions[partition_idx].look_up(minhashes),
                shapes[partition_idx].block,
            )
            hits.update(
                (position * block_size, block_size, item)
                for position, item in zip(positions.tolist(), items.tolist())
            )
        return hits

    def matches(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item, shared shingle count, item shingle count) for pairs that reach the threshold."""
        text_indices, shingles = tokens.shingles(self._width)
        candidates = {}
        # Blocks can span text boundaries, which can only add candidates.
        for start, block_size, item in self._hits(shingles):
            for text_idx in set(text_indices[start : start + block_size].tolist()):
                candidates.setdefault(text_idx, set()).add(item)
        for text_idx, items in candidates.items():
            text_shingles = set(
                shingles[
                    slice(*np.searchsorted(text_indices, [text_idx, text_idx + 1]))
                ].tolist()
            )
            for item in items:
                n_shared = len(
                    text_shingles.intersection(self._shingles[item].tolist())
                )
                item_size = len(self._shingles[item])
                if n_shared / item_size >= self._threshold:
                    yield text_idx, item, n_shared, item_size


def _find_matches_by_index(
    texts: DataFrame,
    items: pa.Table,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    def build_index(items: pa.Table) -> tuple[pa.Array, list[_LshEnsemble]]:
        tokens = tokenize_normalized(items["text"].combine_chunks())
        items_by_width = {}
        item_indices, shingles = tokens.shingles(shingle_words)
        for item, (start, end) in enumerate(
            pairwise(np.searchsorted(item_indices, np.arange(len(items) + 1)))
        ):
            if end > start:
                items_by_width.setdefault(min(shingle_words, tokens.counts[item]), {})[
                    item
                ] = np.unique(shingles[start:end])
        ensembles = [
            _LshEnsemble(width, members, threshold, miss_rate)
            for width, members in items_by_width.items()
        ]
        return items["item_hash"].combine_chunks(), ensembles

    get_index = broadcast_worker_resource(texts.sparkSession, build_index, items)

    def match_batch(batch: dict) -> dict:
        (item_hashes, ensembles), tokens = get_index(), tokenize_normalized(
            batch["text"]
        )
        matches = [
            match for ensemble in ensembles for match in ensemble.matches(tokens)
        ]
        text_indices, item_indices, n_shared, item_sizes = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        keys = {
            name: batch[name].take(text_indices)
            for name in ("doc_id", *ROW_KEY_COLUMNS)
        }
        return {
            **keys,
            "item_hash": item_hashes.take(item_indices),
            "n_shared": n_shared,
            "containment": n_shared / item_sizes,
        }

    return map_text_batches(texts, match_batch, MATCH_SCHEMA)


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.col("item_id").cast("long"),
        text_hash().alias("item_hash"),
        sanitized_text().alias("text"),
    )


def find_containment_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
    max_index_bytes: int = 256 << 20,
) -> DataFrame:
    """Return a row per document and distinct benchmark text (`item_hash`) whose `containment` reaches `threshold`.

    Containment is the fraction of the text's distinct shingles that occur anywhere in the document, ignoring case
    and punctuation. A text shorter than a shingle must occur in full; a text with no words never matches. The
    false negative probability per pair is at most `miss_rate`. Duplicate documents produce duplicate matches.
    Each distinct text is indexed and verified once, and the documents are scanned once. If the estimated index
    size is at most `max_index_bytes`, the texts are broadcast to avoid a shuffle. Otherwise only a prefilter
    within that size is broadcast, and the documents that pass it are joined to the texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = checkpoint(_items(benchmark).drop("item_id").distinct())
    texts = select_keyed_texts(docs)
    item_bytes = INDEX_BYTES_PER_ITEM + INDEX_BYTES_PER_TEXT_BYTE * F.octet_length(
        "text"
    ).cast("long")
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_index_bytes:
        return checkpoint(
            _find_matches_by_index(
                texts, items.toArrow(), threshold, shingle_words, miss_rate
            )
        )
    return checkpoint(
        find_matches_by_join(
            texts, items, threshold, shingle_words, miss_rate, max_index_bytes
        )
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Join the output of `find_containment_matches` to each benchmark row (`item_id`, `text`) with the matched text."""
    matches = find_containment_matches(docs, benchmark, **options)
    return join_lookup(
        matches, checkpoint(_items(benchmark).drop("text")), ["item_hash"], "inner"
    ).drop("item_hash")


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return a row per document with `contaminated`, `n_items`, and the best match's `containment` and `item_id`.

    Ties on containment go to the smallest `item_id`. Items with the same text are pre-aggregated to avoid a row
    per document-item pair. Benchmark rows with the same id and text are counted once.
    """
    items_by_text = _items(benchmark).drop("text").distinct().groupBy("item_hash")
    item_stats = checkpoint(
        items_by_text.agg(
            F.count("*").alias("n_items"), F.min("item_id").alias("item_id")
        )
    )
    matches = join_lookup(
        find_containment_matches(docs, benchmark, **options),
        item_stats,
        ["item_hash"],
        "inner",
    ).distinct()
    doc_stats = matches.groupBy(ROW_KEY_COLUMNS).agg(
        F.sum("n_items").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
    )
    report = docs.select("doc_id", row_id(), text_hash()).join(
        broadcast_if_small(checkpoint(doc_stats)), ROW_KEY_COLUMNS, "left"
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return report.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "containment",
        "item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, preserving all columns."""
    return drop_rows_by_key(docs, find_containment_matches(docs, benchmark, **options))
