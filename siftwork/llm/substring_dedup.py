"""Exact substring deduplication using recompression anchors.

Consecutive windows with the same anchor symbol form a span. Identical windows have identical anchors, so three
groupings classify every window, each over far fewer rows than there are words. The first two share a shuffle:

1. By symbol. If a symbol occurs only once, every window in its span is unique.
2. By content. Spans with the same symbol and the same words are exact duplicates.
3. By window. Only spans with the same symbol but different content, such as at the boundaries of a duplicated
   passage, are expanded into individual windows.

Equality is tested on a 64-bit hash of the symbol and its context, plus a 64-bit hash of the words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwork.llm.arrays import (
    flatten_list_array,
    build_list_array,
    map_text_batches,
    counts_to_offsets,
    get_ragged_indices,
    find_run_starts,
)
from siftwork.llm.documents import ROW_KEY_COLUMNS, select_keyed_texts
from siftwork.llm.groups import salt_hot_keys
from siftwork.llm.recompression import select_window_anchors
from siftwork.llm.words import SpanHasher, TokenizedTexts
from siftwork.sources.workspace import Scratch, checkpoint

SPAN_SCHEMA = (
    "row_id long, text_hash long, symbol long, content long, first int, n_windows int"
)
WINDOW_SCHEMA = (
    "row_id long, text_hash long, symbol long, content long, first int, copies long"
)
CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<first: int, end: int>>"


def _compute_anchor_spans(window: int, rows: dict) -> dict:
    words = TokenizedTexts(rows["text"])
    # Recompress all texts as one sequence; this is safe because an anchor depends only on the words in its window.
    hashes = np.pad(words.hashes(), (0, window))
    symbols, window_anchors = select_window_anchors(hashes, window)
    text_idx, word_idx = get_ragged_indices(np.maximum(words.counts - window + 1, 0))
    window_starts = words.offsets[text_idx] + word_idx
    run_starts = find_run_starts(window_anchors[window_starts])
    span_starts = window_starts[run_starts]
    n_windows = np.diff(run_starts, append=len(window_starts))
    hasher = SpanHasher(hashes)
    anchor_idx = window_anchors[span_starts]
    return {
        **{name: rows[name].take(text_idx[run_starts]) for name in ROW_KEY_COLUMNS},
        "symbol": (
            symbols.names[anchor_idx]
            + hasher.of(symbols.low[anchor_idx], symbols.high[anchor_idx])
        ).view(np.int64),
        "content": hasher.of(span_starts, span_starts + n_windows + window - 1).view(
            np.int64
        ),
        "first": word_idx[run_starts],
        "n_windows": n_windows,
    }


def _expand_spans_to_windows(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Explode each text's spans into windows, returning each window's text index, first word index and span."""
    spans, offsets = flatten_list_array(span_lists)
    span_idx, window_offset = get_ragged_indices(spans.field("n_windows").to_numpy())
    first_word_idx = spans.field("first").to_numpy()[span_idx] + window_offset
    return (
        get_ragged_indices(np.diff(offsets))[0][span_idx],
        first_word_idx,
        spans.take(span_idx),
    )


def _hash_candidate_windows(window: int, rows: dict) -> dict:
    words, (text_idx, first_word_idx, spans) = TokenizedTexts(
        rows["text"]
    ), _expand_spans_to_windows(rows["doubtful"])
    window_starts = words.offsets[text_idx] + first_word_idx
    return {
        **{name: rows[name].take(text_idx) for name in ROW_KEY_COLUMNS},
        "symbol": spans.field("symbol"),
        "content": SpanHasher(words.hashes())
        .of(window_starts, window_starts + window)
        .view(np.int64),
        "first": first_word_idx,
        "copies": spans.field("copies"),
    }


def _remove_duplicate_windows(window: int, rows: dict) -> dict:
    words = TokenizedTexts(rows["text"])
    is_duplicate_start = np.zeros(len(words), bool)
    for name, is_duplicate in (("shared", True), ("unique", False)):
        text_idx, first_word_idx, _ = _expand_spans_to_windows(rows[name])
        is_duplicate_start[words.offsets[text_idx] + first_word_idx] = is_duplicate
    cumulative_duplicates = np.cumsum(is_duplicate_start)
    is_removed = (
        cumulative_duplicates > np.pad(cumulative_duplicates, (window, 0))[: len(words)]
    )

    text_idx, word_idx = get_ragged_indices(words.counts)
    run_starts = find_run_starts(2 * text_idx + is_removed)
    first_word_idx, lengths = (
        values[is_removed[run_starts]]
        for values in (run_starts, np.diff(run_starts, append=len(words)))
    )
    removed_spans = pa.StructArray.from_arrays(
        [word_idx[first_word_idx], word_idx[first_word_idx] + lengths], ["first", "end"]
    )
    kept_offsets = counts_to_offsets(~is_removed)[words.offsets]
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "kept_text": pc.binary_join(
            build_list_array(words.spelled().filter(~is_removed), kept_offsets), " "
        ),
        "removed": build_list_array(
            removed_spans, np.searchsorted(first_word_idx, words.offsets)
        ),
    }


def _find_shared_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose anchor symbol occurs more than once.

    If a symbol's spans differ in content, or the symbol is a hot key salted across tasks, they need a window-level
    check. One span per distinct content is then marked with `copies`: 2 if that content is duplicated, otherwise 1.
    """
    content = F.col("content")
    is_hot = F.col("stripe").isNotNull()
    ordered_window = Window.partitionBy("symbol", "stripe").orderBy(content)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    needs_window_check = is_hot | (
        F.min(content).over(unbounded_window) != F.max(content).over(unbounded_window)
    )
    equals_previous, equals_next = (
        content.eqNullSafe(offset_fn(content).over(ordered_window))
        for offset_fn in (F.lag, F.lead)
    )
    duplicate_columns = {
        "shared": needs_window_check | equals_previous | equals_next,
        "copies": F.when(
            needs_window_check & ~equals_previous, 1 + equals_next.cast("long")
        ),
    }
    return (
        salt_hot_keys(spans, "symbol", [*ROW_KEY_COLUMNS, "first"])
        .withColumns(duplicate_columns)
        .where("shared")
    )


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input and every occurrence is removed, so no copy of a duplicate row's text is kept. Returns one row per input
    row with `doc_id`, `n_words`, `n_removed`, `kept_text` (joined by single spaces) and the `removed` word spans.
    Texts shorter than `window` keep all their words, and null texts have zero words.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    span_columns = ("first", "n_windows")
    with Scratch(docs.sparkSession) as scratch:
        spans = scratch.save(
            map_text_batches(texts, partial(_compute_anchor_spans, window), SPAN_SCHEMA)
        )
        candidate_span = F.when(
            F.col("copies").isNotNull(), F.struct("symbol", "copies", *span_columns)
        )
        spans_per_text = _find_shared_spans(spans).groupBy(ROW_KEY_COLUMNS)
        spans_per_text = spans_per_text.agg(
            F.collect_set(F.struct(*span_columns)).alias("spans"),
            F.collect_list(candidate_span).alias("doubtful"),
        )
        spans_per_text = checkpoint(
            spans_per_text.select(
                *ROW_KEY_COLUMNS, "spans.first", "spans.n_windows", "doubtful"
            )
        )
    candidates = spans_per_text.where(F.size("doubtful") > 0).select(
        *ROW_KEY_COLUMNS, "doubtful"
    )

    # Both joins reuse the same shuffle of the texts. A unique window has a single row, so `min` returns its value.
    windows = map_text_batches(
        texts.join(candidates, ROW_KEY_COLUMNS),
        partial(_hash_candidate_windows, window),
        WINDOW_SCHEMA,
    )
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY_COLUMNS, "first")]
    unique_windows = (
        windows.groupBy("symbol", "content")
        .agg(F.sum("copies").alias("n"), *location_aggs)
        .where(F.col("n") == 1)
    )
    unique_per_text = unique_windows.groupBy(ROW_KEY_COLUMNS).agg(
        F.collect_list(F.struct("first", F.lit(1).alias("n_windows"))).alias("unique")
    )
    annotated = texts.join(
        spans_per_text.drop("doubtful"), ROW_KEY_COLUMNS, "left"
    ).join(unique_per_text, ROW_KEY_COLUMNS, "left")
    annotated = annotated.withColumn("shared", F.arrays_zip(*span_columns)).drop(
        *span_columns
    )
    return map_text_batches(
        annotated, partial(_remove_duplicate_windows, window), CLEANED_SCHEMA
    )
