"""Part-of-speech tagging by lexicon lookup, with a hidden Markov model over suffixes for unknown words.

Tag transitions and suffix frequencies are counted in Spark. Known words have fixed tags, so each run of unknown
words is decoded independently with the Viterbi algorithm, vectorised across all runs in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.matrices import (
    list_array_to_matrix,
    flatten_to_numpy,
    lengths,
    get_parent_indices,
)
from siftwork.functions.strings import words
from siftwork.operators.joins import join_lookups
from siftwork.sizing import repartition_by_key
from siftwork.sources.workspace import checkpoint

UNKNOWN_TAG = -1
SUFFIX_LENGTH = 2
MAX_PATHS_PER_BATCH = 1 << 20


def _viterbi(
    emissions: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the best tag per row of log `emissions` (word by tag), split into sequences by `starts` and `sizes`."""
    scores = emissions.copy()
    tags = np.zeros(len(emissions), int)
    batch_size = max(1, MAX_PATHS_PER_BATCH // transitions.size)
    for seq_ids in np.split(
        np.argsort(-sizes), range(batch_size, len(sizes), batch_size)
    ):
        active_counts = np.searchsorted(
            -sizes[seq_ids], -np.arange(sizes[seq_ids].max(initial=0))
        )
        rows_by_step = [
            starts[seq_ids[:n_active]] + step
            for step, n_active in enumerate(active_counts)
            if step
        ]
        for rows in rows_by_step:
            scores[rows] += (scores[rows - 1, :, None] + transitions).max(axis=1)
        ends = starts[seq_ids] + sizes[seq_ids] - 1
        tags[ends] = scores[ends].argmax(axis=1)
        for rows in reversed(rows_by_step):
            tags[rows - 1] = (scores[rows - 1] + transitions.T[tags[rows]]).argmax(
                axis=1
            )
    return tags


def decode_tags(
    known_tags: np.ndarray,
    sizes: np.ndarray,
    suffix_log_probs: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill the gaps in `known_tags` for texts of the given `sizes`, and score each text in log space.

    Both matrices hold log probabilities with one column per tag. `suffix_log_probs` has one row per unknown word,
    and `transitions` one row per preceding tag.
    """
    text_ids = get_parent_indices(sizes)
    unknown_idx = np.flatnonzero(known_tags == UNKNOWN_TAG)
    has_prev = np.diff(text_ids, prepend=-1, append=-1) == 0
    padded = np.append(known_tags, UNKNOWN_TAG)
    prev_tags = padded[unknown_idx - 1]
    next_tags = padded[unknown_idx + 1]
    emissions = (
        suffix_log_probs
        + (has_prev[unknown_idx] & (prev_tags != UNKNOWN_TAG))[:, None]
        * transitions[prev_tags]
    )
    emissions += (has_prev[unknown_idx + 1] & (next_tags != UNKNOWN_TAG))[
        :, None
    ] * transitions.T[next_tags]
    starts = np.flatnonzero(~has_prev[unknown_idx] | (prev_tags != UNKNOWN_TAG))
    tags = known_tags.copy()
    tags[unknown_idx] = _viterbi(
        emissions, starts, np.diff(starts, append=len(unknown_idx)), transitions
    )

    scores = np.where(has_prev[: len(tags)], transitions[np.roll(tags, 1), tags], 0)
    scores[unknown_idx] += suffix_log_probs[
        np.arange(len(unknown_idx)), tags[unknown_idx]
    ]
    return tags, np.bincount(text_ids, scores, len(sizes)).astype(float)


def _word_suffix() -> Column:
    return F.right("word", F.lit(SUFFIX_LENGTH)).alias("ending")


def _lookup_tags(
    texts: DataFrame,
    key: str,
    text_col: str,
    word_tags: DataFrame,
    suffix_counts: DataFrame,
) -> DataFrame:
    """Return, per text, each word's `known` tag and each unknown word's suffix `counts` (null for an unseen suffix)."""
    exploded_words = F.posexplode_outer(words(text_col)).alias("at", "word")
    tokens = repartition_by_key(texts.select(key, text_col), key).select(
        key, exploded_words
    )
    joined = join_lookups(
        tokens.select("*", _word_suffix()),
        [(word_tags, ["word"]), (suffix_counts, ["ending"])],
    )
    is_word = F.col("word").isNotNull()
    is_unknown = F.col("word").isNotNull() & F.col("tag").isNull()

    def collect_ordered(condition: Column, value: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("at", value.alias("value"))))
        )["value"]

    known_tags = collect_ordered(is_word, F.coalesce("tag", F.lit(UNKNOWN_TAG)))
    counts = collect_ordered(is_unknown, F.col("counts"))
    return checkpoint(
        joined.groupBy(key).agg(known_tags.alias("known"), counts.alias("counts"))
    )


def _estimate_log_transitions(sequences: DataFrame, n_tags: int) -> np.ndarray:
    bigrams = sequences.select(
        F.inline(F.arrays_zip("known", F.slice("known", 2, F.size("known"))))
    ).toDF("a", "b")
    counts = np.ones((n_tags, n_tags))
    for a, b, n in (
        bigrams.where((F.col("a") != UNKNOWN_TAG) & (F.col("b") != UNKNOWN_TAG))
        .groupBy("a", "b")
        .count()
        .collect()
    ):
        counts[a, b] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def tag_parts_of_speech(
    texts: DataFrame, key: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Return, per unique `key`, the number of words with no lexicon `pos_tag`, all `tags`, and their `log_score`.

    The tags maximise the sum of log transition probabilities, estimated from adjacent known words in all texts, and
    log emission probabilities of each unknown word's two-character suffix, estimated from the lexicon. Both use
    add-one smoothing. If the lexicon has no tags, every text gets an empty tag list.
    """
    tagged = lexicon.dropna(subset=["word", "pos_tag"])
    tag_counts = sorted(tagged.groupBy("pos_tag").count().collect())
    tag_names = [name for name, _ in tag_counts]
    n_tags = len(tag_counts)
    if not tag_names:
        empty_tags = F.array().cast("array<string>").alias("tags")
        return texts.select(
            key,
            F.size(words(text_col)).alias("n_unknown"),
            empty_tags,
            F.lit(0.0).alias("log_score"),
        )

    word_tags = tagged.select(
        "word",
        (F.array_position(F.lit(tag_names), F.col("pos_tag")) - 1)
        .cast("int")
        .alias("tag"),
    )
    counts_by_tag = F.array(
        *[F.count_if(F.col("tag") == tag) for tag in range(n_tags)]
    ).cast("array<int>")
    suffix_counts = checkpoint(
        word_tags.groupBy(_word_suffix()).agg(counts_by_tag.alias("counts"))
    )
    totals = suffix_counts.count() + np.array([n for _, n in tag_counts])
    sequences = _lookup_tags(texts, key, text_col, word_tags, suffix_counts)
    transitions = _estimate_log_transitions(sequences, n_tags)

    @F.arrow_udf("tags array<string>, log_score double")
    def decode(known_tags: pa.Array, counts: pa.Array) -> pa.Array:
        sizes = lengths(known_tags)
        flat_counts = counts.flatten()
        smoothed = np.ones((len(flat_counts), n_tags))
        smoothed[
            flat_counts.is_valid().to_numpy(zero_copy_only=False)
        ] += list_array_to_matrix(flat_counts.drop_null(), n_tags)
        tags, scores = decode_tags(
            flatten_to_numpy(known_tags), sizes, np.log(smoothed / totals), transitions
        )
        tag_lists = pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32),
            pa.array(tag_names).take(tags),
        )
        return pa.StructArray.from_arrays([tag_lists, scores], ["tags", "log_score"])

    decoded = sequences.select(
        key,
        F.size("counts").alias("n_unknown"),
        decode("known", "counts").alias("decoded"),
    )
    return decoded.select(key, "n_unknown", "decoded.*")
