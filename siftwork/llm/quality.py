"""Text quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.arrays import (
    flatten_string_array,
    flatten_list_array,
    build_list_array,
    map_text_batches,
    mix64,
    broadcast_worker_resource,
    find_run_starts,
)
from siftwork.llm.documents import select_keyed_texts, drop_rows_by_key
from siftwork.llm.factorisation import FactorisationMachine, SparseRows
from siftwork.llm.words import TokenizedTexts
from siftwork.sources.workspace import checkpoint

# Byte classes whose ratios are used as features: upper case, digits, newlines, sentence punctuation and symbols.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:'\"",
    b"!#$%&()*+-/<=>?@[\\]^_`{|}~",
)
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
N_STATISTICS = len(BYTE_CLASSES) + 7
SHORT_WORD_BYTES = 3
MAX_Z_SCORE = 4
HASH_BITS = 40
FEATURE_SCHEMA = "draw long, label int, statistics array<float>, metadata array<int>, words array<int>, values array<float>"


class _TextFeatures(NamedTuple):
    """Features with one row per text: structural statistics, metadata hash buckets and word hash buckets."""

    statistics: np.ndarray
    metadata: np.ndarray
    words: SparseRows


def _count_values_per_text(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, value) pairs and their counts. Values are truncated to `HASH_BITS` bits."""
    keys = np.sort(text_idx << HASH_BITS | values.view(np.int64) & (1 << HASH_BITS) - 1)
    run_starts = find_run_starts(keys)
    return (
        keys[run_starts] >> HASH_BITS,
        keys[run_starts] & (1 << HASH_BITS) - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _extract_features(batch: dict, buckets: int) -> _TextFeatures:
    n_texts, (data, byte_offsets) = len(batch["text"]), flatten_string_array(
        batch["text"]
    )
    words = TokenizedTexts(pc.utf8_lower(batch["text"]))
    hashes = words.hashes()
    text_idx = np.repeat(np.arange(n_texts), words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, n_texts) / n_words

    class_ids = BYTE_CLASS_LOOKUP[data]
    byte_ratios = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), byte_offsets))
        / np.maximum(np.diff(byte_offsets), 1)
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]
    bucket_text_idx, bucket_ids, counts = _count_values_per_text(
        text_idx, hashes % buckets
    )
    bigram_ends = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    bigram_text_idx, _, bigram_counts = _count_values_per_text(
        text_idx[bigram_ends], mix64(hashes[bigram_ends - 1]) + hashes[bigram_ends]
    )
    word_ratios = [
        mean_per_word(text_idx, words.sizes <= SHORT_WORD_BYTES),
        mean_per_word(bucket_text_idx, counts - 1),
        mean_per_word(bucket_text_idx, counts * (counts - 1)) / n_words,
        mean_per_word(bigram_text_idx, bigram_counts - 1),
        mean_per_word(
            text_idx[bigram_ends], hashes[bigram_ends] == hashes[bigram_ends - 1]
        ),
    ]
    log_lengths = [
        np.log1p(words.counts),
        np.log1p(mean_per_word(text_idx, words.sizes)),
    ]
    return _TextFeatures(
        np.stack([*np.sqrt(byte_ratios + word_ratios), *log_lengths], axis=1).astype(
            np.float32
        ),
        batch["metadata"].flatten().to_numpy().reshape(n_texts, -1),
        SparseRows(
            np.searchsorted(bucket_text_idx, np.arange(n_texts + 1)),
            bucket_ids,
            np.sqrt(counts / n_words[bucket_text_idx], dtype="f"),
        ),
    )


def _to_sparse_rows(
    text_features: _TextFeatures, centre: np.ndarray, scale: np.ndarray
) -> SparseRows:
    """Build one sparse row per text: standardised statistics, one-hot metadata, then L2-normalised word features."""
    statistics, metadata, words = text_features
    standardised = np.clip((statistics - centre) / scale, -MAX_Z_SCORE, MAX_Z_SCORE)
    feature_ids = np.hstack(
        [
            np.broadcast_to(np.arange(N_STATISTICS), statistics.shape),
            N_STATISTICS + metadata,
        ]
    )
    values = np.hstack([standardised, np.ones(metadata.shape)])
    insert_positions = np.repeat(words.offsets[:-1], feature_ids.shape[1])
    return SparseRows(
        words.offsets + feature_ids.shape[1] * np.arange(len(words.offsets)),
        np.insert(N_STATISTICS + words.features, insert_positions, feature_ids.ravel()),
        np.insert(words.values, insert_positions, values.ravel()),
    )


def _hash_metadata(metadata: Sequence[str], buckets: int) -> Column:
    hashes = [
        F.xxhash64(F.lit(field), F.expr(field).cast("string")) for field in metadata
    ]
    return (
        F.array(*[F.pmod(value, F.lit(buckets)) for value in hashes])
        .cast("array<int>")
        .alias("metadata")
    )


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, buckets: int, max_rows: int, max_entries: int
) -> pa.Table:
    valid_labels = labels.where(F.col("label").isin(0, 1)).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    example = F.min(F.struct("text", "metadata")).alias("example")
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(example)
    )

    def featurize_batch(batch: dict) -> dict:
        statistics, _, words = _extract_features(batch, buckets)
        word_columns = {
            "words": build_list_array(words.features, words.offsets),
            "values": build_list_array(words.values, words.offsets),
        }
        return {**batch, **word_columns, "statistics": list(statistics)}

    features_df = checkpoint(
        map_text_batches(
            sample.select("draw", "label", "example.*"), featurize_batch, FEATURE_SCHEMA
        )
    )
    row_sizes = sorted(features_df.select("draw", F.size("words")).collect())
    n_within_limit = np.searchsorted(
        np.cumsum([size for _, size in row_sizes]), max_entries, "right"
    )
    if n_within_limit < len(row_sizes):
        features_df = features_df.where(
            F.col("draw") < row_sizes[n_within_limit]["draw"]
        )
    return features_df.toArrow().sort_by("draw")


class QualityModel:
    """Binary classifier that scores whole texts from 0 to 1; a higher score means label 1 is more likely."""

    def __init__(
        self,
        machine: FactorisationMachine,
        centre: np.ndarray,
        scale: np.ndarray,
        metadata: Sequence[str],
    ):
        self.machine = machine
        self.centre = centre
        self.scale = scale
        self.metadata = list(metadata)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        buckets: int = 1 << 18,
        max_train_rows: int = 10_000,
        max_train_entries: int = 10_000_000,
        **fit_kwargs,
    ) -> "QualityModel":
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

        `metadata` lists SQL expressions over `docs`, each treated as a categorical feature with null as its own
        category. Training uses a hash-based sample of at most `max_train_rows` documents and `max_train_entries`
        non-zero word features in total. Duplicate ids are reduced to their lowest label and the text that sorts
        first. Labels other than 0 and 1 are ignored; with no valid labels, every score is 0.5. `fit_kwargs` are
        passed to `FactorisationMachine.fit`.
        """
        texts = select_keyed_texts(docs, _hash_metadata(metadata, buckets))
        sample = _collect_training_sample(
            texts,
            labels.select("doc_id", "label"),
            buckets,
            max_train_rows,
            max_train_entries,
        )
        flattened = {
            name: flatten_list_array(sample[name].combine_chunks())
            for name in sample.column_names[2:]
        }
        statistics = (
            flattened["statistics"][0].to_numpy().reshape(len(sample), N_STATISTICS)
        )
        text_features = _TextFeatures(
            statistics,
            flattened["metadata"][0].to_numpy().reshape(len(sample), len(metadata)),
            SparseRows(
                flattened["words"][1],
                flattened["words"][0].to_numpy(),
                flattened["values"][0].to_numpy(),
            ),
        )
        train_stats = (
            statistics if len(sample) else np.zeros((1, N_STATISTICS), np.float32)
        )
        centre = train_stats.mean(axis=0)
        scale = np.where(np.ptp(train_stats, axis=0) > 0, train_stats.std(axis=0), 1)
        rows = _to_sparse_rows(text_features, centre, scale)
        n_features = N_STATISTICS + buckets
        machine = FactorisationMachine.fit(
            rows, sample["label"].to_numpy(), n_features, **fit_kwargs
        )
        return cls(machine, centre, scale, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the row key and `score` for every row, including null and empty texts. Does not shuffle."""
        centre = self.centre
        scale = self.scale
        buckets = len(self.machine.weights) - N_STATISTICS
        get_machine = broadcast_worker_resource(
            docs.sparkSession,
            lambda state: FactorisationMachine(*state),
            tuple(self.machine),
        )

        def score_batch(batch: dict) -> dict:
            return {
                **batch,
                "score": get_machine().probabilities(
                    _to_sparse_rows(_extract_features(batch, buckets), centre, scale)
                ),
            }

        texts = select_keyed_texts(docs, _hash_metadata(self.metadata, buckets))
        return map_text_batches(
            texts, score_batch, "doc_id long, row_id long, text_hash long, score double"
        )

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter `docs` to the rows that score at least `min_score`, keeping all columns."""
        return drop_rows_by_key(
            docs, checkpoint(self.score(docs).where(F.col("score") < min_score))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to `path`, which must not already exist."""
        bias, weights = self.machine
        state = {
            "bias": [bias],
            "width": [weights.shape[1]],
            "weights": [weights.ravel()],
        }
        state |= {"centre": [self.centre], "scale": [self.scale]}
        state["metadata"] = pa.array([self.metadata], pa.list_(pa.string()))
        spark.createDataFrame(pa.table(state)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        state = spark.read.parquet(path).toArrow()
        weights, centre, scale = (
            state[name][0].values.to_numpy() for name in ("weights", "centre", "scale")
        )
        bias, width, metadata = (
            state[name][0].as_py() for name in ("bias", "width", "metadata")
        )
        return cls(
            FactorisationMachine(bias, weights.reshape(-1, width)),
            centre,
            scale,
            metadata,
        )
