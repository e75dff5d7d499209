"""Lexicon-based toxicity scoring: normalize text, match weighted entries with Aho-Corasick, and divide by length.

The lexicon and its exception phrases can be supplied, learned from labelled documents, or both. Training aggregates
all labelled documents in Spark; only the final lexicon, whose size is configurable, is collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.arrays import map_text_batches, broadcast_worker_resource
from siftwork.llm.documents import select_keyed_texts, drop_rows_by_key
from siftwork.llm.folding import folded_words
from siftwork.llm.groups import broadcast_if_small
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Scratch, checkpoint

WILDCARD_SUFFIX = "*"
STEM_LENGTHS = range(8, 3, -1)
STEM_PRIOR_TEXTS = 2
# Smoothing term added to the word count, so one hit in a short text does not outweigh many hits in a long one.
LENGTH_PRIOR = 100
CONFIDENCE_Z_SCORE = 2
CALIBRATION_DECIMALS = 3
NEWTON_STEPS = 50
RIDGE = 1e-6
MODEL_SCHEMA = "weights map<string, double>, intercept double, slope double"
SCORES_SCHEMA = "doc_id long, row_id long, text_hash long, n_words long, n_hits long, terms array<string>, density double"


class _Match(NamedTuple):
    start: int
    end: int
    entry: str
    weight: float


def _normalize_entry(entry: str) -> str:
    normalized = " ".join(folded_words(entry))
    return (
        normalized + WILDCARD_SUFFIX
        if normalized and entry.endswith(WILDCARD_SUFFIX)
        else normalized
    )


class _AhoCorasickMatcher:
    """Aho-Corasick automaton over normalized lexicon entries. Entries with weight 0 are exception phrases."""

    def __init__(self, weights: Mapping[str, float]):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            pattern = f" {entry} ".removesuffix(f"{WILDCARD_SUFFIX} ")
            self._automaton.add_word(pattern, (len(pattern), entry, weight))
        self._automaton.make_automaton()

    def hits(self, padded_text: str) -> Iterator[_Match]:
        """Yield nonzero-weight matches not nested in a longer match. Expects normalized words, each padded by spaces."""
        raw_matches = self._automaton.iter(padded_text) if len(self._automaton) else ()
        matches = [
            _Match(last + 1 - size, last + 1, entry, weight)
            for last, (size, entry, weight) in raw_matches
        ]
        max_end = 0
        for match in sorted(matches, key=lambda match: (match.start, -match.end)):
            if match.end > max_end and match.weight:
                yield match
            max_end = max(max_end, match.end)

    def measure(self, words: list[str]) -> dict:
        hits = list(self.hits(f" {' '.join(words)} "))
        density = sum(hit.weight for hit in hits) / (len(words) + LENGTH_PRIOR)
        terms = sorted({hit.entry for hit in hits})
        return {
            "n_words": len(words),
            "n_hits": len(hits),
            "terms": terms,
            "density": density,
        }

    def contexts(self, normalized_text: str) -> set[str]:
        """Return each matched phrase on its own, with the preceding word, and with the following word."""
        padded, phrases = f" {normalized_text} ", set()
        for hit in self.hits(padded):
            end = padded.find(" ", hit.end - 1)
            prev_start = max(padded.rfind(" ", 0, hit.start), 0)
            next_end = max(padded.find(" ", end + 1), end)
            phrases |= {
                padded[hit.start + 1 : end],
                padded[prev_start + 1 : end],
                padded[hit.start + 1 : next_end],
            }
        return phrases


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the normalized `text` and `label` of each labelled text, deduplicated so that copies count only once."""
    doc_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    labelled = select_keyed_texts(docs).join(
        broadcast_if_small(scratch.save(doc_labels)), "doc_id"
    )
    deduplicated = (
        labelled.select("text", "label")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )

    def normalize_batch(batch: dict) -> dict:
        return {
            **batch,
            "text": [
                " ".join(folded_words(text)) for text in batch["text"].to_pylist()
            ],
        }

    return scratch.save(
        map_text_batches(deduplicated, normalize_batch, "text string, label int")
    )


def _count_entry_matches(
    examples: DataFrame, extract_entries: Callable[[str], set[str]]
) -> DataFrame:
    """For each extracted `entry`, count the normalized texts that contain it (`n`) and how many of those are `toxic`."""

    def count_batch(batch: dict) -> dict:
        entries = pa.array(
            [list(extract_entries(text)) for text in batch["text"].to_pylist()],
            pa.list_(pa.string()),
        )
        exploded = pa.table(
            {
                "entry": entries.flatten(),
                "label": batch["label"].take(entries.value_parent_indices()),
            }
        )
        counts = exploded.group_by("entry", use_threads=False).aggregate(
            [("label", "count"), ("label", "sum")]
        )
        columns = {"entry": "entry", "n": "label_count", "toxic": "label_sum"}
        return {
            name: counts[column].combine_chunks() for name, column in columns.items()
        }

    return _totals(
        map_text_batches(examples, count_batch, "entry string, n long, toxic long"),
        "entry",
    )


def _totals(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )


def _wilson_weight(base_rate: float, z_score: float) -> Column:
    """Return a Wilson bound on an entry's toxic rate, rescaled so that the base rate is 0 and always toxic is 1."""
    n = F.col("n")
    toxic = F.col("toxic")
    z_squared = z_score**2
    bound = (
        toxic
        + z_squared / 2
        + z_score * F.sqrt(toxic * (1 - toxic / n) + z_squared / 4)
    ) / (n + z_squared)
    return (bound - base_rate) / (1 - base_rate)


def _learn_stems(word_counts: DataFrame, is_significant: Column) -> DataFrame:
    """Aggregate the counts of non-significant words under progressively shorter stems until a stem is significant.

    A significant word counts as only two texts towards its stems, so a stem needs support from several words.
    """
    counts = [
        F.when(is_significant, STEM_PRIOR_TEXTS).otherwise(F.col(name)).alias(name)
        for name in ("n", "toxic")
    ]
    stems = word_counts.where(F.length("entry") >= min(STEM_LENGTHS)).select(
        "entry", *counts
    )
    for length in STEM_LENGTHS:
        entry = F.when(is_significant, F.col("entry")).otherwise(
            F.substring("entry", 1, length)
        )
        stems = _totals(stems, entry.alias("entry"))
    return stems.where(is_significant).select(
        F.concat("entry", F.lit(WILDCARD_SUFFIX)).alias("entry"), "n", "toxic"
    )


def _collect_most_frequent(
    entries: DataFrame, weight: Column, limit: int
) -> dict[str, float]:
    return dict(
        entries.orderBy(F.desc("n"), "entry")
        .limit(limit)
        .select("entry", weight)
        .collect()
    )


def _learn_lexicon(
    examples: DataFrame,
    base_weights: dict,
    min_weight: float,
    limit: int,
    scratch: Scratch,
) -> dict:
    word_counts = scratch.save(
        _count_entry_matches(examples, lambda text: set(text.split()))
    )
    n, toxic = _totals(word_counts).first()
    if not toxic or toxic == n:
        return base_weights
    lower_bound, upper_bound = (
        _wilson_weight(toxic / n, sign * CONFIDENCE_Z_SCORE) for sign in (-1, 1)
    )
    is_significant = lower_bound >= min_weight
    terms = (
        _collect_most_frequent(
            word_counts.where(is_significant).union(
                _learn_stems(word_counts, is_significant)
            ),
            lower_bound,
            limit,
        )
        | base_weights
    )
    get_matcher = broadcast_worker_resource(
        examples.sparkSession, _AhoCorasickMatcher, terms
    )
    exceptions = _count_entry_matches(
        examples, lambda text: get_matcher().contexts(text)
    ).where(upper_bound < min_weight)
    return _collect_most_frequent(exceptions, F.lit(0.0), limit) | terms


def _measured(
    texts: DataFrame, weights: Mapping[str, float], tokenize: Callable, schema: str
) -> DataFrame:
    get_matcher = broadcast_worker_resource(
        texts.sparkSession, _AhoCorasickMatcher, weights
    )

    def measure_batch(batch: dict) -> dict:
        metrics = [
            get_matcher().measure(tokenize(text)) for text in batch["text"].to_pylist()
        ]
        return batch | {name: [row[name] for row in metrics] for name in metrics[0]}

    return map_text_batches(texts, measure_batch, schema)


def _fit_platt_scaling(metrics_df: DataFrame) -> list[float]:
    """Fit the intercept and slope of a logistic regression on sqrt(density), with Platt's (1999) label smoothing."""
    counts = (
        metrics_df.groupBy(F.round(F.sqrt("density"), CALIBRATION_DECIMALS), "label")
        .count()
        .collect()
    )
    sqrt_densities, labels, n = np.array(sorted(counts), float).reshape(-1, 3).T
    targets = np.where(labels, 1 - 1 / (n @ labels + 2), 1 / (n @ (1 - labels) + 2))
    inputs = np.stack([np.ones(len(n)), sqrt_densities])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(coefficients @ inputs / 2)) / 2
        hessian = inputs * (
            n * probabilities * (1 - probabilities)
        ) @ inputs.T + RIDGE * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs @ (n * (probabilities - targets)) + RIDGE * coefficients
        )
    return coefficients.tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """Normalized lexicon entries with their `weights` (0 for exceptions) and the density-to-score calibration."""

    weights: dict[str, float]
    intercept: float = -4.0
    slope: float = 70.0

    @classmethod
    def of(
        cls, terms: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a hand-written lexicon. One hit of weight 1 in up to 100 words scores above 0.7.

        An entry is a word or phrase, and a trailing `*` matches any suffix. Only the outermost of nested matches
        counts, so an exception phrase suppresses the terms inside it. Entries that contain no words are ignored.
        """
        if not all(0 <= weight < np.inf for weight in terms.values()):
            raise ValueError("weights must be finite and not negative")
        entries = [*terms.items(), *((phrase, 0) for phrase in exceptions)]
        return cls(
            {
                normalized: float(weight)
                for entry, weight in entries
                if (normalized := _normalize_entry(entry))
            }
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        base_model: "ToxicityModel | None" = None,
        min_weight: float = 0.5,
        max_entries: int = 100_000,
    ) -> "ToxicityModel":
        """Extend and calibrate the lexicon of `base_model` using all documents in `labels` (`doc_id`, `label`).

        A word's weight is a lower confidence bound, scaled from 0 to 1, on how far the toxic rate of texts containing
        it exceeds the base rate. Words and stems that reach `min_weight` become terms, and phrases around a term whose
        upper bound is below it become exceptions. The `max_entries` most frequent of each are kept. An ID or text with
        several labels takes the highest. Labels other than 0 and 1 are ignored, and the base model is returned
        unchanged unless both classes are present.
        """
        base_model = base_model or cls({})
        with Scratch(docs.sparkSession) as scratch:
            examples = _prepare_examples(
                docs, labels.select("doc_id", "label"), scratch
            )
            if examples.select("label").distinct().count() < 2:
                return base_model
            weights = _learn_lexicon(
                examples, base_model.weights, min_weight, max_entries, scratch
            )
            return cls(
                weights,
                *_fit_platt_scaling(
                    _measured(examples, weights, str.split, "label int, density double")
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, `n_words`, `n_hits`, matched normalized `terms`, `density` and a `score` in [0, 1].

        Null and empty texts get the same score as any other text without hits. Does not shuffle.
        """
        metrics_df = _measured(
            select_keyed_texts(docs), self.weights, folded_words, SCORES_SCHEMA
        )
        return metrics_df.withColumn(
            "score",
            (1 + F.tanh((self.intercept + self.slope * F.sqrt("density")) / 2)) / 2,
        )

    def accepted(self, docs: DataFrame, max_score: float = 0.7) -> DataFrame:
        """Return the rows of `docs` that score below `max_score`, keeping all columns."""
        return drop_rows_by_key(
            docs, checkpoint(self.score(docs).where(F.col("score") >= max_score))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to `path`, which must not already exist."""
        create_small_df(spark, [astuple(self)], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())
