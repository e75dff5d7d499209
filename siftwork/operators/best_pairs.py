"""The exact best pairs by text similarity, without aligning those that cannot be among them."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName
from siftwork.functions.similarity import TextPairScorer, lcs_ratio
from siftwork.functions.strings import or_empty

FieldPairs = Sequence[tuple[ColumnOrName, ColumnOrName]]

NO_MIN_SCORE = -(1 << 31)
SAFETY_DEVIATIONS, SAFETY_PLACES = 3, 2


def _rank_within_groups(groups: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Each row's place, from 1, within its group."""
    rows = np.lexsort((*reversed(order), groups))
    result = np.empty(len(groups), int)
    result[rows] = np.arange(1, len(rows) + 1) - np.searchsorted(
        groups[rows], groups[rows]
    )
    return result


def score_with_pruning(
    fields: Sequence[TextPairScorer],
    groups: np.ndarray,
    wanted: np.ndarray,
    head_start: np.ndarray,
    floor: np.ndarray | int = NO_MIN_SCORE,
) -> tuple[np.ndarray, np.ndarray]:
    """Scores that are exact for all pairs that may be among the `wanted` best of their group, and lower for others.

    Also marks the pairs that were scored in full. Every field starts as an upper bound. The most promising pairs of a
    group are aligned first and set its threshold. The others are aligned field by field, the cheapest first, only for
    as long as their bound still reaches the threshold. Any pair is given up once its bound is below its `floor`.
    """
    fields = sorted(fields, key=TextPairScorer.cost)
    open_bounds = np.array([field.upper_bounds() for field in fields])
    scores = head_start.astype(np.int64)

    def align(number: int, chosen: np.ndarray) -> None:
        rows = np.flatnonzero(
            chosen
            & (open_bounds[number] > 0)
            & (scores + open_bounds.sum(axis=0) >= floor)
        )
        scores[rows] += fields[number].scores(rows)
        open_bounds[number, rows] = 0

    promising = (
        _rank_within_groups(groups, -(scores + open_bounds.sum(axis=0))) <= wanted
    )
    for number in range(len(fields)):
        align(number, promising)
    for number in range(len(fields)):
        thresholds = np.full(groups.max() + 1, scores.min())
        last = _rank_within_groups(groups, -scores) == wanted
        thresholds[groups[last]] = scores[last]
        align(number, scores + open_bounds.sum(axis=0) >= thresholds[groups])
    return scores, ~open_bounds.any(axis=0)


def likely_floors(
    sample: DataFrame, group: str, fields: FieldPairs, share: float
) -> DataFrame:
    """From a random `sample` of each `group`'s pairs, a `floor` that the best `share` of all its pairs likely reach.

    It is the sampled score a safe margin further down than that share. A group with too few pairs has none.
    Scores are counted before the shuffle, so a task sorts one row per distinct score of a group.
    """
    score = sum(lcs_ratio(*both) for both in fields).alias("score")
    counts = sample.select(group, score).groupBy(group, "score").count()
    own = Window.partitionBy(group)
    expected = share * F.sum("count").over(own)
    safe_place = expected + SAFETY_DEVIATIONS * F.sqrt(expected) + SAFETY_PLACES
    judged = counts.withColumn(
        "safe", F.sum("count").over(own.orderBy(F.desc("score"))) >= safe_place
    )
    return judged.where("safe").groupBy(group).agg(F.max("score").alias("floor"))


def find_top_pair_candidates(
    pairs: DataFrame,
    group: str,
    member: str,
    fields: FieldPairs,
    wanted: Column,
    head_start: Column | None = None,
    carried: Sequence[str] = (),
    floor: Column | None = None,
) -> DataFrame:
    """Contenders for the `wanted` best pairs of each `group`, with their exact `score`; ties go to the lower `member`.

    A score is the `head_start` plus the `plain_score` of each of the `fields`. Every batch of pairs keeps its own best
    of each group, so the result holds all true winners and a final ranking is left to the caller. Nothing is
    shuffled, and the more a group's pairs lie together, the more are skipped.

    Pairs that score below their group's `floor`, unless that is null, are left out. The floor was low enough exactly
    if the group still has `wanted` contenders.
    """
    kept = [group, member, *carried]
    n_fields = len(fields)
    texts = [
        or_empty(text).alias(f"_{side}{n}")
        for n, both in enumerate(fields)
        for side, text in zip("ab", both)
    ]

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch[group].dictionary_encode().indices.to_numpy()
            count = batch["_wanted"].to_numpy()
            compared = [
                TextPairScorer(batch[f"_a{n}"], batch[f"_b{n}"])
                for n in range(n_fields)
            ]
            least = batch["_floor"].fill_null(NO_MIN_SCORE).to_numpy()
            scores, _ = score_with_pruning(
                compared, groups, count, batch["_head_start"].to_numpy(), least
            )
            best = (
                _rank_within_groups(groups, -scores, pc.rank(batch[member]).to_numpy())
                <= count
            ) & (scores >= least)
            yield batch.select(kept).append_column(
                "score", pa.array(scores, pa.int32())
            ).filter(best)

    lead = F.lit(0) if head_start is None else head_start
    limits = wanted.alias("_wanted"), F.lit(floor).cast("long").alias("_floor")
    described = pairs.select(*kept, *texts, *limits, lead.alias("_head_start"))
    return described.mapInArrow(
        select, pairs.select(kept).schema.toNullable().add("score", "integer")
    )
