"""Cross-validation and hyperparameter search. Examples have a `fold` column; folds are fitted concurrently."""

import random
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.numbers import to_indicator
from siftwork.operators.boosting import BinnedRows, Boosting, Ensemble, Fit
from siftwork.operators.models import Examples
from siftwork.session import map_concurrently

TRIALS_PER_BATCH = 4
STEP_SCALE = 0.25

# Takes training examples, validation examples and parameter sets; returns the validation error of each set.
EvaluateFn = Callable[[Examples, Examples, list[dict]], list[float | None]]


def cross_val_predict(
    examples: Examples, n_folds: int, make_estimator: Callable[[], Estimator]
) -> DataFrame:
    """Return every example with its out-of-fold `predicted` class."""

    def predict_fold(fold: int) -> DataFrame:
        predictor = examples.where(F.col("fold") != fold).fit(make_estimator())
        return predictor.score(examples.rows.where(F.col("fold") == fold))

    scored = reduce(
        DataFrame.unionByName,
        map_concurrently(examples.rows.sparkSession, predict_fold, range(n_folds)),
    )
    return scored.withColumn(
        "predicted", to_indicator(F.col("probability") > 0.5)
    ).drop("features")


def fold_accuracies(predictions: DataFrame) -> dict[int, float]:
    """Return the accuracy of each non-empty fold."""
    accuracy = F.avg(to_indicator(F.col("predicted") == F.col("label")))
    return dict(sorted(predictions.groupBy("fold").agg(accuracy).collect()))


def grid_search(
    examples: Examples,
    n_folds: int,
    grid: Mapping[str, Sequence],
    evaluate: EvaluateFn,
    shared: Sequence[str] = (),
) -> list[tuple[dict, list[float | None]]]:
    """Return every parameter combination in `grid`, in order, with its error on each fold.

    Combinations that differ only in the `shared` parameters are evaluated together, so they can reuse one fit.
    """
    param_sets = [dict(zip(grid, values)) for values in product(*grid.values())]
    groups = {}
    for params in param_sets:
        groups.setdefault(
            tuple(value for name, value in params.items() if name not in shared), []
        ).append(params)

    def evaluate_group(task: tuple[list[dict], int]) -> dict[tuple, float | None]:
        group, fold = task
        errors = evaluate(
            examples.where(F.col("fold") != fold),
            examples.where(F.col("fold") == fold),
            group,
        )
        return {
            (*params.values(), fold): error
            for params, error in zip(group, errors, strict=True)
        }

    results = ChainMap(
        *map_concurrently(
            examples.rows.sparkSession,
            evaluate_group,
            product(groups.values(), range(n_folds)),
        )
    )
    return [
        (params, [results[*params.values(), fold] for fold in range(n_folds)])
        for params in param_sets
    ]


def mean_error(fold_errors: Sequence[float | None]) -> float | None:
    """Return the mean error across folds, or None if any fold was empty."""
    return None if None in fold_errors else fmean(fold_errors)


def make_evaluator(
    make_estimator: Callable[..., Estimator],
    error_fn: Callable[[DataFrame], float | None],
) -> EvaluateFn:
    """Return an `EvaluateFn` that builds a new Spark ML estimator from each parameter set, passed as keywords."""

    def evaluate(
        train: Examples, validation: Examples, param_sets: list[dict]
    ) -> list[float | None]:
        return [
            error_fn(
                train.fit(make_estimator(**params), 0.0).model.transform(
                    validation.rows
                )
            )
            for params in param_sets
        ]

    return evaluate


def fit_boosting_by_fold(
    binned: BinnedRows, configs: Sequence[Boosting], folds: Sequence[int | None]
) -> list[list[Ensemble]]:
    """Fit one model per config and held-out fold (None trains on all rows). All models share each pass over the data."""
    models = binned.fit(
        [Fit(config, held_out=fold) for config in configs for fold in folds]
    )
    return [
        models[start : start + len(folds)]
        for start in range(0, len(models), len(folds))
    ]


@dataclass(frozen=True)
class ParamRange:
    """Search range of one hyperparameter: integers if both bounds are integers, otherwise floats on a log scale."""

    low: float
    high: float

    def at(self, position: float) -> float:
        """Return the value at a relative position between 0 and 1."""
        if isinstance(self.low, int) and isinstance(self.high, int):
            return round(self.low + position * (self.high - self.low))
        return min(self.low * (self.high / self.low) ** position, self.high)


def adaptive_search(
    space: Mapping[str, ParamRange],
    evaluate: Callable[[list[dict]], list[float]],
    n_trials: int,
    seed: int = 0,
) -> Iterator[tuple[dict, float]]:
    """Yield distinct parameter sets with their scores, evaluating them in batches.

    The first batch is sampled at random; later batches are sampled around the best parameter set so far.
    """
    rng = random.Random(seed)
    positions_by_candidate = {}
    scores = {}

    def sample_candidate() -> tuple:
        for attempt in range(1_000):
            if scores and attempt <= 100:
                best = positions_by_candidate[max(scores, key=scores.get)]
                positions = [
                    min(max(rng.gauss(position, STEP_SCALE), 0.0), 1.0)
                    for position in best
                ]
            else:
                positions = [rng.random() for _ in space]
            candidate = tuple(
                param_range.at(position)
                for param_range, position in zip(space.values(), positions)
            )
            if candidate not in positions_by_candidate:
                positions_by_candidate[candidate] = positions
                return candidate
        raise ValueError(
            f"the search space has fewer than {n_trials} distinct settings"
        )

    while len(scores) < n_trials:
        batch = [
            sample_candidate()
            for _ in range(min(TRIALS_PER_BATCH, n_trials - len(scores)))
        ]
        param_sets = [dict(zip(space, candidate)) for candidate in batch]
        scores.update(zip(batch, evaluate(param_sets), strict=True))
        yield from zip(param_sets, map(scores.get, batch))
