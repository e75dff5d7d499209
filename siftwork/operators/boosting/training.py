"""Distributed training: rows are binned once and persisted with their margins, and each pass aggregates histograms.

Executors merge the histograms and find the best splits, so the driver collects and holds only the trees.
Trained models are independent of how the input is partitioned.
"""

import logging
import math
import pickle
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.functions.vectors import get_vector_size
from siftwork.operators.boosting.bins import (
    SparseRows,
    compute_quantile_bins,
    unpack_vector,
)
from siftwork.operators.boosting.columns import Route
from siftwork.operators.boosting.ensemble import Ensemble
from siftwork.operators.boosting.histograms import (
    HistogramRequest,
    PassRequest,
    answers,
    blocks,
    on_grid,
    pack_blocks,
    pack_cells,
)
from siftwork.operators.boosting.losses import Loss
from siftwork.operators.boosting.trees import Boosting, GrowingTree
from siftwork.operators.models import is_early_stopping_holdout
from siftwork.operators.sums import sum_and_finalize
from siftwork.session import clone_session
from siftwork.sizing import compute_num_tasks
from siftwork.sources.workspace import Scratch, checkpoint

MIN_TASK_VALUES = 20_000
MAX_TASK_VALUES = 32_000_000
MIN_TASK_UPDATES = 4_000_000
MIN_MERGED_CELLS = 200_000
MAX_MERGED_CELLS = 16_000_000
MAX_HISTOGRAM_CELLS = 2_000_000
PASSES_PER_STORE, REPLAYS_PER_STORE = 32, 500
# Sums are scaled to use PLANNED_BITS of a double's 53-bit significand. The rest is headroom for outliers.
PLANNED_BITS, BASE_BITS = 48, 24
MIN_PATIENCE, MIN_PROGRESS = 10, 1e-4
# Each stored row is a whole block, so batches hold one row. Each stored file is read as exactly one partition.
# Shuffle files are cleaned up as soon as a pass ends.
BLOCK_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Patience:
    """Early stopping rule: stop once `rounds` consecutive rounds fail to improve the best held-out loss.

    An improvement only counts if it exceeds the fraction `share` of that loss.
    """

    rounds: int
    share: float = 0.0

    @classmethod
    def for_rate(cls, rate: float) -> "Patience":
        """Return a patience long enough for the rounds' learning rates to sum to at least 1."""
        return cls(max(MIN_PATIENCE, math.ceil(1 / rate)), MIN_PROGRESS)

    def is_spent(self, losses: Sequence[float | None]) -> bool:
        earlier = losses[: -self.rounds]
        recent = losses[-self.rounds :]
        return bool(earlier) and (
            None in recent or min(recent) >= (1 - self.share) * min(earlier)
        )


@dataclass(frozen=True)
class Fit:
    """Specifies a model to train on all folds except `held_out`.

    `resume` warm-starts from a model trained on the same rows with the same settings.
    """

    settings: Boosting
    held_out: int | None = None
    patience: Patience | None = None
    resume: Ensemble | None = None


def _next_power_of_two(size: float) -> float:
    return 2.0 ** math.frexp(size)[1]


class _TrainingState:
    """Training state of one model: its completed trees, in-progress rounds and current pass index (`clock`)."""

    def __init__(self, dataset: "BinnedRows", fit: Fit, model_index: int):
        self.fit = fit
        self.settings = fit.settings
        self.loss = dataset.loss
        self.bins = dataset.bins
        n_train, label_sum, label_sum_sq = dataset.moments_without(fit.held_out)
        self.sizes = n_train, dataset.moments_without(None)[0] - n_train
        scale = _next_power_of_two(math.sqrt(label_sum_sq / n_train) if n_train else 0)
        base_margin = (
            on_grid(self.loss.start(label_sum / n_train), scale / 2**BASE_BITS)
            if n_train
            else 0
        )
        unit_step = _next_power_of_two(n_train) / 2**PLANNED_BITS
        scale = self.loss.gradient_size(scale)
        self.steps = unit_step * scale, unit_step, unit_step * scale**2

        self._start = initial_model = fit.resume or Ensemble(
            self.loss, float(base_margin), dataset.width
        )
        if (initial_model.width, initial_model.loss.outputs) != (
            dataset.width,
            self.loss.outputs,
        ):
            raise ValueError(
                "a model can only be resumed on the features and classes that it was begun on"
            )
        self.trees = list(initial_model.trees)
        self.curves = (
            list(initial_model.train_losses),
            list(initial_model.held_out_losses),
        )
        self.routes = [Route.of(tree, self.bins) for tree in self.trees]
        self.margins = slice(
            model_index * self.loss.outputs, (model_index + 1) * self.loss.outputs
        )
        self.ceiling = self.settings.rounds if n_train else 0
        self.stored_rounds = 0
        self.growing: dict[int, list[GrowingTree]] = {}
        self.clock = self.settings.first_pass(initial_model.rounds)
        self._plant()

    @property
    def is_done(self) -> bool:
        held_out_losses = self.curves[1]
        patience = self.fit.patience
        return len(held_out_losses) > self.ceiling or bool(
            patience and patience.is_spent(held_out_losses)
        )

    def model(self) -> Ensemble:
        """Return the ensemble, truncated to the rounds whose losses have been computed."""
        train_losses, held_out_losses = map(tuple, self.curves)
        ensemble = replace(
            self._start,
            trees=tuple(self.trees),
            train_losses=train_losses,
            held_out_losses=held_out_losses,
        )
        return ensemble.first(min(len(train_losses) - 1, self.ceiling))

    def _begun_by(self, pass_index: int) -> int:
        return bisect_right(
            range(self.ceiling), pass_index, key=self.settings.first_pass
        )

    @property
    def ended_rounds(self) -> int:
        """Number of rounds reflected in this pass's gradients. A resumed model's extra rounds apply on schedule."""
        return self._begun_by(self.clock - self.settings.depth)

    def _plant(self) -> None:
        settings = self.settings
        n_features = self._start.width
        for round_index in range(
            len(self.trees) // self.loss.outputs + len(self.growing),
            self._begun_by(self.clock),
        ):
            rng = np.random.default_rng([settings.seed, round_index])
            feature_masks = [
                rng.permutation(n_features) < settings.feature_share * n_features
                for _ in range(self.loss.outputs)
            ]
            self.growing[round_index] = [
                GrowingTree(settings, mask[self.bins.feature]) for mask in feature_masks
            ]

    def saplings(self) -> list[GrowingTree]:
        return [tree for round_trees in self.growing.values() for tree in round_trees]

    def pending(self) -> list[Route]:
        """Return the trees not yet applied to the stored margins, which every pass has to replay."""
        return self.routes[
            self.stored_rounds
            * self.loss.outputs : self.ended_rounds
            * self.loss.outputs
        ]

    def survey(self, scan_index: int = 0, n_scans: int = 1) -> PassRequest:
        """Build the request for one scan of the data, assigning open nodes round-robin across `n_scans` scans."""
        requests = []
        hash_limit = int(self.settings.row_share * 2**64) - 1
        n_outputs = self.loss.outputs
        for round_index, round_trees in self.growing.items():
            multiplier = (
                int(
                    np.random.SeedSequence(
                        [self.settings.seed, round_index]
                    ).generate_state(1, np.uint64)[0]
                )
                | 1
            )
            for output, tree in enumerate(round_trees):
                nodes = tree.open[(scan_index + len(requests)) % n_scans :: n_scans]
                route = Route.of(tree.nodes, self.bins)
                requests.append(
                    HistogramRequest(
                        self.settings,
                        output,
                        route,
                        nodes,
                        tree.usable,
                        multiplier,
                        hash_limit,
                    )
                )
        pending = self.pending()
        n_pending_rounds = len(pending) // n_outputs
        measure_from = (
            n_pending_rounds + 1
            if scan_index
            else len(self.curves[0]) - self.stored_rounds
        )
        return PassRequest(
            self.loss,
            self.margins,
            self.fit.held_out,
            pending,
            measure_from,
            self.steps,
            requests,
        )

    def hand_over(self) -> PassRequest:
        """Mark pending rounds as stored and return the request that applies them to the stored margins.

        Rounds after the first one whose loss has not been computed stay pending.
        """
        pass_request = self.survey()
        n_rounds = min(self.ended_rounds, len(self.curves[0])) - self.stored_rounds
        self.stored_rounds += n_rounds
        return pass_request._replace(
            pending=pass_request.pending[: n_rounds * self.loss.outputs], probes=[]
        )

    def absorb(
        self, pass_request: PassRequest, found: Iterator[list[np.ndarray]]
    ) -> None:
        for losses in next(found)[0].tolist():
            if not self.is_done:
                for curve, loss_sum, n_rows in zip(self.curves, losses, self.sizes):
                    curve.append(loss_sum / n_rows if n_rows else None)
        for tree, request in zip(self.saplings(), pass_request.probes):
            node_sums, candidates = next(found)
            tree.weigh_leaves(node_sums)
            tree.split(request.nodes, candidates)

    def advance(self) -> None:
        """Finish the current pass, and skip passes that would have unchanged gradients and no open nodes."""
        for growing_tree in self.saplings():
            growing_tree.descend()
        previous_rounds = self.ended_rounds
        while True:
            self.clock += 1
            for round_index in range(
                len(self.trees) // self.loss.outputs, self.ended_rounds
            ):
                self.trees += [
                    growing_tree.tree()
                    for growing_tree in self.growing.pop(round_index)
                ]
            self.routes += [
                Route.of(tree, self.bins) for tree in self.trees[len(self.routes) :]
            ]
            self._plant()
            if (
                self.ended_rounds > previous_rounds
                or not self.growing
                or any(len(tree.open) for tree in self.saplings())
            ):
                return


class BinnedRows(AbstractContextManager):
    """A binned, cached training dataset that can train any number of models. Use it as a context manager.

    The input needs a `features` vector column, a `label` and, to hold rows out, a low-cardinality `fold`. The hash
    of `key` determines which trees sample a row. Features are discretized into about `bins` quantile bins, computed
    from all rows outside the fold `unseen`.

    If many features were joined from a smaller table, pass the join key as `joined_on`. Those features are then stored
    and aggregated once per key instead of once per row. The choice of columns never affects the trained model.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        label: ColumnOrName,
        loss: Loss,
        fold: Column | None = None,
        unseen: int | None = None,
        bins: int = 32,
        joined_on: Sequence[str] = (),
    ):
        spark = rows.sparkSession
        self.loss = loss
        self.width = get_vector_size(rows, "features")
        metadata_cols = {
            "draw": F.xxhash64(*map(named, key)),
            "label": named(label).cast("double"),
            "fold": F.lit(0) if fold is None else fold.cast("int"),
            **({"group": F.xxhash64(*map(named, joined_on))} if joined_on else {}),
        }
        rows = checkpoint(
            rows.select(
                "features",
                *[column.alias(name) for name, column in metadata_cols.items()],
            )
        )
        moments_df = rows.groupBy("fold").agg(
            F.count("*"), F.sum("label"), F.sum(F.col("label") ** 2)
        )
        self._moments = {
            fold_id: sums for fold_id, *sums in sorted(moments_df.collect())
        }
        train_df = rows.where(~F.col("fold").eqNullSafe(unseen))
        n_rows = self.moments_without(unseen)[0]
        quantile_bins, n_values = compute_quantile_bins(train_df, n_rows, bins)
        self.bins = quantile_bins
        self._size = n_rows + n_values

        @F.arrow_udf("binary")
        def pack_cells_udf(indices: pa.Array, values: pa.Array) -> pa.Array:
            return pack_cells(SparseRows.of(indices, values), quantile_bins)

        self._scratch = Scratch(clone_session(spark, BLOCK_SETTINGS))
        binned_cols = [*metadata_cols, pack_cells_udf(*unpack_vector()).alias("cells")]
        n_tasks = self._tasks(spark, MIN_TASK_VALUES)
        if joined_on:
            # Range partitioning co-locates each group but still splits a skewed group that exceeds one partition.
            partitioned_df = (
                rows.repartitionByRange(n_tasks, "group", "draw")
                .sortWithinPartitions("group")
                .select(binned_cols)
            )
        else:
            partitioned_df = rows.select(binned_cols).repartition(n_tasks)
        blocks_df = partitioned_df.mapInArrow(
            lambda batches: pack_blocks(batches, quantile_bins), "block binary"
        )
        self._rows = self._scratch.cache(self._scratch.save(blocks_df))

    def __exit__(self, *exc_info) -> None:
        self._scratch.__exit__(*exc_info)

    def moments_without(self, fold: int | None) -> list:
        """Return the row count, sum of labels and sum of squared labels over all rows outside `fold`."""
        return [
            sum(
                sums[power]
                for fold_id, sums in self._moments.items()
                if fold_id != fold
            )
            for power in range(3)
        ]

    def _tasks(self, spark: SparkSession, least: int) -> int:
        """Return a task count that targets `least` or more values per task.

        A count above the number of cores is rounded up to a multiple of it, so no cores sit idle in the last wave.
        """
        n_tasks = compute_num_tasks(spark, self._size, least, MAX_TASK_VALUES)
        n_cores = spark.sparkContext.defaultParallelism
        return n_tasks if n_tasks <= n_cores else n_cores * math.ceil(n_tasks / n_cores)

    def _sweep(
        self, rows: DataFrame, n_tasks: int, surveys: list[PassRequest]
    ) -> list[list[np.ndarray]]:
        """Scan the data once and return each pass request's losses, then the leaf sums and best splits of its trees."""
        bins = self.bins
        requests = [
            request
            for pass_request in surveys
            for request in (None, *pass_request.probes)
        ]

        def finalize(index: int, sums: list[np.ndarray]) -> list[np.ndarray]:
            return requests[index].settle(bins, *sums) if requests[index] else sums

        cell_counts = np.array(
            [
                len(request.nodes) * request.usable.sum() if request else 0
                for request in requests
            ]
        )
        n_reducers = compute_num_tasks(
            rows.sparkSession,
            n_tasks * int(cell_counts.sum()),
            MIN_MERGED_CELLS,
            MAX_MERGED_CELLS,
        )
        groups = [
            np.argsort(-cell_counts)[reducer::n_reducers].tolist()
            for reducer in range(min(n_reducers, len(requests)))
        ]
        results = sum_and_finalize(
            rows,
            n_tasks,
            partial(answers, bins=bins, surveys=surveys),
            groups,
            finalize,
        )
        return results or [[np.zeros((1, 2))]] * len(surveys)

    def _pass(self, rows: DataFrame, states: list[_TrainingState]) -> None:
        """Add one level to every growing tree, using multiple scans if the histograms are too large for one."""
        growing_trees = [tree for state in states for tree in state.saplings()]
        n_cells = sum(len(tree.open) * tree.usable.sum() for tree in growing_trees)
        n_tasks = self._tasks(
            rows.sparkSession, 1 + MIN_TASK_UPDATES // max(len(growing_trees), 1)
        )
        n_scans = max(1, math.ceil(n_cells / MAX_HISTOGRAM_CELLS))
        for pass_requests in [
            [state.survey(scan_index, n_scans) for state in states]
            for scan_index in range(n_scans)
        ]:
            results = iter(self._sweep(rows, n_tasks, pass_requests))
            for state, pass_request in zip(states, pass_requests):
                state.absorb(pass_request, results)
        for state in states:
            state.advance()

    def _with_current_margins(
        self, rows: DataFrame, states: list[_TrainingState]
    ) -> DataFrame:
        pass_requests = [state.hand_over() for state in states]

        def update_margins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                updated_margins = []
                for block, margins in blocks(batch):
                    for pass_request in pass_requests:
                        pass_request.catch_up(block, margins)
                    updated_margins.append(
                        pickle.dumps(margins, pickle.HIGHEST_PROTOCOL)
                    )
                yield batch.drop_columns("margins").append_column(
                    "margins", pa.array(updated_margins, pa.binary())
                )

        return self._scratch.cache(
            self._scratch.save(
                rows.mapInArrow(update_margins, rows.schema.toNullable())
            )
        )

    def boost(self, fits: Sequence[Fit]) -> Iterator[list[Ensemble]]:
        """Train all `fits` in shared passes, yielding the current models after each pass. The caller may stop early."""
        states = [_TrainingState(self, fit, index) for index, fit in enumerate(fits)]
        base_margins = np.repeat(
            [state.model().base for state in states], self.loss.outputs
        )
        df = initial_df = self._rows.withColumn(
            "margins", F.lit(pickle.dumps(base_margins[:, None]))
        )
        n_replays = 0
        for pass_number in count(1):
            if active_states := [state for state in states if not state.is_done]:
                n_replays += sum(len(state.pending()) for state in active_states)
                if pass_number % PASSES_PER_STORE == 0 or n_replays > (
                    REPLAYS_PER_STORE if pass_number > 1 else 0
                ):
                    stale_df = df
                    df = self._with_current_margins(df, active_states)
                    n_replays = 0
                    if stale_df is not initial_df:
                        self._scratch.discard(stale_df)
                self._pass(df, active_states)
            yield [state.model() for state in states]
            if all(state.is_done for state in states):
                break
        if df is not initial_df:
            self._scratch.discard(df)

    def fit(self, fits: Sequence[Fit]) -> list[Ensemble]:
        """Run `boost` to completion and return the final models."""
        return deque(self.boost(fits), maxlen=1).pop()


def boost_on_train(
    rows: DataFrame,
    key: Sequence[str],
    label: ColumnOrName,
    loss: Loss,
    settings: Boosting,
    stop_early: bool = True,
    joined_on: Sequence[str] = (),
) -> Ensemble:
    """Train a boosted model on all rows of the 'train' subset, for at most `settings.rounds` rounds.

    With `stop_early`, a validation model picks the number of rounds. It trains in the same passes, excluding a holdout
    set of keys on which it is evaluated. The model is never truncated below the patience window (a total learning
    rate of at least 1), so a single outlier in the holdout set cannot produce a constant model.
    """
    train_df = rows.where(F.col("subset") == "train")
    with BinnedRows(
        train_df, key, label, loss, is_early_stopping_holdout(key), joined_on=joined_on
    ) as dataset:
        if not stop_early:
            return dataset.fit([Fit(settings)])[0]
        patience = Patience.for_rate(settings.rate)
        for model, validation_model in dataset.boost(
            [Fit(settings), Fit(settings, held_out=1, patience=patience)]
        ):
            n_rounds = max(validation_model.best_round, patience.rounds)
            if (
                patience.is_spent(validation_model.held_out_losses)
                and model.rounds >= n_rounds
            ):
                break
    log.info(
        "keeping %d of %d rounds, at a ceiling of %d",
        min(n_rounds, model.rounds),
        model.rounds,
        settings.rounds,
    )
    return model.first(n_rounds)
