"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

import hashlib
from collections.abc import Sequence
from functools import partial, reduce
from pathlib import PurePath

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.arrays import map_text_batches, broadcast_worker_resource
from siftwork.llm.documents import select_keyed_texts, row_id
from siftwork.llm.groups import broadcast_if_small
from siftwork.llm.tokenizing import library_encoder, read_tokenizer_json
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Workspace, checkpoint

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
ENTRY_KEY_COLUMNS = ["row_id", "text_hash", *GROUP_COLUMNS]
MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
DELTA_SCHEMA = f"row_id long, text_hash long, {TOTALS_SCHEMA}"
BATCH_SCHEMA = "batch_id string"
VERSION_DIGITS = 12


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas by key and drop keys whose net document count is zero."""
    return (
        deltas.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in MEASURE_COLUMNS])
        .where(F.col("n_docs") != 0)
    )


def _negate_measures(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    return deltas.select(
        *keys, *[(-F.col(name)).alias(name) for name in MEASURE_COLUMNS]
    )


def _select_texts_with_groups(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(
        docs, F.col("source").cast("string"), F.col("lang").cast("string")
    ).drop("doc_id")


class TokenLedger:
    """Running totals of documents, bytes and tokens in `folder`, counted with each of the `tokenizers` files.

    Each batch produces signed deltas: positive for each new text, negative for the existing entries with its ids.
    The new totals are the previous totals plus these deltas, so unchanged documents are never tokenised again.
    Deltas, totals and the batch id are written to one folder and committed atomically by a single marker, so a
    failed batch has no effect and replaying a batch is idempotent. Only one writer may run at a time.

    After `carry_every` batches, the next one also compacts all earlier deltas into net entries. Batches read
    nothing older than the latest compaction, so their cost scales with corpus size rather than history length.

    All rows that share an id, including a null id, are counted, and are updated or deleted together. A null
    source or language forms its own group. A tokenizer's version consists of its file name and content hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        tokenizers: Sequence[str],
        carry_every: int = 32,
    ):
        if carry_every < 1:
            raise ValueError("carry_every must be positive")
        self.spark = spark
        self._workspace = Workspace(spark, folder)
        self._carry_every = carry_every
        self._definitions = {}
        for tokenizer in tokenizers:
            definition = read_tokenizer_json(tokenizer)
            digest = hashlib.sha256(definition.encode()).hexdigest()
            self._definitions[
                f"{PurePath(tokenizer).stem}@{digest[:VERSION_DIGITS]}"
            ] = definition

    def totals(self) -> DataFrame:
        """Return `source`, `lang`, `tokenizer`, `n_docs`, `n_bytes` and `n_tokens` as of the last committed batch."""
        latest_commit = self._workspace.latest("commits")
        return self._read(
            [latest_commit] if latest_commit else [], "totals", TOTALS_SCHEMA
        )

    def deltas(self) -> DataFrame:
        """Return the signed deltas of all committed batches."""
        return self._read(self._workspace.finished("commits"), "deltas", DELTA_SCHEMA)

    def discrepancies(self) -> DataFrame:
        """Return each total minus the sum of its full delta history, where they differ. Empty if the ledger is consistent."""
        combined = self.totals().unionByName(
            _negate_measures(self.deltas(), GROUP_COLUMNS)
        )
        differences = combined.groupBy(GROUP_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in MEASURE_COLUMNS]
        )
        return differences.where(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0)

    def is_committed(self, batch_id: str) -> bool:
        batches = self._read(self._current_folders(), "batch", BATCH_SCHEMA)
        return not batches.where(F.col("batch_id") == batch_id).isEmpty()

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Upsert the documents in `upserts` and delete the ids in `deletes`. Return False if already committed.

        An id that appears in both is upserted. Deleting an unknown id is a no-op.
        """
        if self.is_committed(batch_id):
            return False
        empty_ids = create_small_df(self.spark, [], "row_id long")
        id_dfs = [df.select(row_id()) for df in (upserts, deletes) if df is not None]
        changed_ids = broadcast_if_small(
            checkpoint(reduce(DataFrame.union, id_dfs, empty_ids).distinct())
        )
        self._apply(
            batch_id,
            changed_ids,
            None if upserts is None else _select_texts_with_groups(upserts),
        )
        return True

    def sync(self, batch_id: str, snapshot: DataFrame) -> bool:
        """Commit the inserts, updates and deletes needed to match `snapshot`. Return False if already committed."""
        if self.is_committed(batch_id):
            return False
        texts = _select_texts_with_groups(snapshot)
        if not self._workspace.latest("commits"):
            self._apply(batch_id, texts.select("row_id").limit(0), texts)
            return True
        versions = F.explode(F.array(*map(F.lit, self._definitions)))
        negated_snapshot = texts.withColumn("tokenizer", versions).select(
            *ENTRY_KEY_COLUMNS, F.lit(-1).alias("n_docs")
        )
        differences = (
            negated_snapshot.union(self._entries().select(*ENTRY_KEY_COLUMNS, "n_docs"))
            .groupBy(ENTRY_KEY_COLUMNS)
            .agg(F.sum("n_docs").alias("n"))
        )
        changed_ids = broadcast_if_small(
            checkpoint(differences.where(F.col("n") != 0).select("row_id").distinct())
        )
        self._apply(
            batch_id, changed_ids, texts.join(changed_ids, "row_id", "left_semi")
        )
        return True

    def _apply(
        self, batch_id: str, changed_ids: DataFrame, texts: DataFrame | None
    ) -> None:
        retractions = _negate_measures(
            _sum_deltas(
                self._entries().join(changed_ids, "row_id", "left_semi"),
                ENTRY_KEY_COLUMNS,
            ),
            ENTRY_KEY_COLUMNS,
        )
        additions = (
            []
            if texts is None
            else [self._count(texts, version) for version in self._definitions]
        )
        deltas = reduce(DataFrame.unionByName, additions, retractions)
        previous_totals = self.totals()

        def write_commit(folder: str) -> None:
            deltas.write.parquet(f"{folder}/deltas")
            written_deltas = self._read([folder], "deltas", DELTA_SCHEMA).select(
                previous_totals.columns
            )
            _sum_deltas(
                previous_totals.union(written_deltas), GROUP_COLUMNS
            ).write.parquet(f"{folder}/totals")
            create_small_df(self.spark, [(batch_id,)], BATCH_SCHEMA).write.parquet(
                f"{folder}/batch"
            )
            compacted, uncompacted = self._since_last_carry()
            if len(uncompacted) >= self._carry_every:
                Workspace(self.spark, folder).write(
                    "carried", partial(self._carry, compacted + uncompacted)
                )

        self._workspace.write("commits", write_commit)

    def _carry(self, source_folders: Sequence[str], folder: str) -> None:
        """Compact `source_folders` by writing their net entries and batch ids in the layout of a single commit."""
        _sum_deltas(
            self._read(source_folders, "deltas", DELTA_SCHEMA), ENTRY_KEY_COLUMNS
        ).write.parquet(f"{folder}/deltas")
        self._read(source_folders, "batch", BATCH_SCHEMA).hint(
            "rebalance"
        ).write.parquet(f"{folder}/batch")

    def _since_last_carry(self) -> tuple[list[str], list[str]]:
        """Return the latest committed compaction folder, if any, and the commits that it does not cover."""
        commits = sorted(
            self._workspace.finished("commits"),
            key=lambda commit: (len(commit), commit),
        )
        compactions_by_commit = {
            path.rpartition("/carried/")[0]: path
            for path in self._workspace.finished("commits/*/carried")
        }
        for index in reversed(range(len(commits))):
            if commits[index] in compactions_by_commit:
                return [compactions_by_commit[commits[index]]], commits[index:]
        return [], commits

    def _current_folders(self) -> list[str]:
        compacted, uncompacted = self._since_last_carry()
        return compacted + uncompacted

    def _entries(self) -> DataFrame:
        return self._read(self._current_folders(), "deltas", DELTA_SCHEMA)

    def _count(self, texts: DataFrame, version: str) -> DataFrame:
        get_encoder = broadcast_worker_resource(
            self.spark, library_encoder, self._definitions[version]
        )

        def count_batch(batch: dict) -> dict:
            text = batch["text"]
            sizes = {
                "n_bytes": pc.binary_length(text),
                "n_tokens": pc.list_value_length(get_encoder().encode(text)),
            }
            return {
                **batch,
                **sizes,
                "tokenizer": [version] * len(text),
                "n_docs": [1] * len(text),
            }

        return map_text_batches(texts, count_batch, DELTA_SCHEMA)

    def _read(self, commits: Sequence[str], table_name: str, schema: str) -> DataFrame:
        if not commits:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{commit}/{table_name}" for commit in commits]
        )
