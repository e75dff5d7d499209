"""Test that every operator returns the same result when tasks fail after producing output and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from siftwork.llm.bpe import BpeCodec
from siftwork.llm.centroids import cluster_vectors, init_centroids
from siftwork.llm.decontamination import contamination_report
from siftwork.llm.exact_dedup import exact_duplicates
from siftwork.llm.near_dedup import near_duplicates
from siftwork.llm.negatives import mine_hard_negatives
from siftwork.llm.pii import replace_personal_data
from siftwork.llm.quality import QualityModel
from siftwork.llm.sharding import assign_shards
from siftwork.llm.substring_dedup import remove_repeats
from siftwork.llm.token_ledger import TokenLedger
from siftwork.llm.token_store import TokenStore
from siftwork.llm.tokenizing import BYTE_BPE, WORD_BPE
from siftwork.llm.toxicity import ToxicityModel
from siftwork.session import map_concurrently
from siftwork.sources.workspace import Workspace
from tests.llm.support import create_documents_df, generate_text

# Synthetic texts and email addresses covering exact duplicates, near duplicates and a shared passage.
ROWS = [
    *[(i, generate_text(i % 15, 80)) for i in range(30)],
    *[(100 + i, f"{generate_text(i, 80)} user{i % 4}@example.org") for i in range(10)],
    *[
        (200 + i, f"{generate_text(f'own {i}', 60)} {generate_text('shared', 50)}")
        for i in range(10)
    ],
]


def token_totals(docs):
    ledger = TokenLedger(docs.sparkSession, None, [BYTE_BPE])
    ledger.sync("first", docs)
    return ledger.totals()


def quality_scores(docs):
    return QualityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id < 200) as label"), buckets=1024
    ).score(docs)


def toxicity_scores(docs):
    return ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 200) as label")
    ).score(docs)


def build_embeddings(docs):
    vector_expr = (
        "transform(sequence(1, 4), place -> xxhash64(text, place) % 50) AS vector"
    )
    return docs.selectExpr("doc_id AS vec_id", "doc_id % 2 AS label", vector_expr)


OPERATORS = {
    "toxicity": toxicity_scores,
    "negatives": lambda docs: mine_hard_negatives(
        build_embeddings(docs), F.col("vec_id") % 5 == 0
    ),
    "clusters": lambda docs: cluster_vectors(
        build_embeddings(docs), init_centroids(build_embeddings(docs), 3, 0), 2
    ).members,
    "repeats": remove_repeats,
    "exact duplicates": exact_duplicates,
    "near duplicates": near_duplicates,
    "quality": quality_scores,
    "totals": token_totals,
    "store": lambda docs: TokenStore.write(
        docs, Workspace(docs.sparkSession).root, BYTE_BPE, 2
    ).read(),
    "shards": lambda docs: assign_shards(docs, "text", 4),
    "benchmark": lambda docs: contamination_report(
        docs, docs.where("doc_id = 3").selectExpr("doc_id item_id", "text")
    ),
    "personal data": lambda docs: replace_personal_data(docs, "test key"),
    "encoding": lambda docs: BpeCodec(docs.sparkSession, WORD_BPE).encode(docs),
}


def inject_first_attempt_failures(monkeypatch, docs):
    """Patch `mapInArrow` to fail at the end of each task's first attempt, and return `docs` routed through it."""
    original_map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of an executor")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    return docs.mapInArrow(iter, docs.schema)


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, ROWS, partitions=2).select(
        "doc_id", "text", "source", "lang"
    )


@pytest.fixture(scope="module")
def results(spark, docs):
    """Return each operator's rows from a baseline run and from a run with injected task failures."""

    def run_operators(df):
        return map_concurrently(
            spark,
            lambda operator: sorted(operator(df).collect(), key=repr),
            OPERATORS.values(),
        )

    baseline = run_operators(docs)
    with pytest.MonkeyPatch.context() as monkeypatch:
        return dict(
            zip(
                OPERATORS,
                zip(
                    baseline,
                    run_operators(inject_first_attempt_failures(monkeypatch, docs)),
                ),
            )
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(results, name):
    baseline, retried = results[name]
    assert baseline and retried == baseline


def test_index_excludes_files_from_failed_attempts(docs, tmp_path, monkeypatch):
    store = TokenStore.write(
        inject_first_attempt_failures(monkeypatch, docs), str(tmp_path), BYTE_BPE, 2
    )
    indexed_files = {row.file for row in store.index().collect()}
    assert indexed_files < {file.name for file in (tmp_path / "shards").iterdir()}
    assert store.read().count() == len(ROWS)
