from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siftwork.llm import jobs
from siftwork.llm.token_ledger import TokenLedger
from siftwork.llm.tokenizing import BYTE_BPE, WORD_BPE, read_tokenizer_json
from siftwork.sizing import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_rows, read_rows

COLUMNS = ("doc_id", "text", "source", "lang")
FIRST_BATCH = [
    (1, "one small text", "web", "en"),
    (2, "noch ein Text", "web", "de"),
    (3, "a third", "books", None),
]


def table(spark, rows):
    return create_small_df(
        spark, rows, "doc_id long, text string, source string, lang string"
    )


def assert_totals(totals, rows, tokenizers=(BYTE_BPE,)):
    expected = defaultdict(lambda: np.zeros(3, int))
    for name in tokenizers:
        tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
        for _, text, source, lang in rows:
            counts = (
                1,
                len((text or "").encode()),
                len(tokenizer.encode(text or "", add_special_tokens=False)),
            )
            expected[source, lang, name.removesuffix(".json")] += counts
    actual = totals.withColumn("tokenizer", F.substring_index("tokenizer", "@", 1))
    assert_rows(
        actual, [(*group_key, *sums.tolist()) for group_key, sums in expected.items()]
    )


def test_job_matches_reference_token_counts(spark, corpus_dir):
    rows = [
        [row[name] for name in COLUMNS] for row in read_rows(corpus_dir, "documents")
    ]
    assert_totals(
        jobs.token_totals(spark, corpus_dir, "first"), rows, (BYTE_BPE, WORD_BPE)
    )


def test_commit_applies_upserts_and_deletes_idempotently(spark, tmp_path, any_size):
    ledger = TokenLedger(spark, tmp_path, [BYTE_BPE])
    assert ledger.totals().count() == 0 and ledger.commit(
        "a", table(spark, FIRST_BATCH)
    )
    upserts = [
        (1, "one text, now longer and moved", "books", "en"),
        (4, "new", "web", "en"),
    ]
    deletes = create_small_df(spark, [[1], [2], [2], [99]], "doc_id long")
    assert ledger.commit("b", table(spark, upserts), deletes)
    assert not ledger.commit("b", table(spark, upserts), deletes) and not ledger.commit(
        "a", table(spark, FIRST_BATCH)
    )
    assert_totals(
        TokenLedger(spark, tmp_path, [BYTE_BPE]).totals(), [*upserts, FIRST_BATCH[2]]
    )


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path, [BYTE_BPE])
    ledger.commit("a", table(spark, FIRST_BATCH[:1]))
    with pytest.raises(Exception, match="made-up failure"):
        ledger.commit(
            "b",
            table(spark, FIRST_BATCH).withColumn(
                "lang", F.raise_error(F.lit("made-up failure")).isNull()
            ),
        )
    assert_totals(ledger.totals(), FIRST_BATCH[:1])
    assert ledger.commit("b", table(spark, FIRST_BATCH))
    assert_totals(ledger.totals(), FIRST_BATCH)


def test_sync_is_incremental_and_handles_edge_cases_and_tokenizer_change(
    spark, tmp_path
):
    ledger = TokenLedger(spark, tmp_path, [BYTE_BPE])
    updated_rows = EDGE_CASE_DOCUMENTS[:8] + EDGE_CASE_DOCUMENTS[9:-1] + [(5, "new")]
    ledger.sync("a", create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    ledger.sync("b", create_documents_df(spark, updated_rows))
    assert_totals(ledger.totals(), [(*row, None, None) for row in updated_rows])
    assert ledger.deltas().count() == len(EDGE_CASE_DOCUMENTS) + (1 + 1) + (2 + 1) + 1

    word_bpe_ledger = TokenLedger(spark, tmp_path, [WORD_BPE])
    word_bpe_ledger.sync("c", create_documents_df(spark, updated_rows))
    assert_totals(
        word_bpe_ledger.totals(),
        [(*row, None, None) for row in updated_rows],
        [WORD_BPE],
    )
    word_bpe_ledger.sync("d", create_documents_df(spark, []))
    assert word_bpe_ledger.totals().count() == 0


def test_old_batches_are_not_read_after_checkpoint(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path, [BYTE_BPE], carry_every=2)
    updated_row = (1, "revised", "books", "en")
    ledger.commit("a", table(spark, FIRST_BATCH))
    ledger.commit("b", table(spark, [updated_row]))
    ledger.commit("c", deletes=table(spark, FIRST_BATCH[1:2]))
    assert ledger.discrepancies().isEmpty()

    # Simulate losing the first batch's data files.
    for file in (tmp_path / "commits" / "v000001").glob("*/*.parquet"):
        file.unlink()
    assert not ledger.commit("a", table(spark, FIRST_BATCH))
    assert ledger.sync("d", table(spark, [updated_row]))
    assert_totals(ledger.totals(), [updated_row])
    assert ledger.commit("e", table(spark, FIRST_BATCH[:1])) and ledger.is_committed(
        "a"
    )
    assert_totals(ledger.totals(), FIRST_BATCH[:1])
    assert sorted(path.parent.name for path in tmp_path.glob("commits/*/carried")) == [
        "v000003",
        "v000005",
    ]
    assert_totals(ledger.discrepancies(), FIRST_BATCH)


def test_ignores_checkpoint_from_incomplete_commit(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path, [BYTE_BPE], carry_every=1)
    ledger.commit("a", table(spark, FIRST_BATCH[:1]))
    ledger.commit("b", table(spark, FIRST_BATCH[1:]))
    (tmp_path / "commits" / "v000002" / "_SUCCESS").unlink()
    assert ledger.commit("b", table(spark, FIRST_BATCH))
    assert_totals(ledger.totals(), FIRST_BATCH)
