import hashlib
from collections import defaultdict

import pytest

from siftwork.llm import jobs
from siftwork.llm.exact_dedup import ContentHashTable, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, get_sql_path


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for content, members in groups.items():
        ids = [member[-1] for member in sorted(members)]
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content.encode()
            ).digest()


def test_job_matches_sql_reference(spark, corpus_dir):
    assert_matches_sql(
        jobs.exact_dedup(spark, corpus_dir),
        get_sql_path(jobs.exact_dedup).read_text(),
        corpus_dir,
    )


@pytest.mark.parametrize("max_bucket_bytes", [32 << 20, 4 << 10])
def test_handles_skew_ties_and_edge_cases_across_bucket_sizes(
    spark, max_bucket_bytes, any_size
):
    rows = [(i, generate_text(i % 700, 12)) for i in range(1_000)]
    rows += [(i, "a hot" + " " * (i % 3) + "text") for i in range(1_000, 2_500)]
    rows += [
        (3_000, "éé e"),
        (3_001, "ééE"),
        (3_002, "éé\xa0e"),
        (3_003, "é\née"),
        (None, "é ée"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = exact_duplicates(
        create_documents_df(spark, rows), max_bucket_bytes=max_bucket_bytes
    )
    assert_rows(result.drop("text_hash"), reference_exact_dedup(rows))


def test_empty_input(spark):
    assert exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_hash_table_distinguishes_contents_when_all_hashes_collide():
    table = ContentHashTable(hash_of=lambda content: 1_020)
    contents = [b"%d" % i for i in range(600)]
    assert [table.number(content) for content in contents * 2] == [*range(600)] * 2
