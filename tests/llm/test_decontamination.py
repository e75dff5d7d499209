import re

import numpy as np
import pyarrow as pa
import pytest

from siftwork.llm import decontamination, jobs
from siftwork.llm.block_minhash import tokenize_normalized
from siftwork.llm.bloom import BloomFilter
from siftwork.llm.decontamination import (
    find_benchmark_matches,
    find_containment_matches,
    contamination_report,
)
from siftwork.sizing import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import TABLE_SIZE_CONFS, assert_rows, read_rows, settings


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def reference_matches(rows, items):
    widths = [
        max((width for width in range(1, 6) if shingles(text, width)), default=0)
        for _, text in items
    ]
    for doc_id, text in rows:
        doc_shingles = {width: shingles(text, width) for width in set(widths)}
        for (item_id, item), width in zip(items, widths):
            item_shingles = shingles(item, width)
            if width and 5 * len(item_shingles & doc_shingles[width]) >= 4 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles[width]) / len(
                    item_shingles
                )


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def test_job_matches_brute_force_reference(spark, corpus, corpus_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(corpus_dir, "benchmark")
    ]
    matched_ids = [doc_id for doc_id, _, _ in reference_matches(corpus, items)]
    report = jobs.decontamination(spark, corpus_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert matched_ids
    assert_rows(
        report,
        [
            (doc_id, doc_id in matched_ids, matched_ids.count(doc_id))
            for doc_id, _ in corpus
        ],
    )


@pytest.mark.parametrize("max_index_bytes", [256 << 20, 64 << 10, 0])
def test_handles_truncated_split_and_reformatted_items_of_varying_length(
    spark, max_index_bytes
):
    items = [
        (size, generate_text(size, size, 10**9))
        for size in (1, 3, 5, 6, 9, 14, 29, 64, 500)
    ]
    rows = [
        (
            0,
            f"{generate_text('long', 60_000)} {items[5][1]} {generate_text('longer', 60_000)}",
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    for size, item in items:
        words = item.split()
        cutoff = 4 + (size - 4) * 4 // 5
        variants = (
            "“" + ", ".join(words).upper() + "”",
            " ".join(words[:cutoff]),
            " ".join(words[: cutoff - 1]),
            " ".join(
                [*words[: size // 2], generate_text("gap", 900), *words[size // 2 :]]
            ),
        )
        rows += [
            (10 * size + k, f"{generate_text(k, 7 * k)} {variant}")
            for k, variant in enumerate(variants)
        ]
    items += [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (None, generate_text("repeated row", 60)),
        items[4],
    ]
    matches = find_benchmark_matches(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        max_index_bytes=max_index_bytes,
    )
    assert_rows(
        matches.select("doc_id", "item_id", "containment"),
        reference_matches(rows, items),
    )


def test_shared_template_causes_no_false_candidates_or_missed_matches(spark):
    template = "read the passage and say which of the following is true"
    items = [(i, f"{template} {generate_text(i, 12)}") for i in range(2_000)]
    rows = [
        (i, f"{generate_text(str(i), 50)} {template} {'and so on ' * 9}")
        for i in range(1, 20)
    ]
    item_indices, hashes = tokenize_normalized(
        pa.array([text for _, text in items])
    ).shingles(5)
    index = decontamination._LshEnsemble(
        5, {i: hashes[item_indices == i] for i, _ in items}, 0.8, 1e-9
    )
    assert not index._hits(
        tokenize_normalized(pa.array([text for _, text in rows])).shingles(5)[1]
    )

    rows += [
        (100 + n_dropped, items[n_dropped][1].rsplit(" ", n_dropped)[0])
        for n_dropped in range(6)
    ]
    expected = list(reference_matches(rows, items))
    for max_index_bytes in (256 << 20, 4 << 20):
        matches = find_benchmark_matches(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, items),
            max_index_bytes=max_index_bytes,
        )
        assert_rows(matches.select("doc_id", "item_id", "containment"), expected)


def test_scans_documents_once_when_benchmark_exceeds_index_limit(spark):
    items = [(i, generate_text(i, 10 + i % 50)) for i in range(300)]
    rows = [
        (i, f"{generate_text(str(i), 80)} {items[i][1] * (i % 2)}") for i in range(40)
    ]
    docs = create_documents_df(spark, rows).select("doc_id", "text")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with settings(spark, TABLE_SIZE_CONFS["large tables"]):
        instrumented_docs = docs.mapInArrow(count_rows, docs.schema)
        matches = find_benchmark_matches(
            instrumented_docs,
            create_benchmark_df(spark, items),
            max_index_bytes=256 << 10,
        )
        assert_rows(
            matches.select("doc_id", "item_id", "containment"),
            reference_matches(rows, items),
        )
    assert rows_read.value == len(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(20_000), 1 << 20)
    assert len(bloom_filter.passing(np.arange(20_000, dtype=np.uint64))) == 20_000
    assert len(bloom_filter.passing(np.arange(20_000, 1_020_000, dtype=np.uint64))) < 20


def test_finds_cjk_item_inside_sentence_without_spaces(spark):
    item = "下列哪一项是光合作用的主要产物"
    docs = create_documents_df(
        spark, [(1, f"老师问我们{item}但是没有人回答"), (2, "光合作用的产物很多")]
    )
    assert_rows(
        find_benchmark_matches(docs, create_benchmark_df(spark, [(7, item)])).select(
            "doc_id", "item_id"
        ),
        [(1, 7)],
    )


def test_report_distinguishes_rows_with_same_doc_id(spark, any_size):
    items = create_benchmark_df(
        spark,
        [
            (1, generate_text("first text of an id", 20)),
            (2, generate_text("no id", 20)),
        ],
    )
    report = contamination_report(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS[-4:]), items
    )
    assert_rows(
        report.select("doc_id", "item_id"),
        [(-9, 1), (-9, None), (None, 2), (None, None)],
    )


def test_duplicate_items_are_searched_once_and_counted_per_item_id(spark, any_size):
    leaked_text = generate_text("leaked", 30)
    other_text = generate_text("other", 30)
    duplicates = [(item_id, leaked_text) for item_id in range(7, 3_007)]
    items = create_benchmark_df(
        spark, [*duplicates, *[duplicates[0]] * 3_000, (9_000, other_text)]
    )
    docs = create_documents_df(
        spark,
        [
            *[
                (doc_id, f"{generate_text(doc_id, 20)} {leaked_text}")
                for doc_id in range(200)
            ],
            (-1, other_text),
        ],
    )
    assert find_containment_matches(docs, items).count() == 201
    report = contamination_report(docs, items).select("doc_id", "n_items", "item_id")
    assert_rows(
        report, [*[(doc_id, 3_000, 7) for doc_id in range(200)], (-1, 1, 9_000)]
    )


def test_distinct_texts_with_same_item_id_are_counted_separately(spark):
    first = generate_text("first", 30)
    second = generate_text("second", 30)
    docs = create_documents_df(spark, [(1, f"{first} {second}")])
    items = create_benchmark_df(spark, [(5, first), (5, second)])
    assert_rows(contamination_report(docs, items), [(1, True, 2, 1.0, 5)])


def test_empty_tables(spark):
    assert (
        contamination_report(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "an item")])
        ).count()
        == 0
    )
    report = contamination_report(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), create_benchmark_df(spark, [])
    )
    assert report.where("contaminated").count() == 0


@pytest.mark.parametrize(
    ("rows", "item"),
    [([], "an item"), ([(1, None), (2, "")], "an item"), ([(1, "?!")], "?!")],
)
def test_join_based_search_is_empty_when_either_side_has_no_tokens(spark, rows, item):
    assert find_containment_matches(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, item)]),
        max_index_bytes=0,
    ).isEmpty()
