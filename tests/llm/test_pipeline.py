import pandas as pd
import pytest

import corpus_pipeline
from siftwork.cli import main
from siftwork.llm.__main__ import JOBS
from siftwork.llm.jobs import fit_quality_model
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
)
from tests.llm.test_decontamination import reference_matches
from tests.llm.test_exact_dedup import reference_exact_dedup
from tests.llm.test_near_dedup import reference_near_dedup
from tests.support import read_rows, collect_tuples

# Edge-case rows remaining after each stage. The four blank texts are duplicates, as are the two repeated rows.
EXPECTED_EDGE_CASE_COUNTS = {
    "exact_dedup": 9,
    "near_dedup": 9,
    "decontamination": 13,
    "bpe_encoding": 13,
}


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tmp_path
):
    result = corpus_pipeline.run(spark, corpus_dir, tmp_path)
    tables = [
        pd.read_parquet(tmp_path / name / "v000001")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(
        list(table) == list(pd.read_parquet(f"{corpus_dir}/documents.parquet"))
        for table in tables
    )
    filtered, exact_deduped, near_deduped, decontaminated = (
        list(zip(table.doc_id, table.text)) for table in tables
    )

    labels_pdf = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    retention_rate = (
        labels_pdf.doc_id.isin(dict(filtered)).groupby(labels_pdf.quality).mean()
    )
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.1
    assert set(dict(exact_deduped)) == {
        row[0] for row in reference_exact_dedup(filtered) if row[3]
    }
    assert set(dict(near_deduped)) == {
        row[0] for row in reference_near_dedup(exact_deduped) if row[3]
    }
    items = [
        (row["item_id"], row["text"]) for row in read_rows(corpus_dir, "benchmark")
    ]
    assert set(dict(decontaminated)) == set(dict(near_deduped)) - {
        match[0] for match in reference_matches(near_deduped, items)
    }
    assert (
        len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        == result.where("n_tokens > 0").count()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result = stage(spark, docs, corpus_dir).toArrow()
    if name == "quality_filter":
        assert (
            len(result)
            == fit_quality_model(spark, corpus_dir)
            .score(docs)
            .where("score >= 0.5")
            .count()
        )
    else:
        assert len(result) == EXPECTED_EDGE_CASE_COUNTS[name]
    if name != "bpe_encoding":
        assert result.column_names[-len(CONFLICTING_COLUMNS) :] == list(
            CONFLICTING_COLUMNS
        ) and set(collect_tuples(result)) <= set(collect_tuples(docs))
    assert stage(spark, create_documents_df(spark, []), corpus_dir).count() == 0


def test_command_line(spark, corpus, corpus_dir, tmp_path):
    main(
        [
            "ring_sharding",
            "--data-dir",
            corpus_dir,
            "--shards",
            "4",
            "--result",
            f"{tmp_path}/result",
        ],
        JOBS,
    )
    assert (
        pd.read_parquet(tmp_path / "result").shard.value_counts().tolist()
        == [len(corpus) // 4] * 4
    )
