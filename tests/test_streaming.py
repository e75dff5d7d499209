"""Test crash recovery by stopping each stream, deleting its last checkpoint commit and restarting it."""

from datetime import date
from pathlib import Path

from siftwork import streaming
from siftwork.plans import machines
from siftwork.sources.tables import SCHEMAS
from siftwork.sources.workspace import Workspace
from siftwork.streaming.comments import LINES_SCHEMA
from siftwork.streaming.runner import read_committed_batches
from tests.support import assert_rows, read_rows, collect_tuples, write_rows
from tests.test_shop import ReferenceSearch


def run_with_crash_recovery(run_stream, rows, schema, base_dir):
    input_dir = base_dir / "inbox"
    out_dir = base_dir / "out"
    for i in (0, 1):
        write_rows(input_dir / f"{i}.parquet", rows[i::3], schema)
    run_stream(inbox=str(input_dir), out_dir=str(out_dir), files_per_batch=1)
    for commit_file in Path(out_dir, "progress", "commits").glob("*1*"):
        commit_file.unlink()
    write_rows(input_dir / "2.parquet", rows[2::3], schema)
    return run_stream(inbox=str(input_dir), out_dir=str(out_dir), files_per_batch=1)


def test_daily_aggregates_include_late_and_duplicate_rows(spark, tmp_path):
    times_and_scores = [
        (86_400 * 9, 1),
        (86_400 * 9, 1),
        (None, 4),
        (-1, None),
        (86_400 * 9, 7),
        (5, None),
    ]
    rows = [
        {"comment_id": 1, "created_utc": time, "score": score}
        for time, score in times_and_scores
    ]
    result = run_with_crash_recovery(
        lambda **kwargs: streaming.update_daily_figures(spark, **kwargs),
        rows,
        SCHEMAS["forum_comments"],
        tmp_path,
    )
    expected = [
        (date(1970, 1, 10), 3, 1, 7, 3.0),
        (date(1970, 1, 1), 1, None, None, None),
        (None, 2, 4, 4, 4.0),
    ]
    assert_rows(result, expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_dump_lines_are_appended_exactly_once(spark, small_dir, tmp_path):
    # Synthetic dump lines; two are intentionally malformed.
    payload = '{"author": "a,b", "body": "not,splendid", "link_id": "l", "score": "3", "created_utc": 86400}'
    rows = [
        {"line_id": i, "raw_line": line}
        for i, line in enumerate([payload, payload, "", payload, payload[:-1]])
    ]
    result = run_with_crash_recovery(
        lambda **kwargs: streaming.ingest_arriving_dumps(
            spark, data_dir=small_dir, **kwargs
        ),
        rows,
        LINES_SCHEMA,
        tmp_path,
    )
    assert_rows(
        result, [(i, "ab", "l", 3, date(1970, 1, 2), -0.45, 0.5) for i in (0, 1, 3)]
    )
    rejected_df = read_committed_batches(
        Workspace(spark, tmp_path / "out"), "rejected", LINES_SCHEMA
    )
    assert_rows(rejected_df, [(2, ""), (4, payload[:-1])])


def test_search_phrases_are_processed_exactly_once(spark, small_dir, tmp_path):
    result = run_with_crash_recovery(
        lambda **kwargs: streaming.answer_arriving_phrases(
            spark, data_dir=small_dir, **kwargs
        ),
        read_rows(small_dir, "search_phrases"),
        SCHEMAS["search_phrases"],
        tmp_path,
    )
    assert_rows(result, ReferenceSearch(spark, small_dir).best(5))


def test_reloaded_model_reproduces_batch_predictions(spark, data_dir, tmp_path):
    batch_predictions_df = machines.train_detection_model(
        spark, data_dir, tmp_path / "training"
    )
    model_path = Workspace(spark, tmp_path / "training").latest("model")
    result = run_with_crash_recovery(
        lambda **kwargs: streaming.score_arriving_machines(
            spark, model_path=model_path, **kwargs
        ),
        read_rows(data_dir, "machines"),
        SCHEMAS["machines"],
        tmp_path,
    )
    assert_rows(result, collect_tuples(batch_predictions_df.drop("subset")))
    assert all(0 <= probability <= 1 for _, probability in collect_tuples(result))
