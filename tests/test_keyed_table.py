"""Tests for merging batches into keyed tables: read and write scope, interrupts, retries and catalog history."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from siftwork.plans import shop
from siftwork.sources.keyed_table import KeyedTable
from siftwork.sources.workspace import Workspace
from tests.support import assert_rows, write_tables


def add_counts(delivered, current):
    return (
        (delivered if current is None else delivered.union(current))
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )


def merge_batch(table, batch_id, ids):
    table.merge(
        batch_id,
        table.workspace.spark.range(ids.start, ids.stop, 1, 1).withColumn(
            "n", F.lit(1)
        ),
        add_counts,
    )


@pytest.fixture
def table(spark, tmp_path):
    counts = KeyedTable(Workspace(spark, tmp_path), "counts", ["id"], buckets=4)
    merge_batch(counts, "large", range(200))
    return counts


def test_small_batches_prune_buckets_and_never_rewrite_large_segments(
    table, tmp_path, monkeypatch
):
    scanned_paths, scan = [], table._scan
    monkeypatch.setattr(
        table,
        "_scan",
        lambda manifest, paths: scanned_paths.extend(paths) or scan(manifest, paths),
    )
    for i in range(4):
        merge_batch(table, f"small {i}", range(7, 8))
    assert (
        len({path.rpartition("/")[2] for path in scanned_paths if "_bucket" in path})
        == 1
    )
    written_files = [
        (file.parts[-3], len(pd.read_parquet(file)))
        for file in tmp_path.glob("*/v*[2-9]/*/*/*.parquet")
    ]
    assert Counter(written_files) == {("changes", 1): 4, ("rewritten", 1): 1}
    assert sorted(map(len, table._manifest().segments)) == [1, 1, 1, 2]
    assert_rows(table.read(), [(key, 5 if key == 7 else 1) for key in range(200)])
    assert_rows(table.changes().where("id = 7"), [(7, i + 1, i) for i in range(5)])


def test_merge_is_atomic_and_retries_are_idempotent(table):
    def interrupt(*args):
        raise KeyboardInterrupt

    for step in (
        (table, "_add_segments"),
        (table, "_rewrite_piles"),
        (Workspace, "write_text"),
        (Workspace, "_mark"),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(*step, interrupt)
            merge_batch(table, "second", range(190, 210))
        assert_rows(table.read(), [(key, 1) for key in range(200)])
    for batch_id, ids in (
        ("second", range(190, 210)),
        ("empty", range(0)),
        ("second", range(190, 210)),
    ):
        merge_batch(table, batch_id, ids)
    assert_rows(table.read(), Counter([*range(200), *range(190, 210)]).items())


def test_catalog_history_adds_a_version_only_when_attributes_change(spark, tmp_path):
    batches = [
        [
            (1, "a", "hat", "red"),
            (2, "b", "cap", "red"),
            (3, "a", "hat", "blue"),
            (4, "", "no id", ""),
        ],
        [
            (5, "a", "Hat", "green"),
            (6, "b", "cup", "red"),
            (7, "b", "cap", "red"),
            (8, "c", "tie", ""),
        ],
        [(9, "a", "Hat", "blue")],
    ]
    template = "<item><id>{}</id><title>{}</title><g:color>{}</g:color></item>"
    for i in (0, 1, 2, 1):
        lines = [
            dict(line_id=n, feed="product_feed", raw_line=template.format(*fields))
            for n, *fields in batches[i]
        ]
        history = shop.track_product_changes(
            spark, write_tables(tmp_path / str(i), source_lines=lines), tmp_path
        )
    expected = [
        ("a", 0, 1, 3, []),
        ("a", 1, 2, 5, ["color", "title"]),
        ("a", 2, None, 9, ["color"]),
    ]
    assert_rows(history, [*expected, ("b", 0, None, 2, []), ("c", 1, None, 8, [])])
