import math
import zlib
from bisect import bisect_left
from itertools import product

import pytest
from pyspark.sql import functions as F

from siftwork.llm import jobs
from siftwork.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_rows, to_pandas_df, collect_tuples


def count_rows_per_shard(assignments, n_shards):
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    slots = [
        sorted(assignments.slot[assignments.shard == shard])
        for shard in range(n_shards)
    ]
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    ) and sum(map(len, slots)) == len(assignments)
    return list(map(len, slots))


def test_job_balances_shards_and_colocates_identical_texts(spark, corpus, corpus_dir):
    assignments = to_pandas_df(jobs.ring_sharding(spark, corpus_dir)).set_index(
        "doc_id"
    )
    assert set(count_rows_per_shard(assignments, 40)) == {len(corpus) // 40}
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    for doc_id, text in corpus:
        assert assignments.at[doc_id, "size"] == len(text.encode()) + 16
        assert assignments.at[doc_id, "text_crc32"] == zlib.crc32(text.encode())


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_adding_a_shard_reassigns_few_keys(spark, slack):
    keys = spark.range(20_003)
    before, after = (
        to_pandas_df(assign_shards(keys, "id", n, slack=slack)).set_index("id")
        for n in (20, 21)
    )
    assert max(count_rows_per_shard(after, 21)) <= math.ceil((1 + slack) * 20_003 / 21)
    assert slack or min(count_rows_per_shard(after, 21)) == 20_003 // 21
    assert (before.shard.sort_index() != after.shard.sort_index()).mean() < 2.5 / 21


def test_assignments_match_reference_hash_ring(spark):
    nodes = sorted(
        spark.range(7 * 4)
        .selectExpr("xxhash64(id div 4, id % 4)", "id div 4")
        .collect()
    )
    keys = spark.range(1_000).selectExpr("xxhash64(id)", "id").collect()
    pending = sorted(
        (bisect_left(nodes, (position,)) % len(nodes), position, key)
        for position, key in keys
    )
    remaining_capacity = [143] * 6 + [142]
    expected = {}
    for step, (node, _, key) in product(range(len(nodes)), pending):
        shard = nodes[(node + step) % len(nodes)][1]
        if key not in expected and remaining_capacity[shard]:
            expected[key], remaining_capacity[shard] = (
                shard,
                remaining_capacity[shard] - 1,
            )
    assert_rows(
        assign_shards(spark.range(1_000), "id", 7, virtual_nodes=4).drop("slot"),
        expected.items(),
    )


def test_balances_shards_without_splitting_keys_when_all_keys_have_two_or_three_rows(
    spark,
):
    df = spark.range(20_000).selectExpr(
        "IF(id < 8000, -1 - id div 2, (id - 8000) div 3) AS key"
    )
    assignments = to_pandas_df(assign_shards(df, "key", 40))
    assert (
        set(count_rows_per_shard(assignments, 40)) == {500}
        and assignments.groupby("key").shard.nunique().max() == 1
    )


def test_job_treats_null_text_as_empty(spark, tmp_path):
    create_documents_df(spark, [(1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        jobs.ring_sharding(spark, str(tmp_path)).select("size", "text_crc32", "slot"),
        [(16, 0, 0)],
    )


def test_skewed_key_is_split_across_shards_independently_of_row_order(spark, any_size):
    df = spark.range(3_001).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    assignments = assign_shards(df, "key", 12)
    assert set(count_rows_per_shard(to_pandas_df(assignments), 12)) == {250, 251}
    assert_rows(
        assign_shards(df.repartition(5), "key", 12), collect_tuples(assignments)
    )


def test_sharded_write_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assignments = assign_shards(
        docs.withColumn("slot", F.lit("replaced")), "doc_id", 40
    )
    assert set(count_rows_per_shard(to_pandas_df(assignments), 40)) == {0, 1}
    write_shards(assignments, f"{tmp_path}/shards")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot"),
        collect_tuples(docs),
    )
    assert assign_shards(create_documents_df(spark, []), "doc_id", 40).count() == 0
