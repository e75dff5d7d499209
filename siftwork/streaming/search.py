"""Streaming product search for incoming search phrases."""

from pyspark.sql import DataFrame, SparkSession

from siftwork.plans.shop.catalog import load_or_update_catalog
from siftwork.plans.shop.search import Search
from siftwork.sources.tables import SCHEMAS
from siftwork.sources.workspace import Workspace
from siftwork.streaming.runner import (
    append_batch_idempotently,
    read_file_stream,
    catch_up,
    read_committed_batches,
)

SEARCH_RESULTS_SCHEMA = "phrase_id bigint, place int, id string, tier string, score int"


def answer_arriving_phrases(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int = 1000,
    best: int = 5,
) -> DataFrame:
    """Append the top `best` products for each incoming phrase to the `answers` table exactly once.

    Searches the `catalog` in `out_dir`, which is built from the feed in `data_dir` if it does not exist yet.
    """
    workspace = Workspace(spark, out_dir)
    search = Search.over(load_or_update_catalog(workspace, data_dir)).indexed()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            workspace, "answers", batch_id, lambda: search.best_products(batch_df, best)
        )

    phrases_df = read_file_stream(
        spark, inbox, SCHEMAS["search_phrases"], files_per_batch
    )
    catch_up(phrases_df.writeStream.foreachBatch(process_batch), workspace)
    return read_committed_batches(workspace, "answers", SEARCH_RESULTS_SCHEMA)
