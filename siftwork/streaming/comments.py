"""Incremental updates to the comment tables from incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.dates import epoch_to_date
from siftwork.operators.lexicon import SentimentScorer
from siftwork.plans.comments.ingest import parse_dump, strip_delimiters
from siftwork.session import clone_session
from siftwork.sizing import create_small_df, repartition_for_parallelism
from siftwork.sources.tables import SCHEMAS, read_table
from siftwork.sources.workspace import Workspace, checkpoint
from siftwork.streaming.runner import (
    append_batch_idempotently,
    read_file_stream,
    catch_up,
    read_committed_batches,
)

DAILY_STATS_SCHEMA = "created_date date, n_comments bigint, min_score int, max_score int, mean_score double"
LINES_SCHEMA = "line_id bigint, raw_line string"
PUBLISHED_SCHEMA = """line_id bigint, author string, link_id string, score int, created_date date,
    sentiment double, subjectivity double"""
# Few partitions suffice: the state is one row per day, regardless of input size.
DAILY_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


def update_daily_figures(
    spark: SparkSession, inbox: str, out_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Upsert daily comment counts and score statistics from new files into the `days` table, and return it.

    There is no watermark: the state is one small row per day, so late comments are always counted.
    Each micro-batch holds updated totals rather than increments, so replaying it is idempotent.
    """
    workspace = Workspace(spark, out_dir)
    daily_stats_df = (
        read_file_stream(
            clone_session(spark, DAILY_STATE_CONF),
            inbox,
            SCHEMAS["forum_comments"],
            files_per_batch,
        )
        .groupBy(epoch_to_date("created_utc").alias("created_date"))
        .agg(
            F.count("*").alias("n_comments"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.avg("score").alias("mean_score"),
        )
    )

    def load_daily_stats() -> DataFrame:
        return workspace.load("days") or create_small_df(spark, [], DAILY_STATS_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(batch_df)
        target_df = load_daily_stats()
        unchanged_df = target_df.join(
            updates_df,
            target_df["created_date"].eqNullSafe(updates_df["created_date"]),
            "left_anti",
        )
        workspace.save("days", unchanged_df.unionByName(updates_df).hint("rebalance"))

    catch_up(
        daily_stats_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        workspace,
    )
    return load_daily_stats()


def ingest_arriving_dumps(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append new dump lines, enriched with date and sentiment, to the `comments` table exactly once.

    Malformed lines are written unchanged to `rejected`. The lexicon is read from `data_dir`.
    """
    workspace = Workspace(spark, out_dir)
    scorer = SentimentScorer(read_table(spark, data_dir, "lexicon"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_dump(repartition_for_parallelism(batch_df)))
        accepted_df = parsed_df.where("accepted").drop("accepted", "raw_line")
        dated_df = accepted_df.withColumn("created_date", epoch_to_date("created_utc"))
        rejected_df = parsed_df.where(~F.col("accepted")).select("line_id", "raw_line")
        append_batch_idempotently(workspace, "rejected", batch_id, lambda: rejected_df)
        append_batch_idempotently(
            workspace,
            "comments",
            batch_id,
            lambda: strip_delimiters(scorer.apply(dated_df, "body")),
        )

    lines_df = read_file_stream(spark, inbox, LINES_SCHEMA, files_per_batch)
    catch_up(lines_df.writeStream.foreachBatch(process_batch), workspace)
    return read_committed_batches(workspace, "comments", PUBLISHED_SCHEMA)
