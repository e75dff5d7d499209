"""Helpers for reading corpus tables, building row keys, and filtering rows by an operator's keep/drop decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.groups import broadcast_if_small
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.workspace import checkpoint

# Non-null composite key. Rows share a key only if they have the same id and text.
ROW_KEY_COLUMNS = ["row_id", "text_hash"]
NULL_ID_SENTINEL = (1 << 63) - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def row_id() -> Column:
    """Return `doc_id` with nulls replaced by a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
        "row_id"
    )


def text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash")


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, the row key, sanitized `text` and `extra_columns`, repartitioning small inputs for parallelism."""
    doc_id = F.col("doc_id").cast("long")
    return repartition_for_parallelism(docs).select(
        doc_id, row_id(), text_hash(), sanitized_text().alias("text"), *extra_columns
    )


def _wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_id(), text_hash(), F.struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose row key is not in the materialized table `keys_to_drop`."""
    return (
        _wrap_rows_with_key(docs)
        .join(
            broadcast_if_small(keys_to_drop.select(ROW_KEY_COLUMNS)),
            ROW_KEY_COLUMNS,
            "left_anti",
        )
        .select("row.*")
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, that are marked as kept in `decisions` (`doc_id`, `text_hash`, `kept`).

    Kept rows with the same id and text are deduplicated to the one that sorts first when cast to a string.
    """
    key_stats = decisions.groupBy(row_id(), "text_hash").agg(
        F.count("*").alias("size"), F.bool_or("kept").alias("kept")
    )
    dropped_or_duplicate_keys = checkpoint(
        key_stats.where(~F.col("kept") | (F.col("size") > 1))
    )
    unique_rows = drop_rows_by_key(docs, dropped_or_duplicate_keys)
    duplicate_keys = dropped_or_duplicate_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = _wrap_rows_with_key(docs).join(
        broadcast_if_small(duplicate_keys), ROW_KEY_COLUMNS, "left_semi"
    )
    deduplicated = duplicate_rows.groupBy(ROW_KEY_COLUMNS).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))
