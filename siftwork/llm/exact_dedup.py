"""Exact deduplication using Grace hashing.

Records are hash-partitioned into buckets that fit in memory. Each bucket is deduplicated with an open-addressing
hash table that compares full contents, so a hash collision can never merge two texts. An oversized bucket, such
as one holding a billion copies of a text, is split into slices. Each slice keeps one record per content; these
are spilled to shared storage and recursively repartitioned with a different hash until every bucket fits.
"""

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwork.llm.documents import filter_kept_rows, select_keyed_texts
from siftwork.llm.groups import broadcast_if_small
from siftwork.sizing import get_shuffle_partitions
from siftwork.sources.workspace import checkpoint

RECORD_OVERHEAD_BYTES = 128
MIN_BUCKET_BYTES = 256 << 10
MIN_BUCKET_RECORDS = 8
BUCKET_HEADROOM = 16

# `copies` is the number of input rows a record represents; `origin` identifies the spilled group it came from.
RECORD_COLUMNS = ["doc_id", "text_hash", "length", "copies", "origin", "content"]
MATCHED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "length": pa.int64(),
        "origin": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "content_sha256": pa.binary(),
        "spilled_group": pa.string(),
        "content": pa.binary(),
    }
)


class ContentHashTable:
    """Linear-probing hash table that assigns sequential ids to distinct contents. The load factor is at most 0.5."""

    def __init__(self, hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest):
        self.contents: list[bytes] = []
        self._hash_of = hash_of
        self._slots: list[int | None] = [None] * 1024

    def number(self, content: bytes) -> int:
        slot = self._probe(content)
        if self._slots[slot] is not None:
            return self._slots[slot]
        self._slots[slot] = len(self.contents)
        self.contents.append(content)
        if 2 * len(self.contents) > len(self._slots):
            self._slots = [None] * (4 * len(self._slots))
            for content_id, stored_content in enumerate(self.contents):
                self._slots[self._probe(stored_content)] = content_id
        return len(self.contents) - 1

    def _probe(self, content: bytes) -> int:
        slot = self._hash_of(content) % len(self._slots)
        while (
            self._slots[slot] is not None
            and self.contents[self._slots[slot]] != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot


def _record_sort_key(record: dict) -> tuple:
    return (
        -record["length"],
        record["doc_id"] is None,
        record["doc_id"] or 0,
        record["text_hash"],
    )


def _deduplicate_bucket(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group duplicates within one bucket or slice. A slice also emits each kept record's content for the next pass."""
    bucket, slice_id = (value.as_py() for value in key)
    table, groups = ContentHashTable(), {}
    for batch in batches:
        for record in batch.select(RECORD_COLUMNS).to_pylist():
            groups.setdefault(table.number(record.pop("content")), []).append(record)

    matched = []
    for content_id, records in groups.items():
        content, kept_record = table.contents[content_id], min(
            records, key=_record_sort_key
        )
        group_fields = {
            "keep_id": kept_record["doc_id"],
            "group_size": sum(record["copies"] for record in records),
            "content_sha256": hashlib.sha256(content).digest(),
        }
        if slice_id is not None:
            group_fields["spilled_group"], kept_record["content"] = (
                f"{bucket}/{slice_id}/{content_id}",
                content,
            )
        matched.extend(
            {**record, **group_fields, "kept": record is kept_record}
            for record in records
        )
    yield pa.RecordBatch.from_pylist(matched, MATCHED_SCHEMA)


def _resolve_duplicates(
    records: DataFrame, max_bucket_bytes: int, depth: int
) -> DataFrame:
    digest = F.xxhash64(F.lit(depth), "content")
    record_sizes = checkpoint(
        records.select(
            digest.alias("digest"),
            (F.length("content") + RECORD_OVERHEAD_BYTES).alias("bytes"),
        )
    )
    total_bytes = record_sizes.agg(F.sum("bytes")).first()[0] or 0
    capacity = min(
        max_bucket_bytes,
        max(
            MIN_BUCKET_BYTES,
            total_bytes // get_shuffle_partitions(records.sparkSession),
        ),
    )
    n_buckets = F.lit(max(1, math.ceil(BUCKET_HEADROOM * total_bytes / capacity)))

    # Cap record sizes so that a few records always fit: slicing then shrinks every group and the recursion terminates.
    load_factor = (
        F.sum(F.least("bytes", F.lit(capacity / MIN_BUCKET_RECORDS))) / capacity
    )
    slice_counts = record_sizes.groupBy(
        F.pmod("digest", n_buckets).alias("bucket")
    ).agg(F.ceil(load_factor).alias("slices"))
    oversized_buckets = checkpoint(slice_counts.where(F.col("slices") > 1))
    matched = (
        records.withColumn("bucket", F.pmod(digest, n_buckets))
        .join(broadcast_if_small(oversized_buckets), "bucket", "left")
        .withColumn(
            "slice",
            F.pmod(
                F.xxhash64("doc_id", "text_hash", "origin", F.spark_partition_id()),
                "slices",
            ),
        )
        .groupBy("bucket", "slice")
        .applyInArrow(_deduplicate_bucket, from_arrow_schema(MATCHED_SCHEMA))
    )
    if oversized_buckets.isEmpty():
        return matched

    partial_results = checkpoint(matched)
    spilled = partial_results.where(F.col("content").isNotNull())
    spilled = spilled.withColumns(
        {"copies": F.col("group_size"), "origin": F.col("spilled_group")}
    ).select(RECORD_COLUMNS)
    resolved = _resolve_duplicates(spilled, max_bucket_bytes, depth + 1).select(
        F.col("origin").alias("spilled_group"),
        F.struct("keep_id", "group_size", "kept").alias("whole"),
    )
    # Each spilled group is confined to one slice, so this join has no hot keys.
    updated = partial_results.drop("content").join(
        broadcast_if_small(checkpoint(resolved)), "spilled_group"
    )
    merged_group = F.col("whole")
    updated = updated.withColumns(
        {
            "keep_id": merged_group["keep_id"],
            "group_size": merged_group["group_size"],
            "kept": F.col("kept") & merged_group["kept"],
        }
    )
    return (
        partial_results.where(F.col("spilled_group").isNull())
        .drop("content")
        .unionByName(updated.drop("whole"))
    )


def exact_duplicates(
    docs: DataFrame, ignored: str = " \t\n\v\f\r", max_bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Group texts that are identical after removing the characters in `ignored`.

    Returns one row per input row: `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and `content_sha256`.
    Exactly one row per group is kept, even among identical rows: the one with the longest original text in code
    points, with ties broken by smallest id (nulls last). Null, empty and blank texts form a single group.
    """
    content = F.col("text")
    for character in ignored:
        content = F.replace(content, F.lit(character))
    records = select_keyed_texts(docs).withColumns(
        {
            "length": F.length("text"),
            "copies": F.lit(1),
            "origin": F.lit(None).cast("string"),
            "content": content.cast("binary"),
        }
    )
    decisions = _resolve_duplicates(
        records.select(RECORD_COLUMNS), max_bucket_bytes, depth=0
    )
    return decisions.select(
        "doc_id", "text_hash", "keep_id", "group_size", "kept", "content_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `exact_duplicates` marks as kept, preserving all columns."""
    return filter_kept_rows(docs, exact_duplicates(docs, **options))
