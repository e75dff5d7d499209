"""A merge-on-read table with one current row per key, where upsert cost scales with the incoming batch (a delivery).

Keys are hashed into buckets. An upsert reads only the buckets containing its keys and appends a segment of changed
rows to each; the latest row per key is the current one. A bucket's recent segments are compacted once enough
accumulate, while older, larger segments are compacted only once a comparable number of rows has changed.

Each version's manifest lists the merged deliveries and the live segments. It takes effect only when the version is
committed, which is the last step. Upserts are therefore atomic and safe to retry after a failure at any step.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.functions.columns import named
from siftwork.sizing import fits_broadcast
from siftwork.sources.workspace import Workspace, checkpoint

MANIFEST_FILE = "manifest.json"
COMPACTION_MIN_SEGMENTS = 4
COMPACTION_SIZE_RATIO = 2

# Takes the incoming rows and the current rows for their keys (None on initial load); returns one row per new or changed key.
MergeFunction = Callable[[DataFrame, DataFrame | None], DataFrame]
Segment = tuple[str, int]


@dataclass
class _Manifest:
    """Metadata for a table version. `segments` lists each bucket's (directory, row count) pairs, oldest first."""

    segments: list[list[Segment]]
    schema: dict | None = None
    changes_by_delivery: dict[str, str] = field(default_factory=dict)


def _count_segments_to_compact(segments: Sequence[Segment]) -> int:
    """Count the newest segments to compact, stopping at one that is much larger than all newer segments combined."""
    num_segments, total_rows = 0, 0
    for _, row_count in reversed(segments):
        if num_segments and row_count > COMPACTION_SIZE_RATIO * total_rows:
            break
        num_segments = num_segments + 1
        total_rows = total_rows + row_count
    return num_segments if num_segments >= COMPACTION_MIN_SEGMENTS else 0


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a content-based delivery ID from the row count and the sum of the row hashes."""
    return "{}_{}".format(
        *df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()
    )


class KeyedTable:
    """A bucketed workspace table supporting upserts. The first delivery fixes `buckets`; a bucket may span many files."""

    def __init__(
        self, workspace: Workspace, name: str, key: Sequence[str], buckets: int = 8
    ):
        self.workspace = workspace
        self.name = name
        self.key = list(key)
        self.buckets = buckets

    def _manifest(self) -> _Manifest:
        if version_dir := self.workspace.latest(self.name):
            return _Manifest(
                **json.loads(self.workspace.read_text(f"{version_dir}/{MANIFEST_FILE}"))
            )
        return _Manifest([[] for _ in range(self.buckets)])

    def _bucket(self, manifest: _Manifest) -> Column:
        return F.pmod(
            F.xxhash64(*map(named, self.key)), F.lit(len(manifest.segments))
        ).alias("_bucket")

    def _scan(self, manifest: _Manifest, directories: Iterable[str]) -> DataFrame:
        if manifest.schema is None:
            raise LookupError(f"nothing has been delivered to {self.name}")
        spark = self.workspace.spark
        schema = StructType.fromJson(manifest.schema)
        paths = [
            self.workspace.path(f"{self.name}/{directory}") for directory in directories
        ]
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), "delivery").alias("_row")
        return df.groupBy(*map(named, self.key)).agg(latest_row).select("_row.*")

    def read(self) -> DataFrame:
        """Return the current row for each key. Only buckets with multiple segments need a shuffle to deduplicate."""
        manifest = self._manifest()
        df = self._scan(
            manifest,
            [segments[0][0] for segments in manifest.segments if len(segments) == 1],
        )
        if dirs_to_merge := [
            directory
            for segments in manifest.segments
            if len(segments) > 1
            for directory, _ in segments
        ]:
            df = df.union(self._latest(self._scan(manifest, dirs_to_merge)))
        return df.drop("delivery")

    def changes(self) -> DataFrame:
        """Return the full change history, with each row's `delivery` numbered from 0 in merge order."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.changes_by_delivery.values())

    def _current_rows(self, manifest: _Manifest, incoming_df: DataFrame) -> DataFrame:
        join_key = F.struct(*map(named, self.key))
        affected_buckets = [
            bucket
            for (bucket,) in incoming_df.select(self._bucket(manifest))
            .distinct()
            .collect()
        ]
        existing_df = self._scan(
            manifest,
            [
                directory
                for bucket in affected_buckets
                for directory, _ in manifest.segments[bucket]
            ],
        )
        incoming_keys = incoming_df.select(join_key.alias("_key"))
        lookup_keys = (
            F.broadcast(incoming_keys)
            if fits_broadcast(incoming_keys)
            else incoming_keys.distinct()
        )
        return self._latest(
            existing_df.join(lookup_keys, join_key == F.col("_key"), "left_semi")
        )

    def _add_segments(self, manifest: _Manifest, df: DataFrame, directory: str) -> None:
        bucket_col = self._bucket(manifest)
        writer = (
            df.select("*", bucket_col)
            .hint("rebalance", "_bucket")
            .write.partitionBy("_bucket")
        )
        writer.parquet(self.workspace.path(f"{self.name}/{directory}"))
        for bucket, row_count in (
            self._scan(manifest, [directory]).groupBy(bucket_col).count().collect()
        ):
            manifest.segments[bucket].append(
                (f"{directory}/_bucket={bucket}", row_count)
            )

    def _rewrite_piles(self, manifest: _Manifest, directory: str) -> None:
        dirs_to_compact = [
            segments.pop()[0]
            for segments in manifest.segments
            for _ in range(_count_segments_to_compact(segments))
        ]
        if dirs_to_compact:
            self._add_segments(
                manifest, self._latest(self._scan(manifest, dirs_to_compact)), directory
            )

    def merge(
        self, delivery_id: str, incoming_df: DataFrame, merge_func: MergeFunction
    ) -> None:
        """Upsert the rows that `merge_func` returns for `incoming_df`, unless `delivery_id` was already merged."""
        manifest = self._manifest()
        if delivery_id in manifest.changes_by_delivery:
            return
        if manifest.schema is None:
            changes_df = merge_func(incoming_df, None).withColumn("delivery", F.lit(0))
            manifest.schema = changes_df.schema.toNullable().jsonValue()
        else:
            incoming_df = checkpoint(incoming_df)
            delivery_number = F.lit(len(manifest.changes_by_delivery))
            changes_df = merge_func(
                incoming_df, self._current_rows(manifest, incoming_df).drop("delivery")
            ).withColumn("delivery", delivery_number)

        def write_version(version_dir: str) -> None:
            version = version_dir.rpartition("/")[2]
            manifest.changes_by_delivery[delivery_id] = f"{version}/changes"
            self._add_segments(
                manifest,
                changes_df.to(StructType.fromJson(manifest.schema)),
                f"{version}/changes",
            )
            self._rewrite_piles(manifest, f"{version}/rewritten")
            self.workspace.write_text(
                f"{version_dir}/{MANIFEST_FILE}", json.dumps(asdict(manifest))
            )

        self.workspace.write(self.name, write_version)
