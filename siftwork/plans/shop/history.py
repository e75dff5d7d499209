"""Catalog change tracking (SCD Type 2): which product fields changed in each feed batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.plans.shop.catalog import (
    FEED_FIELDS,
    deduplicate_products,
    parse_products,
)
from siftwork.sources.keyed_table import KeyedTable, compute_fingerprint
from siftwork.sources.tables import read_feed
from siftwork.sources.workspace import Workspace


def _detect_changed_products(
    delivered: DataFrame, current: DataFrame | None
) -> DataFrame:
    """Return incoming products that are new or differ from their current version, with their `changed_fields`."""
    if current is None:
        return delivered.withColumn("changed_fields", F.array().cast("array<string>"))
    old = F.col("old")
    changed_fields = F.array_compact(
        F.array(
            *[F.when(F.col(name) != old[name], name) for name in sorted(FEED_FIELDS)]
        )
    )
    joined = delivered.join(
        current.select("id", F.struct(*FEED_FIELDS).alias("old")), "id", "left"
    )
    return (
        joined.withColumn("changed_fields", changed_fields)
        .where(old.isNull() | (F.size(changed_fields) > 0))
        .drop("old")
    )


class CatalogHistory:
    """Manages the `product_versions` table, which stores all feed fields for every version of every product."""

    def __init__(self, workspace: Workspace):
        self.table = KeyedTable(workspace, "product_versions", ["id"])

    def merge(self, batch_id: str, lines: DataFrame) -> None:
        """Merge the last feed line for each product id, unless `batch_id` has already been merged."""
        self.table.merge(
            batch_id,
            deduplicate_products(parse_products(lines)),
            _detect_changed_products,
        )

    def versions(self) -> DataFrame:
        """Return each version with its changed fields and the zero-based batch numbers that opened and closed it."""
        valid_to = (
            F.lead("delivery")
            .over(Window.partitionBy("id").orderBy("delivery"))
            .alias("to_delivery")
        )
        valid_from = F.col("delivery").alias("from_delivery")
        return self.table.changes().select(
            "id", valid_from, valid_to, "line_id", "changed_fields"
        )


def track_product_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Merge the feed into a versioned catalog and return each product's change history.

    Run with the same `out_dir` for each feed batch, in order. A version is added only if a product is new or a field
    changed; products missing from a batch are retained. A batch is identified by `batch_id`, or by a fingerprint of
    its lines if omitted, so reruns are idempotent.
    """
    history = CatalogHistory(Workspace(spark, out_dir))
    lines = read_feed(spark, data_dir, "product_feed")
    history.merge(batch_id or compute_fingerprint(lines), lines)
    return history.versions()
