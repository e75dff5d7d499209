"""XML product feed ingestion and incremental upserts into the product catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.strings import concat_fields
from siftwork.operators.matching import with_contained_terms
from siftwork.operators.ordering import top_k
from siftwork.operators.reshaping import iter_wide_tables
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.keyed_table import KeyedTable, compute_fingerprint
from siftwork.sources.tables import read_feed
from siftwork.sources.workspace import Workspace, checkpoint
from siftwork.sources.xml_lines import parse_xml_lines

# The child elements of a product in the feed.
FEED_TAGS = (
    "id",
    "g:item_group_id",
    "title",
    "link",
    "description",
    "g:google_product_category",
    "g:l2_category",
    "g:product_type",
    "g:image_link",
    "g:condition",
    "g:size",
    "g:color",
    "g:availability",
    "g:price",
    "g:brand",
    "g:gender",
    "g:shipping",
    "g:sale_price",
    "g:totaldiscount",
    "g:pattern",
    "g:adult",
    "g:custom_label_3",
    "g:gtin",
    "g:custom_label_2",
    "g:custom_label_4",
    "g:material",
)
FEED_FIELDS = tuple(tag.removeprefix("g:") for tag in FEED_TAGS)
AMOUNT_FIELDS = ("price", "sale_price", "totaldiscount")
SEARCH_FIELDS = (
    "title",
    "description",
    "product_type",
    "size",
    "color",
    "brand",
    "gender",
    "pattern",
    "material",
)
AMOUNT_WITH_CURRENCY_PATTERN = r"(?s)\A([0-9]{1,18}).{4}\z"


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse each complete product line into a row with the 26 `FEED_FIELDS` as strings."""
    return parse_xml_lines(repartition_for_parallelism(lines), "item", FEED_TAGS)


def read_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_products(read_feed(spark, data_dir, "product_feed"))


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the row with the highest `line_id` for each non-empty product id."""
    return top_k(
        products.where(F.col("id") != ""), ["id"], [F.desc("line_id")], 1
    ).drop("place")


def _parse_amount(field: str) -> Column:
    return F.regexp_extract(field, AMOUNT_WITH_CURRENCY_PATTERN, 1).try_cast("bigint")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the full feed without materialising it."""
    derived_columns = {
        **{field: _parse_amount(field) for field in AMOUNT_FIELDS},
        "search_text": concat_fields(SEARCH_FIELDS),
    }
    return deduplicate_products(read_feed_products(spark, data_dir)).withColumns(
        derived_columns
    )


def _filter_newer_products(
    delivered: DataFrame, current: DataFrame | None
) -> DataFrame:
    if current is None:
        return delivered
    joined = delivered.join(
        current.select("id", F.col("line_id").alias("stored")), "id", "left"
    )
    return joined.where(
        F.col("stored").isNull() | (F.col("line_id") > F.col("stored"))
    ).drop("stored")


def load_or_update_catalog(
    workspace: Workspace, data_dir: str, update: bool = False
) -> DataFrame:
    """Load the workspace's `catalog`, first upserting the feed if `update` is set or the table does not exist."""
    spark = workspace.spark
    catalog = KeyedTable(workspace, "catalog", ["id"])
    if update or not workspace.latest("catalog"):
        batch_id = compute_fingerprint(read_feed(spark, data_dir, "product_feed"))
        catalog.merge(batch_id, build_catalog(spark, data_dir), _filter_newer_products)
    return catalog.read()


def product_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the XML product feed into a table and export it as the `products` CSV."""
    products = read_feed_products(spark, data_dir)
    Workspace(spark, out_dir).export("products", products)
    return products


def product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the `catalog` table: one current row per product, with parsed amounts and search text.

    Rerun with the same `out_dir` for each new feed batch; only new and updated products are written.
    The highest `line_id` per id takes precedence, so batches may overlap, repeat or arrive out of order.
    """
    catalog = load_or_update_catalog(Workspace(spark, out_dir), data_dir, update=True)
    return catalog.select("id", "line_id", "l2_category", *AMOUNT_FIELDS, "search_text")


def product_term_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the catalog materials and patterns found in each title and write the wide `term_flags` table."""
    products = checkpoint(
        build_catalog(spark, data_dir).select("id", "title", "material", "pattern")
    )
    raw_terms = products.select(F.explode(F.array("material", "pattern")).alias("term"))
    terms = checkpoint(raw_terms.where(F.col("term") != "").distinct())
    workspace = Workspace(spark, out_dir)
    flagged = with_contained_terms(products, "title", terms, "flagged")

    def encode_flags(term_names: Column) -> Column:
        return F.transform(
            term_names, lambda term: F.array_contains("flagged", term).cast("int")
        )

    workspace.save_wide(
        "term_flags", iter_wide_tables(flagged, ["id"], terms, encode_flags)
    )
    return flagged.select("id", "flagged", F.lit(terms.count()).alias("n_terms"))
