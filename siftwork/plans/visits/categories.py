"""Coarse browser and traffic groups, and categorical feature crosses for store visits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, with_columns_evaluated_once
from siftwork.functions.dates import TIME_PART_EXTRACTORS, epoch_to_local_timestamp
from siftwork.functions.json_text import json_fields
from siftwork.functions.strings import KeywordRule, cross_features, label_by_first_match
from siftwork.operators.encoding import OTHER_LEVEL
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.tables import read_table

# Grouping rules, in order of precedence. 'placememnt' is a misspelling that occurs in campaign names.
NOT_SET_RULE = KeywordRule(["(not set)", "nan"])
BROWSER_RULES = (
    KeywordRule(
        [
            "chrome",
            "safari",
            "firefox",
            "internet explorer",
            "edge",
            "opera",
            "coc coc",
            "maxthon",
            "iron",
        ],
        exact=True,
    ),
    KeywordRule(
        [
            "android",
            "samsung",
            "mini",
            "iphone",
            "in-app",
            "playstation",
            "mozilla",
            "chrome",
            "blackberry",
            "nokia",
            "browser",
            "amazon",
            "lunascape",
            "netscape",
            "konqueror",
            "puffin",
        ],
        "mobile browser",
    ),
    KeywordRule(["(not set)"]),
)
AD_RULES = (
    KeywordRule(["google"], "google"),
    KeywordRule(["placement", "placememnt"], "placement"),
    NOT_SET_RULE,
    KeywordRule(["ad"], "ad"),
)
PRIMARY_SOURCES = ("google", "youtube")
SECONDARY_SOURCES = (
    "yahoo",
    "facebook",
    "reddit",
    "bing",
    "quora",
    "outlook",
    "linkedin",
    "pinterest",
    "ask",
    "search",
    "edu",
    "mail",
    "ad",
    "direct",
    "partners",
)
SOURCE_RULES = (
    *(KeywordRule([keyword], keyword) for keyword in PRIMARY_SOURCES),
    NOT_SET_RULE,
    *(KeywordRule([keyword], keyword) for keyword in SECONDARY_SOURCES),
)

GEO_FIELDS = (
    "city",
    "continent",
    "country",
    "metro",
    "networkDomain",
    "region",
    "subContinent",
)


def traffic_group_columns(
    browser: ColumnOrName, ad_content: ColumnOrName, source: ColumnOrName
) -> dict[str, Column]:
    """Return column expressions for a visit's `browser_group`, `ad_group` and `source_group`."""
    return {
        "browser_group": label_by_first_match(browser, BROWSER_RULES, OTHER_LEVEL),
        "ad_group": label_by_first_match(ad_content, AD_RULES, OTHER_LEVEL),
        "source_group": label_by_first_match(source, SOURCE_RULES, OTHER_LEVEL),
    }


def start_time_columns() -> dict[str, Column]:
    """Return column expressions for the UTC weekday, hour and day of month of a visit's start time."""
    start_time = epoch_to_local_timestamp("visit_start_time")
    return {
        f"start_{part}": TIME_PART_EXTRACTORS[part](start_time)
        for part in ("weekday", "hour", "day")
    }


def _read_visits_with_groups(
    spark: SparkSession, data_dir: str, json_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read the visits, extract the given keys of each JSON column into columns, and add the traffic groups."""
    parsed_columns = {
        column: json_fields(column, dict.fromkeys(keys, "string"))
        for column, keys in json_keys.items()
    }
    visits = with_columns_evaluated_once(
        repartition_for_parallelism(read_table(spark, data_dir, "visits")),
        **parsed_columns,
    )
    fields = {
        key: F.col(column)[key] for column, keys in json_keys.items() for key in keys
    }
    return visits.withColumns(fields).withColumns(
        traffic_group_columns("browser", "adContent", "source")
    )


def visit_traffic_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visit's browser, ad content and traffic source to coarse groups using the first matching rule."""
    visits = _read_visits_with_groups(
        spark,
        data_dir,
        {"device": ["browser"], "traffic_source": ["adContent", "source"]},
    )
    return visits.select("row_id", "browser_group", "ad_group", "source_group")


def visit_category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive start time features and 36 feature crosses of location, device and traffic for every visit."""
    json_keys = {
        "device": ["browser", "deviceCategory", "operatingSystem"],
        "traffic_source": ["adContent", "source", "medium"],
        "geo_network": GEO_FIELDS,
    }
    browser_col = "browser_group"
    category_col = "deviceCategory"
    os_col = "operatingSystem"
    source_col = "source_group"
    source_country = cross_features(source_col, "country")

    def build_geo_crosses(geo_field: Column) -> Column:
        return F.array(
            *[
                cross_features(geo_field, column)
                for column in (browser_col, category_col, os_col, source_col)
            ]
        )

    derived_columns = {
        **start_time_columns(),
        "source_country": source_country,
        "browser_category": cross_features(browser_col, category_col),
        "browser_os": cross_features(browser_col, os_col),
        "category_channel": cross_features(category_col, "channel_grouping"),
        "browser_channel": cross_features(browser_col, "channel_grouping"),
        "os_channel": cross_features(os_col, "channel_grouping"),
        "ad_source_country": cross_features("ad_group", source_country),
        "medium_source_country": cross_features("medium", source_country),
        "grid": F.flatten(F.transform(F.array(*GEO_FIELDS), build_geo_crosses)),
    }
    visits = _read_visits_with_groups(spark, data_dir, json_keys)
    return visits.select(
        "row_id", *[column.alias(name) for name, column in derived_columns.items()]
    )
