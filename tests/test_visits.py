import json
from datetime import UTC, datetime

import pandas as pd
import pytest
from siftwork.operators.boosting import Ensemble
from siftwork.plans import visits
from siftwork.sources.workspace import Workspace
from tests import plain
from tests.support import (
    assert_rows,
    read_latest_export,
    to_pandas_df,
    read_rows,
    write_tables,
)

# Category keywords are defined independently of the library so that the tests catch mistakes in its lists.
JSON_COLUMNS = ("device", "geo_network", "totals", "traffic_source")
GEO_FIELDS = (
    "city",
    "continent",
    "country",
    "metro",
    "networkDomain",
    "region",
    "subContinent",
)
DESKTOP_KEYWORDS = (
    "chrome",
    "safari",
    "firefox",
    "internet explorer",
    "edge",
    "opera",
    "coc coc",
    "maxthon",
    "iron",
)
MOBILE_KEYWORDS = (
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
)
SOURCE_KEYWORDS = (
    "google",
    "youtube",
    "(not set)",
    "nan",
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
AD_KEYWORDS = ("google", "placement", "placememnt", "(not set)", "nan", "ad")


def flat(visit, column):
    values = {}
    for key, value in (plain.parse_json_object(visit[column]) or {}).items():
        fields = (
            {f"{key}_{subkey}": item for subkey, item in value.items()}
            if isinstance(value, dict)
            else {key: value}
        )
        values |= {
            f"{column}_{name}": plain.to_json_text(item)
            for name, item in fields.items()
        }
    return {name: value for name, value in values.items() if value is not None}


def grouped(text, keywords):
    text = (text or "").lower()
    first_match = next((keyword for keyword in keywords if keyword in text), "others")
    return {"(not set)": text, "nan": text, "placememnt": "placement"}.get(
        first_match, first_match
    )


def reference_browser_group(text):
    if (text or "").lower() in DESKTOP_KEYWORDS:
        return text.lower()
    return (
        "mobile browser"
        if grouped(text, MOBILE_KEYWORDS) != "others"
        else grouped(text, ["(not set)"])
    )


def flatten_visit_fields(visit):
    return {
        name: value
        for column in JSON_COLUMNS
        for name, value in flat(visit, column).items()
    }


@pytest.mark.parametrize(
    ("given", "groups"),
    [
        (
            ("Chrome", "Google Ad", "mail.google.example"),
            ("chrome", "google", "google"),
        ),
        (
            ("Chrome Beta", "Placememnt ad", "Finance.mail"),
            ("mobile browser", "placement", "finance.mail"),
        ),
        (
            ("(not set)", "Banana ad", "webmail.example"),
            ("(not set)", "banana ad", "mail"),
        ),
        (("Lynx", "Sale", "blog.example"), ("others", "others", "others")),
    ],
)
def test_traffic_buckets_use_first_matching_rule(spark, tmp_path, given, groups):
    browser, ad, source = given
    visit = {"row_id": 1, "device": f'{{"browser": "{browser}"}}'}
    write_tables(
        tmp_path,
        visits=[
            {
                **visit,
                "traffic_source": f'{{"adContent": "{ad}", "source": "{source}"}}',
            }
        ],
    )
    assert_rows(visits.visit_traffic_buckets(spark, str(tmp_path)), [(1, *groups)])


def test_feature_crosses_are_null_if_any_input_is_null(spark, data_dir):
    def cross(*parts):
        return None if None in parts else "_".join(parts)

    expected = []
    for visit in read_rows(data_dir, "visits"):
        get_field = flatten_visit_fields(visit).get
        browser = reference_browser_group(get_field("device_browser"))
        ad = grouped(get_field("traffic_source_adContent"), AD_KEYWORDS)
        source, country = grouped(
            get_field("traffic_source_source"), SOURCE_KEYWORDS
        ), get_field("geo_network_country")
        category, os_name = get_field("device_deviceCategory"), get_field(
            "device_operatingSystem"
        )
        channel = visit["channel_grouping"]
        seconds = visit["visit_start_time"]
        start_time = (
            datetime.fromtimestamp(seconds, UTC)
            if seconds is not None and 0 <= seconds < 2**37
            else None
        )
        expected.append(
            (
                visit["row_id"],
                *(
                    (start_time.weekday(), start_time.hour, start_time.day)
                    if start_time
                    else [None] * 3
                ),
                *[
                    cross(source, country),
                    cross(browser, category),
                    cross(browser, os_name),
                    cross(category, channel),
                ],
                *[
                    cross(browser, channel),
                    cross(os_name, channel),
                    cross(ad, source, country),
                ],
                cross(get_field("traffic_source_medium"), source, country),
                [
                    cross(get_field(f"geo_network_{geo}"), x)
                    for geo in GEO_FIELDS
                    for x in (browser, category, os_name, source)
                ],
            )
        )
    assert_rows(visits.visit_category_crosses(spark, data_dir), expected)


def test_revenue_prediction_ranks_held_out_visitors(spark, large_dir, tmp_path):
    result = to_pandas_df(visits.visitor_revenue_prediction(spark, large_dir, tmp_path))
    visit_rows = read_rows(large_dir, "visits")
    totals = [
        flat(visit, "totals") for visit in visit_rows if visit["dataset"] == "train"
    ]
    revenues = [
        plain.number(fields.get("totals_transactionRevenue")) for fields in totals
    ]
    n_revenue_visits = sum(revenue is not None for revenue in revenues)

    valid = result[result.subset == "valid"]
    test = result[result.subset == "test"]
    assert valid.n_visits.sum() == n_revenue_visits - n_revenue_visits * 4 // 5
    assert (
        valid.predicted_log_revenue.rank().corr(valid.actual_log_revenue.rank()) >= 0.3
    )
    assert test.actual_log_revenue.isna().all()
    submission = read_latest_export(
        tmp_path, "submission", dtype={"full_visitor_id": str}
    )
    assert set(submission.full_visitor_id) == {
        v["full_visitor_id"] for v in visit_rows if v["dataset"] == "test"
    }
    assert submission.predicted_log_revenue.notna().all()
    errors = valid.predicted_log_revenue - valid.actual_log_revenue
    assert read_latest_export(tmp_path, "validation").rmse[0] == pytest.approx(
        (errors**2).mean() ** 0.5
    )
    assert Ensemble.load(spark, Workspace(spark, tmp_path).latest("model")).rounds > 0
