from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest

from siftwork.functions.dates import parse_epoch_seconds
from siftwork.plans.timeline import event_local_times
from siftwork.sizing import create_small_df
from tests.support import assert_rows, write_tables

# Input string -> expected UTC timestamp (None if invalid). Inputs without an offset use Los Angeles time.
TIMESTAMP_CASES = {
    "2017-11-02 17:53:16+5:30": "2017-11-02 12:23:16",
    " 2017-11-02T17:53:16-05:00 ": "2017-11-02 22:53:16",
    "2017-11-02 17:53:16Z": "2017-11-02 17:53:16",
    "2017-11-02 17:53:16GMT": "2017-11-02 17:53:16",
    "2017-11-02 18:00:00+18:00": "2017-11-02 00:00:00",
    "2017-11-05 01:30:00": "2017-11-05 08:30:00",
    "2017-03-12 02:30:00": "2017-03-12 10:30:00",
    "1969-12-31 16:00:00": "1970-01-01 00:00:00",
    "9999-12-31 15:59:59": "9999-12-31 23:59:59",
    "01/07/68": "2068-07-01 07:00:00",
    **dict.fromkeys(
        [
            "31/12/69",
            "30/02/17",
            "1/7/16",
            "9999-12-31 16:00:00",
            "2017-02-29 00:00:00",
            "",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2017-11-02 24:00:00",
            "2017-11-02 17:53:60",
            "2017-11-02 17:53:16 Z",
            "0000-01-01 00:00:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2017-11-02 17:53:16+18:01",
            "2017-11-02 17:53:16+5:60",
            "2017-11-02 17:53:16\n",
        ]
    ),
}


def build_expected_event(source, record_id, seconds, zone="America/Los_Angeles"):
    if seconds is None or not 0 <= seconds < 253_402_300_800:
        return source, record_id, None, None, None
    local_time = datetime.fromtimestamp(seconds, ZoneInfo(zone)).replace(tzinfo=None)
    return source, record_id, seconds, local_time, local_time.date()


def test_respects_explicit_offsets_and_uses_earlier_offset_at_dst_transitions(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        impressions=[
            {"impression_id": str(text), "timestamp_impression": text}
            for text in TIMESTAMP_CASES
        ],
        loan_leads=[
            {"lead_id": str(text), "lead_creation_date": text}
            for text in TIMESTAMP_CASES
        ],
        forum_comments=[],
        visits=[],
    )
    seconds = {
        text: utc and datetime.fromisoformat(utc).replace(tzinfo=UTC).timestamp()
        for text, utc in TIMESTAMP_CASES.items()
    }
    expected = [
        build_expected_event(source, str(text), seconds[text])
        for text in TIMESTAMP_CASES
        for source in ("impression", "lead")
    ]
    assert_rows(event_local_times(spark, input_dir), expected)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata", "UTC"])
def test_converts_epoch_seconds_to_local_time(spark, tmp_path, zone):
    timestamps = [
        None,
        -1,
        0,
        0,
        1_509_872_400,
        1_509_868_800,
        253_402_300_800,
        2**63 - 1,
        -(2**63),
    ]
    comments = [{"comment_id": 7, "created_utc": ts} for ts in timestamps]
    visits = [{"row_id": 8, "visit_start_time": ts} for ts in timestamps]
    input_dir = write_tables(
        tmp_path, forum_comments=comments, visits=visits, impressions=[], loan_leads=[]
    )
    expected = [
        build_expected_event(*key, ts, zone)
        for ts in timestamps
        for key in (("comment", "7"), ("visit", "8"))
    ]
    assert_rows(event_local_times(spark, input_dir, zone), expected)


def test_parses_custom_timestamp_formats(spark):
    df = create_small_df(
        spark, [["Jan 2, 1970"], ["02.01.1970 01:00"], ["soon"]], "text string"
    )
    parsed_df = df.select(
        parse_epoch_seconds(
            "text", "Europe/Berlin", ["MMM d, yyyy", "dd.MM.yyyy HH:mm"]
        )
    )
    assert_rows(parsed_df, [(82_800,), (86_400,), (None,)])
