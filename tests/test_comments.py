import math
import re
from collections import Counter
from pathlib import Path
from unicodedata import east_asian_width

import pytest

from siftwork.plans import comments
from siftwork.plans.comments.ingest import COMMENT_FIELDS
from tests import plain
from tests.support import assert_rows, read_latest_export, read_feed_lines, read_rows

INTEGER_BITS = {"created_utc": 64, "controversiality": 32, "score": 32}


def parse_integer(text, bits):
    is_valid = re.fullmatch("[+-]?[0-9]+", text or "") and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def converted(line):
    record = plain.parse_json_object(line)
    if record is None or any(
        type(record.get(key)) is not str for key in ("author", "body", "link_id")
    ):
        return None
    row = []
    for name in COMMENT_FIELDS:
        text = plain.to_json_text(record.get(name))
        if name in INTEGER_BITS:
            row.append(parse_integer(text, INTEGER_BITS[name]))
        elif name == "edited":
            row.append(text and str(record[name]))
        else:
            row.append(text and re.sub("[,\n]", "", text))
    return row


def write_lines(path, lines):
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def test_every_dump_line_is_converted_or_rejected(spark, data_dir, tmp_path):
    lines = list(read_feed_lines(data_dir, "comment_json").values())
    result = comments.convert_comment_dump(
        spark, write_lines(tmp_path / "dump.json", lines), tmp_path / "out"
    )

    assert_rows(result, filter(None, map(converted, lines)))
    part_files = Path(tmp_path, "out", "rejected").glob("v*/*.txt")
    rejected = [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]
    assert sorted(rejected) == sorted(line for line in lines if converted(line) is None)
    exported = read_latest_export(tmp_path / "out", "comments", lineterminator="\n")
    assert list(exported.columns) == list(COMMENT_FIELDS)
    assert len(exported) + len(rejected) == len(lines)


def test_csv_drops_malformed_lines_regardless_of_column_pruning(
    spark, data_dir, tmp_path
):
    lines = list(read_feed_lines(data_dir, "comment_csv").values())
    expected = []
    for fields in (line.split(",") for line in lines if line.count(",") == 9):
        row = {name: field or None for name, field in zip(COMMENT_FIELDS, fields)}
        integers = {
            name: parse_integer(row[name], bits) for name, bits in INTEGER_BITS.items()
        }
        if all(
            row[name] is None or value is not None for name, value in integers.items()
        ):
            expected.append((row | integers).values())

    comments_df = comments.load_comment_csv(
        spark, write_lines(tmp_path / "month.csv", lines)
    )
    assert_rows(comments_df, expected)
    assert (
        comments_df.count()
        == len(comments_df.select("author").collect())
        == len(expected)
    )


def test_udfs_compose(spark, data_dir):
    expected = Counter()
    for comment in read_rows(data_dir, "forum_comments"):
        paragraphs = (comment["body"] or "").splitlines()
        widths = [
            sum(2 if east_asian_width(c) in ("W", "F") else 1 for c in paragraph)
            for paragraph in paragraphs
        ]
        expected[comment["author"]] += sum(math.ceil(width / 80) for width in widths)
    assert_rows(comments.author_screen_lines(spark, data_dir), expected.items())


def test_parser_ignores_nested_keys_and_rejects_trailing_objects(spark, tmp_path):
    required_fields = '"author":"a","body":"b","link_id":"l"'
    lines = [
        f'{{"media":{{"edited":7}},{required_fields},"edited":1500000000.0}}',
        f'{{{required_fields}}},{{"_end_of_input":true}}',
        f'{{{required_fields}}},{{"_end_of_input":true}}] trailing',
    ]
    result = comments.convert_comment_dump(
        spark, write_lines(tmp_path / "dump.json", lines)
    )
    assert_rows(result.select("edited"), [("1500000000.0",)])
