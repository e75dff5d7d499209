"""Tests for reading CSV with quoted line breaks across input split sizes. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StructType

from siftwork.plans.texts import load_text_csv
from siftwork.sources import multiline
from siftwork.sources.delimited import read_csv
from tests.support import assert_rows, settings

SCHEMA = "a string, b string, c string"


def generate_edge_case_csv(seed):
    rng = random.Random(seed)

    def make_field():
        content = "".join(
            rng.choices(
                ['""', ",", "\n", "\n", "\r\n", "\r", "\\", " ", "é🙂\0", "a,b,c\n"],
                k=5,
            )
        )
        return rng.choice(
            [
                f'"{content}"',
                f'"{content}"',
                '""',
                "",
                "plain",
                '5" disk',
                '"' + "x\n" * 20 + '"',
            ]
        )

    line_endings = rng.choices(
        ["\n", "\r\n", "\n\n", "\r\n\r\n"], [5, 5, 1, 1], k=14
    ) + [""]
    return "a,b,c\r\n" + "".join(
        f"{make_field()},{make_field()},{make_field()}{ending}"
        for ending in line_endings
    )


def reference_records(text):
    reader = csv.reader(
        io.StringIO(text, newline="\n"), strict=True, quoting=csv.QUOTE_NOTNULL
    )
    parsed_rows = [(reader.line_num, fields) for fields in reader]
    records = [
        (prev_end_line + 1, *fields)
        for (prev_end_line, _), (_, fields) in zip(parsed_rows, parsed_rows[1:])
        if fields
    ]
    return [(record_no, *record) for record_no, record in enumerate(records, 1)]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"),
    [(37, 10_000), (250, 3), (1 << 20, 1), (1 << 20, 10_000)],
)
def test_matches_strict_sequential_reader_across_split_sizes(
    spark, tmp_path, monkeypatch, split_bytes, batch_rows
):
    files = {
        tmp_path / f"part {seed}.csv": generate_edge_case_csv(seed) for seed in range(2)
    }
    for path, text in files.items():
        path.write_bytes(text.encode("utf-8-sig"))
    scans = []
    original_scan = multiline._split_positions
    monkeypatch.setattr(
        multiline,
        "_split_positions",
        lambda lines: scans.append(original_scan(lines)) or scans[-1],
    )
    size_confs = {
        "files.maxPartitionBytes": split_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(
        spark, {f"spark.sql.{name}": str(size) for name, size in size_confs.items()}
    ):
        records_df = multiline.read_records(
            spark, [str(tmp_path)], StructType.fromDDL(SCHEMA)
        )
    assert len(scans[0]) >= sum(map(len, files.values())) // split_bytes - 2

    for path in files:
        path.write_text("the result must not parse the files again")
    expected = [record for text in files.values() for record in reference_records(text)]
    assert_rows(records_df.select("record_no", "first_line", "record.*"), expected)


def test_preserves_records_when_splits_change_between_scans(
    spark, tmp_path, monkeypatch
):
    def scan_then_resize_splits(lines, original_scan=multiline._split_positions):
        split_positions = original_scan(lines)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
        return split_positions

    (tmp_path / "in.csv").write_bytes(generate_edge_case_csv(5).encode())
    monkeypatch.setattr(multiline, "_split_positions", scan_then_resize_splits)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = read_csv(spark, str(tmp_path), SCHEMA, multiline=True)
    assert_rows(
        df, [record[2:] for record in reference_records(generate_edge_case_csv(5))]
    )


@pytest.mark.parametrize(
    ("records", "problem"),
    [
        ('1,a,"open\n2,a,b\n3,a,c\n', "record 1 never closes"),
        ('1,a,"open\n2,a,"b"\n', "line 2: a misplaced quote"),
        ('1,a,"x\ny"\n2,a\n', "line 4: not 3 fields"),
        ("1,a,b,\n", "not 3 fields"),
        ("1,a,b\r2,a,c\n", "carriage return"),
        ("one,a,b\n", "text_id is not of type bigint"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, records, problem):
    (tmp_path / "in.csv").write_text(f"text_id,corpus,body\n{records}", newline="")
    with pytest.raises(Exception, match=problem):
        load_text_csv(spark, str(tmp_path))


def test_infers_schema_or_validates_header_against_explicit_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n|"a.b"|note\n1|2.5|"x\ny"\r\n|3|7\n', newline="")
    df = read_csv(spark, str(tmp_path), sep="|", multiline=True)
    assert df.dtypes == [("n", "int"), ("a.b", "double"), ("note", "string")]
    assert_rows(df, [(1, 2.5, "x\ny"), (None, 3.0, "7")])
    with pytest.raises(Exception, match="the header is not"):
        read_csv(spark, str(tmp_path), SCHEMA, sep="|", multiline=True)


def test_preserves_large_field_with_embedded_quotes(spark, tmp_path):
    body = '"x",' * 100_000 + "\n" * 30_000
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("text_id", "corpus", "body"), (1, "a", body), (2, "a", "b")]
        )
    assert_rows(
        load_text_csv(spark, str(tmp_path)),
        [(1, "a", 1, 2, body), (2, "a", 2, 30_003, "b")],
    )
