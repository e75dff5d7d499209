from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siftwork.cli import main
from siftwork.operators.reshaping import iter_wide_tables
from siftwork.session import clone_session
from siftwork.sizing import create_small_df
from siftwork.sources.csv_output import write_csv
from siftwork.sources.delimited import read_csv
from siftwork.sources.workspace import Scratch, Workspace, get_shared_root
from siftwork.sources.xml_lines import parse_xml_lines
from tests.support import assert_rows, settings


@pytest.mark.parametrize("sep", [",", "\t"])
def test_csv_round_trip_is_exact(spark, tmp_path, sep):
    line_breaks = ["a\nb", "a\r\nb", "a\rb", "\n"]
    values = [
        None,
        "",
        " ",
        " padded ",
        '"',
        '""',
        'a,"b"\t',
        "\\",
        '\\"',
        "#x",
        "null",
        *line_breaks,
    ]
    rows = [(a, b) for a in values for b in values]
    write_csv(
        create_small_df(spark, rows, "a string, b string"), str(tmp_path / "out"), sep
    )
    assert_rows(
        read_csv(
            spark, str(tmp_path / "out"), "a string, b string", sep, multiline=True
        ),
        rows,
    )


def test_single_line_csv_is_splittable_with_mixed_line_endings(spark, tmp_path):
    line_endings = ["\r\n", "\n", "\n"]
    lines = ["a,b\r\n", *(f'{i},"x,""y"""{line_endings[i % 3]}' for i in range(500))]
    (tmp_path / "in.csv").write_text("".join(lines), newline="")
    for split_bytes, is_split in (("1000", True), ("128m", False)):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            df = read_csv(spark, str(tmp_path / "in.csv"), "a int, b string")
            assert_rows(df, [(i, 'x,"y"') for i in range(500)])
            assert (df.rdd.getNumPartitions() > 1) == is_split


def test_multiline_csv_parses_quoted_newline_between_unescaped_quotes(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b,c,d\n1,5" disk,"x\ny",7" z\n')
    df = read_csv(
        spark,
        str(tmp_path / "in.csv"),
        "a int, b string, c string, d string",
        multiline=True,
    )
    assert_rows(df, [(1, '5" disk', "x\ny", '7" z')])


@pytest.mark.parametrize(
    ("text", "multiline"),
    [
        ('a,b,c\n1,"x\ny",z\n', False),
        ("a,b,c\n1,x,y,z\n", False),
        ('a,b,c\n1,x,"y\n2,x,y\n', True),
    ],
)
def test_malformed_record_raises_regardless_of_selected_columns(
    spark, tmp_path, text, multiline
):
    (tmp_path / "in.csv").write_text(text, newline="")
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), "a int, b string, c string", multiline=multiline
        ).select("b").collect()


def test_xml_parser_strips_nested_tags_and_preserves_escaped_tags(spark):
    line = "<item><a> soft <b>red</b> silk</a><g:b>x<br/>y</g:b><c>&lt;b&gt;</c><d><![CDATA[<i>d</i>]]></d><a/></item>"
    parsed_df = parse_xml_lines(
        create_small_df(spark, [[line]], "raw_line string"),
        "item",
        ["a", "g:b", "c", "d"],
    )
    assert_rows(parsed_df, [("soft red silk", "xy", "<b>", "<i>d</i>")])


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text("KPI >80%,name\n1,a\n")
    assert read_csv(spark, str(tmp_path / "in.csv")).dtypes == [
        ("KPI >80%", "int"),
        ("name", "string"),
    ]


def test_uncommitted_version_is_ignored_and_preserved(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.save("stage", spark.range(1))
    partial_file = tmp_path / "stage" / "v000002" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("cut off")

    assert_rows(workspace.keep("stage", lambda: spark.range(5)), [(0,)])
    workspace.save("stage", workspace.load("stage").union(spark.range(1)))
    assert_rows(workspace.load("stage"), [(0,), (0,)])
    assert partial_file.exists()
    assert workspace.latest("stage").endswith("v000003")


def test_wide_table_loads_all_columns_from_latest_version_only(spark, tmp_path):
    def build_values(column_names):
        return F.transform(column_names, lambda name: name.cast("int") + F.col("id"))

    workspace = Workspace(spark, tmp_path)
    for width in (2_500, 3):
        names_df = spark.range(width).select(F.format_string("%04d", "id"))
        workspace.save_wide(
            "wide",
            iter_wide_tables(
                spark.range(2, numPartitions=1), ["id"], names_df, build_values
            ),
        )
        assert sorted(workspace.load("wide").collect()) == [
            (key, *range(key, key + width)) for key in range(2)
        ]


def test_scratch_cleanup_removes_only_scratch_tables(spark):
    saved_df = Workspace(spark).save("kept", spark.range(1))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists() and saved_df.count() == 1


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    with settings(
        spark,
        {
            "spark.siftwork.broadcastLimitBytes": "5",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
    conf_keys = (
        "spark.siftwork.broadcastLimitBytes",
        "spark.sql.session.timeZone",
        "spark.sql.shuffle.partitions",
    )
    assert [cloned_session.conf.get(key) for key in conf_keys] == [
        "5",
        "Asia/Tokyo",
        "2",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_options_to_job(spark, small_dir, tmp_path):
    main(
        [
            "lead_rate_histogram",
            "--data-dir",
            small_dir,
            "--bins",
            "4",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
