"""Parallel reader for CSV files with multiline quoted values.

Spark reads such a file in a single task, since a split cannot tell whether it starts inside quotes. Here a first scan
evaluates each split from both quote states. Chaining these summaries gives every split its actual state and its line
and record offsets. A second scan parses the records, and only the few that span a batch or split boundary are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siftwork.functions.columns import with_columns_evaluated_once
from siftwork.sources.workspace import Workspace

QUOTE = '"'
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
SPLIT_MISMATCH_MESSAGE = "the files were split differently by the second scan"
MAX_SCAN_ATTEMPTS = 5
SPLIT_SUMMARY_SCHEMA = (
    "file string, start long, if_outside array<long>, if_inside array<long>"
)
FRAGMENT_SCHEMA = (
    "file string, record_no long, first_line long, text binary, whole boolean"
)

Split = tuple[str, int]


class _ParserState(NamedTuple):
    """State at a line boundary: whether it is `inside` quotes, and the number of lines and records started so far."""

    inside: int = 0
    lines: int = 0
    records: int = 0


def _escape_separator(sep: str) -> str:
    return rf"\x{{{ord(sep):x}}}"


def _field_pattern(sep: str) -> str:
    """Return the regex for one field. A field counts as quoted only if its first character is a quote."""
    return rf'(?>"{QUOTED_CONTENT_PATTERN}"|(?!")[^{_escape_separator(sep)}\r\n]*+)'


def _scan_lines(spark: SparkSession, paths: Sequence[str], sep: str) -> DataFrame:
    """Read each line with its split and whether it ends in quotes when starting outside (`opens`) or inside (`stays`)."""
    line = F.col("value")
    has_quote = F.col("value").contains(QUOTE)
    unclosed_pattern = (
        rf'(?:{_field_pattern(sep)}{_escape_separator(sep)})*+"{QUOTED_CONTENT_PATTERN}'
    )
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        (has_quote & line.rlike(rf"\A{unclosed_pattern}\z")).alias("opens"),
        (
            ~has_quote
            | line.rlike(
                rf'\A{QUOTED_CONTENT_PATTERN}(?:"{_escape_separator(sep)}{unclosed_pattern})?\z'
            )
        ).alias("stays"),
        line.isin("", "\r").alias("blank"),
        line.cast("binary").alias("text"),
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.RecordBatch]]:
    for batch in batches:
        split_changed = pc.or_(
            *[
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            ]
        )
        for first, end in pairwise(
            [
                0,
                *(i + 1 for i in pc.indices_nonzero(split_changed).to_pylist()),
                len(batch),
            ]
        ):
            yield (batch["file"][first].as_py(), batch["start"][first].as_py()), batch[
                first:end
            ]


def _track_quote_state(
    lines: pa.RecordBatch, state: _ParserState
) -> tuple[np.ndarray, np.ndarray, _ParserState]:
    """Return the quote state at each line boundary, a mask of lines that start a record, and the final parser state."""
    opens, stays, blank = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("opens", "stays", "blank")
    )
    # Each line preserves, toggles or resets the quote state, so use the parity of the toggles since the last reset.
    parity = np.logical_xor.accumulate(np.append(False, opens & ~stays))
    last_reset = np.maximum.accumulate(
        np.arange(len(parity)) * np.append(True, opens == stays)
    )
    in_quotes = (
        np.append(bool(state.inside), opens)[last_reset] ^ parity[last_reset] ^ parity
    )
    is_start = ~in_quotes[:-1] & ~blank
    return (
        in_quotes,
        is_start,
        _ParserState(
            int(in_quotes[-1]),
            state.lines + len(lines),
            state.records + int(is_start.sum()),
        ),
    )


def _split_positions(lines: DataFrame) -> dict[Split, _ParserState]:
    """Return the parser state at the start of each split.

    Collects one small row per split to the driver, which already holds the list of splits.
    """

    def summarise_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for split, chunk in _group_by_split(batches):
            states[split] = [
                _track_quote_state(chunk, s)[2]
                for s in states.get(split, (_ParserState(0), _ParserState(1)))
            ]
        for (file, start), (if_outside, if_inside) in states.items():
            yield pa.record_batch(
                {
                    "file": [file],
                    "start": [start],
                    "if_outside": [if_outside],
                    "if_inside": [if_inside],
                }
            )

    start_states, file_states = {}, {}
    for file, start, *outcomes in sorted(
        lines.drop("text").mapInArrow(summarise_splits, SPLIT_SUMMARY_SCHEMA).collect()
    ):
        start_states[file, start] = state = file_states.get(file, _ParserState())
        in_quotes, n_lines, n_records = outcomes[state.inside]
        file_states[file] = _ParserState(
            in_quotes, state.lines + n_lines, state.records + n_records
        )
    for file, end_state in file_states.items():
        if end_state.inside:
            raise ValueError(
                f"malformed CSV in {file}: a quote in record {end_state.records - 1} never closes"
            )
    return start_states


def _pieces(lines: DataFrame) -> DataFrame:
    """Join lines into record `text`. A record that spans batches yields several fragments with `whole` set to false."""
    start_states = _split_positions(lines)

    def assemble_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_states = {}
        for split, chunk in _group_by_split(batches):
            if split not in start_states:
                raise LookupError(SPLIT_MISMATCH_MESSAGE)
            state = split_states.get(split, start_states[split])
            in_quotes, is_start, split_states[split] = _track_quote_state(chunk, state)
            first_rows = np.flatnonzero(np.append(True, ~in_quotes[1:-1]))
            offsets = np.append(first_rows, len(chunk)).astype(np.int32)
            fragments = {
                "file": chunk["file"].take(first_rows),
                "record_no": state.records - 1 + is_start.cumsum()[first_rows],
                "first_line": state.lines + 1 + first_rows,
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, chunk["text"]), b"\n"
                ),
                "whole": is_start[first_rows] & ~in_quotes[offsets[1:]],
            }
            yield pa.record_batch(fragments).filter(
                is_start[first_rows] | in_quotes[first_rows]
            )

    return lines.mapInArrow(assemble_fragments, FRAGMENT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _parse_records(fragments_df: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """Parse complete records into the `record` struct, failing on malformed input. Partial ones keep their `text`."""
    text = F.col("content")
    fields = F.col("fields")
    is_header = F.col("record_no") == 0

    def raise_malformed(reason: str) -> Column:
        return F.raise_error(
            F.format_string(
                "malformed CSV in %s, line %d: %s", "file", "first_line", F.lit(reason)
            )
        )

    def unquote_field(index: int) -> Column:
        raw = F.get(fields, index)
        unquoted = F.replace(
            F.substring(raw, F.lit(2), F.length(raw) - 2),
            F.lit(2 * QUOTE),
            F.lit(QUOTE),
        )
        return F.when(raw.startswith(QUOTE), unquoted).when(raw != "", raw)

    def cast_field(value: Column, field: StructField) -> Column:
        if field.dataType == StringType():
            return value.alias(field.name)
        cast_error = raise_malformed(
            f"{field.name} is not of type {field.dataType.simpleString()}"
        )
        return F.when(
            value != "", F.coalesce(value.try_cast(field.dataType), cast_error)
        ).alias(field.name)

    values = [unquote_field(index) for index in range(len(schema))]
    header = sep.join(schema.names)
    record = (
        F.when(~F.col("whole"), None)
        .when(
            F.array_join(fields, sep) != text,
            raise_malformed("a misplaced quote or carriage return"),
        )
        .when(
            F.size(fields) != len(schema), raise_malformed(f"not {len(schema)} fields")
        )
        .when(
            is_header & (F.lower(F.concat_ws(sep, *values)) != header.lower()),
            raise_malformed(f"the header is not {header}"),
        )
        .when(~is_header, F.struct(*map(cast_field, values, schema)))
    )
    trimmed_df = fragments_df.withColumn(
        "content", F.regexp_replace("text", r"\r\z", "")
    )
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(sep)),
        F.lit(rf"\G({_field_pattern(sep)}){_escape_separator(sep)}"),
    )
    return with_columns_evaluated_once(trimmed_df, fields=raw_fields).select(
        "file",
        "record_no",
        "first_line",
        record.alias("record"),
        F.when(~F.col("whole"), F.col("text")).alias("text"),
    )


def _materialize_records(
    workspace: Workspace,
    paths: Sequence[str],
    schema: StructType,
    sep: str,
    attempts_left: int = MAX_SCAN_ATTEMPTS,
) -> DataFrame:
    """Parse the files and save the result, retrying both scans if their splits differ.

    Split sizes depend on the number of cores, so they can change if executors are added or removed between scans.
    """
    try:
        return workspace.save(
            "records",
            _parse_records(
                _pieces(_scan_lines(workspace.spark, paths, sep)), schema, sep
            ),
        )
    except (Py4JJavaError, PySparkException) as error:
        if attempts_left == 1 or SPLIT_MISMATCH_MESSAGE not in str(error):
            raise
        return _materialize_records(workspace, paths, schema, sep, attempts_left - 1)


def read_records(
    spark: SparkSession, paths: Sequence[str], schema: StructType, sep: str = ","
) -> DataFrame:
    """Read CSV files with a header into a `record` struct, with its `file` and 1-based `record_no` and `first_line`.

    Records end in LF or CRLF, in any mix, and blank lines between them are skipped. An empty field is null and `""`
    is the empty string. Parsing is eager and writes to shared storage. An unclosed or misplaced quote, a wrong
    number of fields, a value that cannot be cast, or a header that does not match the schema raises an error.
    """
    workspace = Workspace(spark)
    parsed_df = _materialize_records(workspace, paths, schema, sep)
    fragments_df = parsed_df.where(F.col("text").isNotNull())
    if not fragments_df.isEmpty():
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("first_line", "text")))["text"], "\n"
        )
        reassembled_df = fragments_df.groupBy("file", "record_no").agg(
            F.min("first_line").alias("first_line"),
            text.alias("text"),
            F.lit(True).alias("whole"),
        )
        parsed_df = parsed_df.union(
            workspace.save(
                "crossing_records", _parse_records(reassembled_df, schema, sep)
            )
        )
    return parsed_df.where(F.col("text").isNull() & (F.col("record_no") > 0)).drop(
        "text"
    )
