"""Read CSV files into a typed DataFrame, with quoted fields, compression and per-file headers.

Quoting follows RFC 4180, so a field may contain commas, doubled quotes and line breaks, and has no
length limit. Column names and undeclared types are inferred from the files. Invalid UTF-8 is
replaced with U+FFFD. Large uncompressed files are split across tasks, regardless of quoting.

Every non-empty line is part of a header, part of a loaded record, or rejected with a reason:

- `quote`: it has a stray quote inside a field, or opens a quote that yields no valid record.
- `width`: its field count differs from the header's.
- `type`: a field does not match its declared type; `column_name` is the leftmost such column.
- `unreadable`: its file cannot be fully decompressed. A single row at line 1 represents the file.

Parsing resumes on the line after a rejected one, so a malformed record does not affect the others.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from flowsieve.functions.columns import quoted
from flowsieve.functions.values import NUMBER_PATTERN, INTEGER_PATTERN, matches
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.csv_lines import ParsedChunk, read_blocks
from flowsieve.sources.csv_rows import NULL_TOKENS
from flowsieve.sources.csv_syntax import NUMBER, RECORD_SCHEMA, TEXT, WHOLE, TextChunk
from flowsieve.sources.file_blocks import (
    BYTE_ORDER_MARK,
    Block,
    CorruptFileError,
    sanitize_utf8,
    count_lines,
)
from flowsieve.sources.raw_folder import RawFolder, inspect_blocks
from flowsieve.sources.record_borders import (
    SUMMARY_SCHEMA,
    Summary,
    find_record_boundaries,
    summarize_chunk,
)

register_pickle_by_value(__name__)

MAX_COLUMNS = 10_000

_SPARK_TYPES = {WHOLE: LongType(), NUMBER: DoubleType(), TEXT: StringType()}
_FIELD = rb'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_LINE_END = rb"(?:\r\n?|\n|\Z)"
_VALID_HEADER = re.compile(rb"(%s(?:,%s)*+)%s" % (_FIELD, _FIELD, _LINE_END))
_ANY_LINE = re.compile(rb"([^\r\n]*+)" + _LINE_END)
# A header quote that is still open after this many bytes is treated as unclosed.
_MAX_UNCLOSED_HEADER_BYTES = 1 << 20


class _Header(NamedTuple):
    """A file's header record: column `names`, their `kinds`, and its size in bytes and lines."""

    names: list[str]
    kinds: bytes
    n_bytes: int
    n_lines: int
    broken_line: str | None


def read_records(
    folder: RawFolder, declared_schema: StructType = StructType()
) -> DataFrame:
    """Read each record's `fields`, its starting `line_no`, and the `names` in its file's header.

    Rejected lines have `reason`, `column_name` and `line` instead of fields; headers have neither.
    Duplicate column names are suffixed with `.1`, `.2`, ... A header with malformed quoting is also
    rejected, but is still split on commas to obtain the column names.
    """
    kinds = _get_declared_kinds(declared_schema)
    blocks = folder.blocks(partial(_align_blocks_to_records, kinds))
    records = read_blocks(
        blocks,
        partial(_records, kinds),
        "names array<string>",
        f"record {RECORD_SCHEMA}",
    )
    return records.select("*", "record.*").drop("record")


def infer_schema(
    records: DataFrame,
    max_columns: int = MAX_COLUMNS,
    declared_schema: StructType = StructType(),
) -> StructType:
    """Infer a schema covering the columns of all headers, ordered by average position.

    Each column gets the narrowest of `bigint`, `double` or `string` that fits its non-missing
    values. Integers beyond 64 bits stay strings to preserve precision. Columns in `declared_schema`
    keep their declared types, and come last if no file has them. Exceeding `max_columns` raises
    `ValueError`, as it suggests that the files do not belong to the same table.
    """
    field = F.col("col.fields")
    integer_kind = F.nvl2(field.try_cast("long"), F.lit(WHOLE), F.lit(TEXT))
    kind = (
        F.when(field.isNull() | field.isin(*NULL_TOKENS), None)
        .when(matches(field, INTEGER_PATTERN), integer_kind)
        .when(matches(field, NUMBER_PATTERN), NUMBER)
        .otherwise(TEXT)
    )
    columns = (
        records.withColumn("fields", F.coalesce("fields", F.array()))
        .select(F.posexplode(F.arrays_zip("names", "fields")))
        .groupBy(F.col("col.names").alias("name"))
        .agg(
            F.coalesce(F.max(kind), F.lit(TEXT)).alias("kind"),
            F.avg("pos").alias("position"),
        )
        .orderBy("position", "name")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(f"the headers name more than {max_columns} columns")
    schema = StructType()
    for name, kind in (
        {c.name: c.kind for c in columns} | _get_declared_kinds(declared_schema)
    ).items():
        schema.add(name, _SPARK_TYPES[kind])
    return schema


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast each record to `schema` using its own header, in the output format of `parse_lines`.

    Columns missing from a file are null. A name that collides with a metadata column, such as
    `line` or `file_name`, gets a trailing underscore.
    """
    expected_names = F.lit(schema.names).cast("array<string>")
    fields_by_name = F.transform(
        expected_names,
        lambda name: F.get("fields", (F.array_position("names", name) - 1).cast("int")),
    )
    ordered_fields = F.when(
        F.col("names") == expected_names, F.col("fields")
    ).otherwise(fields_by_name)
    values = F.transform(
        ordered_fields, lambda field: F.when(~field.isin(*NULL_TOKENS), field)
    )
    aligned_df = (
        records.filter("fields IS NOT NULL OR reason IS NOT NULL")
        .withColumn("outcome", values)
        .drop("names", "fields")
    )
    return aligned_df.selectExpr(
        *aligned_df.columns[:-1],
        *(
            f"CAST(outcome[{i}] AS {schema[i].dataType.simpleString()}) AS {quoted(name)}"
            for i, name in enumerate(
                _make_unique_names(schema.names, aligned_df.columns)
            )
        ),
    )


def _get_declared_kinds(schema: StructType) -> dict[str, int]:
    kind_by_type = {data_type: kind for kind, data_type in _SPARK_TYPES.items()}
    if unsupported := [
        field.name for field in schema if field.dataType not in kind_by_type
    ]:
        raise ValueError(f"{unsupported} must be declared as bigint, double or string")
    return {field.name: kind_by_type[field.dataType] for field in schema}


def _make_unique_names(names: list[str], reserved: list[str]) -> Iterator[str]:
    """Append underscores until each name is unique, ignoring case as Spark does."""
    seen = {"", *map(str.lower, reserved)}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        yield name


def _align_blocks_to_records(declared: Mapping[str, int], cuts: DataFrame) -> DataFrame:
    """Summarize blocks in parallel, then scan each file's block summaries for record boundaries."""

    def summarize_block(block: Block) -> tuple:
        header = _read_header(block, declared)
        kinds = header.kinds
        texts = replace(block, skipped=header.n_bytes).texts()
        summary = reduce(
            lambda acc, text: acc.then(summarize_chunk(text, kinds), kinds),
            texts,
            Summary(),
        )
        return header.n_bytes, header.n_lines, kinds, *summary

    def align_file_blocks(blocks: pa.Table) -> pa.Table:
        rows = blocks.sort_by("start").to_pylist()
        summaries = (Summary(*(row[name] for name in Summary._fields)) for row in rows)
        boundaries = np.unique(
            list(find_record_boundaries(summaries, rows[0]["kinds"])), axis=0
        )[1:-1]
        starts, lines_before = (
            boundaries + [rows[0]["header_bytes"], rows[0]["header_lines"]]
        ).T
        block_ranges = {
            "start": [0, *starts],
            "end": pa.array([*starts, None], pa.int64()),
            "lines_before": [0, *lines_before],
        }
        return pa.table({"uri": [rows[0]["uri"]] * (len(starts) + 1)} | block_ranges)

    summary_schema = (
        f"header_bytes long, header_lines long, kinds binary, {SUMMARY_SCHEMA}"
    )
    output_schema = "uri string, start long, end long, lines_before long"
    return (
        inspect_blocks(cuts, summarize_block, summary_schema)
        .groupBy("uri")
        .applyInArrow(align_file_blocks, output_schema)
    )


def _records(declared: Mapping[str, int], block: Block) -> Iterator[ParsedChunk]:
    """Parse a block that is aligned to record boundaries, yielding chunks of bounded size."""
    try:
        header = _read_header(block, declared)
        body = replace(block, skipped=header.n_bytes)
        summaries = (summarize_chunk(text, header.kinds) for text in body.texts())
        bytes_before, lines_before = np.unique(
            list(find_record_boundaries(summaries, header.kinds)), axis=0
        ).T
    except CorruptFileError:
        yield [], [1], [{"reason": "unreadable"}]
        return
    if block.start == 0 and header.names:
        reason = header.broken_line and "quote"
        yield header.names, [header.n_lines], [
            {"reason": reason, "line": header.broken_line}
        ]
        lines_before += header.n_lines
    for line_offset, text in zip(
        lines_before, body.content(np.diff(bytes_before).tolist())
    ):
        line_indices, records = TextChunk(sanitize_utf8(text)).read(
            header.names, header.kinds
        )
        yield header.names, line_offset + line_indices + 1, records


def _read_header(block: Block, declared: Mapping[str, int]) -> _Header:
    """Read the file's first record, skipping leading empty lines. An empty file has no names."""
    prefix = text = b""
    for chunk in block.opening():
        prefix += chunk
        text = prefix.removeprefix(BYTE_ORDER_MARK).lstrip(b"\r\n")
        if text and (
            _VALID_HEADER.match(text) or len(text) > _MAX_UNCLOSED_HEADER_BYTES
        ):
            break
    valid_match = _VALID_HEADER.match(text)
    header_match = valid_match or _ANY_LINE.match(text)
    line = header_match[1].decode(errors="replace")
    kind_by_name = {}
    if valid_match:
        fields = (
            TextChunk(line.encode()).records(0, None)[-1].to_pylist() if line else []
        )
    else:
        fields = [field.strip('"') for field in line.split(",")]
    for name in fields:
        candidates = (f"{name}.{n}" if n else name for n in range(len(fields) + 1))
        unique_name = next(
            candidate for candidate in candidates if candidate not in kind_by_name
        )
        kind_by_name[unique_name] = declared.get(unique_name, TEXT)
    consumed = prefix[: len(prefix) - len(text) + header_match.end()]
    size = len(consumed), count_lines(consumed)
    return _Header(
        list(kind_by_name),
        bytes(kind_by_name.values()),
        *size,
        None if valid_match else line,
    )
