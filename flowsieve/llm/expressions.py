"""Column expressions for per-row text processing in roughly linear time."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import alias_columns

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
ASCII_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

_SCAN_CHUNK = 64
_COPIES_AT_ONCE = 1 << 16


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def schema_with_doc_id(docs: DataFrame, columns: str) -> StructType:
    """Build a schema from the `doc_id` field of `docs`, followed by the DDL-formatted `columns`."""
    return StructType([docs.schema["doc_id"], *StructType.fromDDL(columns)])


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat rows `count_col` times and drop that column. Explode in chunks to limit array size."""
    starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_AT_ONCE))
    chunk_sizes = F.transform(
        starts, lambda n: F.least(F.col(count_col) - n, F.lit(_COPIES_AT_ONCE))
    )
    copies = F.sequence(F.lit(1), F.col(count_col))
    return (
        df.withColumn(count_col, F.explode(chunk_sizes))
        .withColumn(count_col, F.explode(copies))
        .drop(count_col)
    )


def record(**fields: Column) -> Column:
    """Build a struct from named columns."""
    return F.struct(*alias_columns(**fields))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would inline a plain column into filters and higher-order function bodies,
    re-evaluating it for every reference and every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, exact for any long."""
    return F.call_function("div", value, F.lit(divisor))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITESPACE_CHARS) -> Column:
    """Split text on `separators`, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points that match a regex character class."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def indices(start: Column | int, end: Column) -> Column:
    """Return the integers in `[start, end)`, or an empty array if `end <= start`."""
    start = F.lit(start)
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(
        F.array().cast("array<int>")
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers with `combine` (sum or max).

    Appending to an array copies it, so the values are scanned in short chunks.
    """

    def scan(elements: Column, initial: Column) -> Column:
        return F.aggregate(
            elements,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_chunks(elements: Column) -> Column:
        def get_chunk(start: Column) -> Column:
            end = F.least(start + _SCAN_CHUNK, F.size(elements))
            return F.transform(indices(start, end), lambda i: elements[i])

        return F.transform(
            F.sequence(F.lit(0), F.size(elements), F.lit(_SCAN_CHUNK)), get_chunk
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda c: F.aggregate(c, F.lit(0), lambda acc, x: combine(acc, x))
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        scans = F.zip_with(
            chunks, prefixes, lambda c, prefix: F.slice(scan(c, prefix), 2, _SCAN_CHUNK)
        )
        return F.flatten(scans)

    return bind(bind(values, split_chunks), scan_chunks)


def find_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Find all leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match has its `value`, its `start` and exclusive `end` in the units of `length_fn`, and the
    text `before` and `after` it, up to the adjacent match.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return F.transform(
            running(lengths, operator.add),
            lambda end, i: record(
                start=end - length_fn(matches[i]),
                end=end,
                value=matches[i],
                before=gaps[i],
                after=gaps[i + 1],
            ),
        )

    return bind(
        record(
            found=F.regexp_extract_all(text, pattern, 0), gaps=F.split(text, pattern)
        ),
        lambda parts: add_offsets(parts["found"], parts["gaps"]),
    )


def sweep_spans(spans: Column, rank: Callable[[Column], Column]) -> Column:
    """Pair each `span` with `reached`, the maximum end of all preceding spans (0 for the first).

    Spans are sorted by start, then descending length, then `rank`. A span is therefore contained in
    an earlier one if and only if its end is at most `reached`.
    """

    def add_max_end(ordered: Column) -> Column:
        prev_ends = F.transform(
            ordered, lambda _, i: F.zeroifnull(F.get(ordered, i - 1)["span"]["end"])
        )
        return F.zip_with(
            ordered,
            running(prev_ends, F.greatest),
            lambda s, end: record(span=s["span"], reached=end),
        )

    keyed = F.transform(
        spans,
        lambda s: record(start=s["start"], longest=-s["end"], rank=rank(s), span=s),
    )
    return bind(F.sort_array(keyed), add_max_end)
