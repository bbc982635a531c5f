"""Strict, vectorized parsing of one chunk of CSV text within a task.

A record is valid if its quotes only enclose entire fields or are doubled inside them, its field
count matches the header, and every field fits its column's type. After a valid record, parsing
continues from its end. For an invalid record only the first line is rejected, and parsing resumes
on the next line.

A line with an odd number of quotes (an "odd line") enters or leaves a quoted field. A record is
therefore either one even line or spans from one odd line to the next, and its validity does not
depend on the preceding text. This allows all candidate records to be validated at once, before
resolving which of them the parser actually reaches.
"""

import re
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.functions.values import NUMBER_PATTERN, INTEGER_PATTERN
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.csv_rows import NULL_TOKENS

register_pickle_by_value(__name__)

# Field kinds, narrowest first. Each fits a column of the same or a wider kind; nulls fit any.
WHOLE, NUMBER, TEXT = range(3)

RECORD_SCHEMA = (
    "struct<reason: string, column_name: string, line: string, fields: array<string>>"
)

_REJECTION_REASONS = [None, "quote", "width", "type"]
_SOUND, _BAD_QUOTE, _BAD_WIDTH, _BAD_TYPE = range(len(_REJECTION_REASONS))
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_SHORT_RUN = 3
_IS_SPECIAL_BYTE = np.isin(np.arange(256), [_QUOTE, _COMMA, _CR, _LF])


class TextChunk:
    """A chunk of complete lines. Line n is `data[starts[n]:ends[n]]`; `odd` indexes odd lines."""

    def __init__(self, text: bytes) -> None:
        padded = b"".join([b"\n", text, b"" if text.endswith(b"\n") else b"\n"])
        self.data = np.frombuffer(padded, dtype=np.uint8)
        special_offsets = np.flatnonzero(
            np.frombuffer(padded.translate(_IS_SPECIAL_BYTE), dtype=bool)
        )
        is_quote, is_comma = self.data[special_offsets] == [[_QUOTE], [_COMMA]]
        self._quotes = special_offsets[is_quote]
        self._commas = special_offsets[is_comma]
        line_breaks = special_offsets[~(is_quote | is_comma)]
        ends_crlf = (self.data[line_breaks] == _LF) & (
            self.data[line_breaks - 1] == _CR
        )
        self.starts = line_breaks[~np.roll(ends_crlf, -1)] + 1
        self.ends = line_breaks[~ends_crlf][1:]
        self._quotes_before = np.searchsorted(self._quotes, self.starts)
        self.odd = np.flatnonzero(np.diff(self._quotes_before) % 2)

    def read(self, names: list[str], kinds: bytes) -> tuple[np.ndarray, pa.Array]:
        """Return the 0-based line and `RECORD_SCHEMA` struct per valid record or rejected line."""
        reasons, invalid_columns, fields = self._judge(kinds)
        in_record = _compute_in_record_mask(False, reasons[self.odd] == _SOUND)
        is_continuation = in_record[
            np.searchsorted(self.odd, np.arange(len(self.ends)))
        ]
        line_indices = np.flatnonzero(~is_continuation & (self.ends > self.starts[:-1]))
        reasons = reasons[line_indices]
        invalid_columns = invalid_columns[line_indices]
        columns = {
            "reason": pa.array(_REJECTION_REASONS).take(reasons),
            "column_name": pa.array(names).take(
                pa.array(invalid_columns, mask=reasons != _BAD_TYPE)
            ),
            "line": self._cut(
                self.starts[line_indices], self.ends[line_indices], reasons == _SOUND
            ),
            "fields": fields.take(pa.array(line_indices, mask=reasons != _SOUND)),
        }
        return line_indices, pa.StructArray.from_arrays(columns.values(), columns)

    def last_odd_line_reached(self, kinds: bytes) -> tuple[bool, bool]:
        """Return whether the parser reaches the last odd line at a record boundary.

        The two results are for parsing from the chunk's start and from after its first odd line.
        """
        # Only the run of valid records just before that line matters, and it is nearly always short.
        for start_line in dict.fromkeys([self.odd[-_SHORT_RUN:][0], self.odd[0]]):
            tail = TextChunk(self.data[self.starts[start_line] :].tobytes())
            is_valid = tail._judge(kinds)[0][tail.odd[:-1]] == _SOUND
            if not is_valid.all():
                break
        return (
            not _compute_in_record_mask(False, is_valid)[-1],
            not _compute_in_record_mask(True, is_valid)[-1],
        )

    def records(
        self, parity: int, width: int | None
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize the records that start after an even (0) or odd (1) number of quotes.

        These never overlap. Returns the start lines of correctly quoted records, the subset with
        `width` fields, and that subset's flattened fields. `width` defaults to the widest record.
        """
        boundaries = np.flatnonzero(self._quotes_before % 2 == parity)
        is_opening = np.arange(len(self._quotes)) % 2 == parity
        # The byte on a quote's outer side must be a comma, a line ending or another quote.
        invalid_quotes = self._quotes[
            ~_IS_SPECIAL_BYTE[self.data[self._quotes + np.where(is_opening, -1, 1)]]
        ]
        has_valid_quotes = (
            np.diff(np.searchsorted(invalid_quotes, self.starts[boundaries])) == 0
        )

        commas = self._commas[np.searchsorted(self._quotes, self._commas) % 2 == parity]
        commas_before = np.searchsorted(commas, self.starts[boundaries])
        widths = np.diff(commas_before) + 1
        width = width or widths.max(initial=1)
        valid_indices = np.flatnonzero(has_valid_quotes & (widths == width))

        delimiters = commas[commas_before[valid_indices, None] + np.arange(width - 1)]
        starts = np.column_stack(
            [self.starts[boundaries[valid_indices]], delimiters + 1]
        ).ravel()
        ends = np.column_stack(
            [delimiters, self.ends[boundaries[valid_indices + 1] - 1]]
        ).ravel()
        is_quoted = self.data[starts] == _QUOTE
        fields = self._cut(starts + is_quoted, ends - is_quoted, None)
        if len(self._quotes):
            fields = pc.replace_substring(fields, '""', '"')
        return boundaries[:-1][has_valid_quotes], boundaries[valid_indices], fields

    def _judge(self, kinds: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Validate the candidate record at each line; return its reason, invalid column and fields."""
        reasons = np.full(len(self.ends), _BAD_QUOTE)
        invalid_columns, record_indices = np.full((2, len(reasons)), -1)
        record_arrays, width = [], len(kinds)
        for parity in range(2 if len(self.odd) else 1):
            valid_quote_lines, start_lines, fields = self.records(parity, width)
            for col_index in reversed(
                [i for i, kind in enumerate(kinds) if kind != TEXT]
            ):
                invalid_columns[
                    start_lines[
                        infer_field_kinds(fields[col_index::width]) > kinds[col_index]
                    ]
                ] = col_index
            reasons[valid_quote_lines] = _BAD_WIDTH
            reasons[start_lines] = np.where(
                invalid_columns[start_lines] < 0, _SOUND, _BAD_TYPE
            )
            record_indices[start_lines] = sum(map(len, record_arrays)) + np.arange(
                len(start_lines)
            )
            record_arrays.append(
                pa.ListArray.from_arrays(
                    np.arange(len(start_lines) + 1) * width, fields
                )
            )
        # An odd line rejected on its own has an unmatched quote, whatever invalidated its record.
        reasons[self.odd[reasons[self.odd] != _SOUND]] = _BAD_QUOTE
        return (
            reasons,
            invalid_columns,
            pa.concat_arrays(record_arrays).take(
                pa.array(record_indices, mask=record_indices < 0)
            ),
        )

    def _cut(
        self, starts: np.ndarray, ends: np.ndarray, null_mask: np.ndarray | None
    ) -> pa.Array:
        """Extract ascending byte ranges as strings, via a view over the ranges and their gaps."""
        offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return with_gaps.take(pa.array(np.arange(1, len(with_gaps), 2), mask=null_mask))


def infer_field_kinds(fields: pa.Array) -> np.ndarray:
    """Return the narrowest kind of each field. Integers beyond 64 bits are classed as `NUMBER`."""

    def matches_pattern(pattern: str) -> np.ndarray:
        # Arrow's regex engine (RE2) never backtracks, so it has no possessive quantifiers.
        re2_pattern = re.sub(r"(?<=[*+])\+", "", pattern)
        return np.asarray(pc.match_substring_regex(fields, rf"\A(?:{re2_pattern})\z"))

    is_integer = matches_pattern(INTEGER_PATTERN)
    for i in np.flatnonzero(is_integer & (np.asarray(pc.binary_length(fields)) > 18)):
        is_integer[i] = -(2**63) <= Decimal(fields[i].as_py()) < 2**63
    is_missing = np.asarray(pc.is_in(fields, pa.array(NULL_TOKENS)))
    return np.select(
        [is_integer | is_missing, matches_pattern(NUMBER_PATTERN)],
        [WHOLE, NUMBER],
        TEXT,
    ).astype(np.uint8)


def _compute_in_record_mask(starts_in_record: bool, is_valid: np.ndarray) -> np.ndarray:
    """Return whether the parser is inside a record before each odd line and after the last one.

    An accepted record consumes the next odd line, so in a run of valid candidates only every
    other one is accepted.
    """
    flags = np.append(starts_in_record, is_valid)
    indices = np.arange(len(flags))
    return (indices - np.maximum.accumulate(np.where(flags, -1, indices))) % 2 == 1
