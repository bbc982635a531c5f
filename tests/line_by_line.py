"""A slow, line-by-line reference CSV parser used to validate the production parser."""

import re

from flowsieve.sources.csv_rows import NULL_TOKENS

_LINE = re.compile(r"([^\r\n]*)(?:\r\n|\r|\n|\Z)")
_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|([^",\r\n]*))(,|\r\n|\r|\n|\Z)')


def reference_parse_csv(text, integer_flags, first_line=1):
    """Parse headerless CSV text into (line number, parsed fields or rejected line) pairs."""
    records, offset, line_no = [], 0, first_line
    while offset < len(text):
        line = _LINE.match(text, offset)
        fields, end = _parse_record_at(text, offset)
        is_valid = len(fields) == len(integer_flags) and all(
            _is_integer_or_null(field)
            for field, is_int in zip(fields, integer_flags)
            if is_int
        )
        if line[1]:
            records.append((line_no, fields if is_valid else line[1]))
        end = end if is_valid else line.end()
        line_no += len(re.findall(r"\r\n|\r|\n", text[offset:end]))
        offset = end
    return records


def _parse_record_at(text, offset):
    fields = []
    while field := _FIELD.match(text, offset):
        fields.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        offset = field.end()
        if field[3] != ",":
            return fields, offset
    return [], offset


def _is_integer_or_null(field):
    if re.fullmatch(r" *[+-]?[0-9]+ *", field):
        return -(2**63) <= int(field) < 2**63
    return field in NULL_TOKENS
