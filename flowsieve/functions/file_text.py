"""Column expressions for whole-file text content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FINGERPRINT_DIGITS = 16


def split_lines(content: Column) -> Column:
    """Split text on LF, CRLF or CR line endings, stripping any leading byte-order mark.

    The result always has at least one element. A trailing line ending yields an empty last element.
    """
    text = F.substr(content, content.startswith(_BYTE_ORDER_MARK).cast("int") + 1)
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, "\n")


def first_line(content: Column) -> Column:
    """Return the first element of `split_lines` without splitting the whole text."""
    line = F.substring_index(F.substring_index(content, "\n", 1), "\r", 1)
    return F.substr(line, line.startswith(_BYTE_ORDER_MARK).cast("int") + 1)


def count_lines_after_header(content: Column) -> Column:
    """Count the physical lines after the header without splitting the text."""

    def count_endings(line_ending: str) -> Column:
        removed_bytes = F.octet_length(content) - F.octet_length(
            F.replace(content, F.lit(line_ending))
        )
        return (removed_bytes / len(line_ending)).cast("long")

    trailing_newline = (content.endswith("\n") | content.endswith("\r")).cast("long")
    return (
        count_endings("\n")
        + count_endings("\r")
        - count_endings("\r\n")
        - trailing_newline
    )


def fingerprint(sha256: Column | str) -> Column:
    """Truncate a SHA-256 hex digest for display in reports and manifests."""
    return F.substring(sha256, 1, _FINGERPRINT_DIGITS)
