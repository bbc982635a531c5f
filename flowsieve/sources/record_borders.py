"""Find record boundaries in a quoted CSV file without scanning it sequentially.

Whether a line starts a record or continues a quoted field depends on all preceding text and,
because a quote may never be closed, on the text that follows. However, a chunk of any size has
only two possible start states, and adjacent chunks need little information about it. Each chunk
is therefore summarized independently, and a prefix scan over the summaries moves any split point
inside a valid record to the end of that record. Spark does this across the blocks of a large
file, and each task repeats it across the chunks of its block, so an unclosed quote never requires
buffering the remaining text.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from flowsieve.session import register_pickle_by_value
from flowsieve.sources.csv_syntax import TEXT, TextChunk, infer_field_kinds
from flowsieve.sources.file_blocks import count_lines

register_pickle_by_value(__name__)

SUMMARY_SCHEMA = (
    "n_bytes long, n_lines long, head_bytes long, head_lines long, head binary, tail binary, "
    "tail_if_closed binary"
)


class Summary(NamedTuple):
    """The size of a chunk and the partial records at its start and end.

    A partial record is encoded as its field kinds, or None if no valid record is possible.
    `head` continues an open record through the first line with an odd quote count. `head_bytes`
    and `head_lines` give its length, or 0 if there is no such line. `tail` is the record left open
    at the end of the chunk; `tail_if_closed` applies instead if the head completes a valid record.
    """

    n_bytes: int = 0
    n_lines: int = 0
    head_bytes: int = 0
    head_lines: int = 0
    head: bytes | None = bytes([TEXT])
    tail: bytes | None = None
    tail_if_closed: bytes | None = None

    def closes(self, open_record: bytes | None, column_kinds: bytes) -> bool:
        """Return whether the head completes `open_record` as a valid record."""
        record = _merge_partial_records(open_record, self.head, column_kinds) or b""
        matches_schema = len(record) == len(column_kinds) and all(
            a <= b for a, b in zip(record, column_kinds)
        )
        return matches_schema and self.head_lines > 0

    def leaves(self, open_record: bytes | None, column_kinds: bytes) -> bytes | None:
        """Return the record open at the end of the chunk, given the one open at its start."""
        if not self.head_lines:
            return _merge_partial_records(open_record, self.head, column_kinds)
        return (
            self.tail_if_closed if self.closes(open_record, column_kinds) else self.tail
        )

    def then(self, other: "Summary", column_kinds: bytes) -> "Summary":
        """Merge this summary with that of the next chunk."""
        size = self.n_bytes + other.n_bytes, self.n_lines + other.n_lines
        if self.head_lines:
            tails = other.leaves(self.tail, column_kinds), other.leaves(
                self.tail_if_closed, column_kinds
            )
            return Summary(*size, self.head_bytes, self.head_lines, self.head, *tails)
        head = _merge_partial_records(self.head, other.head, column_kinds)
        if not other.head_lines:
            return Summary(*size, head=head)
        head_size = self.n_bytes + other.head_bytes, self.n_lines + other.head_lines
        return Summary(*size, *head_size, head, other.tail, other.tail_if_closed)


def summarize_chunk(text: bytes, column_kinds: bytes) -> Summary:
    """Summarize a chunk of complete lines, given the file's column kinds."""
    if b'"' not in text:
        return Summary(len(text), count_lines(text))
    chunk = TextChunk(text)
    size = len(text), len(chunk.ends)
    if not len(chunk.odd):
        return Summary(*size, head=_fields(b'"\n' + text + b'"', column_kinds))

    head_lines = int(chunk.odd[0]) + 1
    head_text = text[: chunk.starts[head_lines] - 1]
    tail_text = text[chunk.starts[chunk.odd[-1]] - 1 :]
    tail = _fields(tail_text + b'\n"', column_kinds)
    tail_reached = chunk.last_odd_line_reached(column_kinds) if tail else (False, False)
    tails = (tail if is_reached else None for is_reached in tail_reached)
    return Summary(
        *size,
        len(head_text),
        head_lines,
        _fields(b'"\n' + head_text, column_kinds),
        *tails
    )


def find_record_boundaries(
    summaries: Iterable[Summary], column_kinds: bytes
) -> Iterator[tuple[int, int]]:
    """Yield byte and line offsets of a record boundary per chunk that has one, then the totals.

    The chunks must be contiguous, and the first must start at a record boundary.
    """
    n_bytes = 0
    n_lines = 0
    open_record = None
    pending_boundaries = []
    for summary in summaries:
        pending_boundaries.append((n_bytes, n_lines))
        if summary.closes(open_record, column_kinds):
            pending_boundaries = [
                (n_bytes + summary.head_bytes, n_lines + summary.head_lines)
            ]
        if summary.head_lines:
            yield from pending_boundaries
            pending_boundaries = []
        open_record = summary.leaves(open_record, column_kinds)
        n_bytes = n_bytes + summary.n_bytes
        n_lines = n_lines + summary.n_lines
    yield from [*pending_boundaries, (n_bytes, n_lines)]


def _fields(record: bytes, column_kinds: bytes) -> bytes | None:
    """Infer the field kinds of a partial record whose quotes were balanced at the split points."""
    *_, fields = TextChunk(record).records(0, None)
    return (
        infer_field_kinds(fields).tobytes()
        if 0 < len(fields) <= len(column_kinds)
        else None
    )


def _merge_partial_records(
    first: bytes | None, second: bytes | None, column_kinds: bytes
) -> bytes | None:
    """Merge two partial records, counting the field that spans the split only once."""
    if first and second and len(first) + len(second) - 1 <= len(column_kinds):
        return first + second[1:]
    return None
