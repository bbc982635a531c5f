"""Read files in chunks on the executors, using the same code path regardless of file size.

Lines end with LF, CRLF or CR; the final line ending is optional. A leading byte-order mark (BOM) is
stripped. Compression is detected from magic bytes rather than file names. Undecodable data raises
`CorruptFileError`, while storage failures propagate as `OSError` so that Spark retries the task.
"""

import functools
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat, takewhile
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs

from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20

_PEEK_BYTES = 16 << 10
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
# Magic byte patterns for each compression format.
_COMPRESSION_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "bz2": rb"BZh[1-9]1AY&SY",
}


def arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


class CorruptFileError(Exception):
    """The file's contents are corrupt, so retrying the read will not help."""


@dataclass(frozen=True)
class Block:
    """The lines of an open file that begin between byte `start` and `end` (EOF if None).

    Compressed files are not splittable, so all their lines belong to the first block. The first
    `skipped` bytes of the file's content end at a line boundary and are excluded from all blocks.
    """

    file: pa.NativeFile
    start: int = 0
    end: int | None = None
    skipped: int = 0

    @functools.cached_property
    def compression(self) -> str | None:
        """The file's compression format, or None if it is uncompressed."""
        magic_bytes = self.file.read_at(10, 0)
        return next(
            (
                name
                for name, signature in _COMPRESSION_SIGNATURES.items()
                if re.match(signature, magic_bytes)
            ),
            None,
        )

    def content(self, sizes: Iterable[int] | None = None) -> Iterator[bytes]:
        """Yield the block's decompressed bytes in chunks of `sizes` (default `CHUNK_BYTES`)."""
        sizes = repeat(CHUNK_BYTES) if sizes is None else sizes
        if self.compression:
            return self._decompressed(sizes) if self.start == 0 else iter(())
        end = self.file.size() if self.end is None else self._line_start(self.end)
        return self._stored(max(self._line_start(self.start), self.skipped), end, sizes)

    def texts(self, chunk_bytes: int | None = None) -> Iterator[bytes]:
        """Yield the block's decompressed bytes in line-aligned chunks."""
        chunks = self.content(repeat(chunk_bytes or CHUNK_BYTES))
        return align_chunks_to_lines(chunks, self.start == self.skipped == 0)

    def opening(self) -> Iterator[bytes]:
        """Yield small line-aligned chunks from the start of the file, including any BOM."""
        return align_chunks_to_lines(
            Block(self.file).content(repeat(_PEEK_BYTES)), False
        )

    def header(self) -> bytes:
        """Return the file's first line."""
        return (
            next(self.opening(), b"").removeprefix(BYTE_ORDER_MARK) or b"\n"
        ).splitlines()[0]

    def sha256(self) -> str:
        """Return the digest of the entire file's raw bytes, even if compressed or corrupt."""
        digest = hashlib.sha256()
        for chunk in self._stored(0, self.file.size(), repeat(CHUNK_BYTES)):
            digest.update(chunk)
        return digest.hexdigest()

    def _stored(self, start: int, end: int, sizes: Iterable[int]) -> Iterator[bytes]:
        for size in sizes:
            if start >= end:
                return
            yield self.file.read_at(min(size, end - start), start)
            start += size

    def _decompressed(self, sizes: Iterable[int]) -> Iterator[bytes]:
        source = _ErrorTrackingFile(self.file.get_stream(0, self.file.size()))
        try:
            stream = pa.CompressedInputStream(source, self.compression)
            stream.read(self.skipped)
            yield from takewhile(len, map(stream.read, sizes))
        except (OSError, pa.ArrowInvalid) as error:
            if source.failed:
                raise
            raise CorruptFileError(f"{self.compression}: {error}") from error

    def _line_start(self, place: int) -> int:
        """Return the offset of the first line that starts at or after byte offset `place`."""
        if place == 0:
            return 0
        for offset in range(place - 1, self.file.size(), _PEEK_BYTES):
            if match := _LINE_END.search(self.file.read_at(_PEEK_BYTES + 1, offset)):
                return offset + match.end()
        return self.file.size()


class _ErrorTrackingFile(io.RawIOBase):
    """Stream wrapper that tracks storage failures, which Arrow reports just like corrupt data."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream, self.failed = stream, False

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        try:
            return self._stream.read(size)
        except Exception:
            self.failed = True
            raise


def open_blocks(rows: pa.RecordBatch) -> Iterator[Block]:
    """Open one block at a time from each row's `uri` and optional `start` and `end`."""
    resolve_folder = functools.cache(arrow_path)
    for row in rows.to_pylist():
        folder, _, name = unquote(row["uri"]).rpartition("/")
        filesystem, root = resolve_folder(f"{folder}/")
        with filesystem.open_input_file(f"{root.rstrip('/')}/{name}") as file:
            yield Block(file, row.get("start") or 0, row.get("end"))


def count_lines(text: bytes) -> int:
    """Count the lines in one chunk from `Block.texts`."""
    n_line_endings = text.count(b"\n") + text.count(b"\r") - text.count(b"\r\n")
    return n_line_endings + (not text.endswith((b"\n", b"\r")))


def count_valid_lines(texts: Iterable[bytes]) -> int:
    """Count the lines in all of a block's `texts`, raising `CorruptFileError` on invalid UTF-8."""
    n_lines = 0
    for text in texts:
        try:
            text.decode()
        except UnicodeDecodeError as error:
            raise CorruptFileError(f"UTF-8: {error.reason}") from error
        n_lines += count_lines(text)
    return n_lines


def sanitize_utf8(text: bytes) -> bytes:
    """Replace invalid UTF-8 sequences with U+FFFD."""
    try:
        pa.scalar(text).cast(pa.string())
    except pa.ArrowInvalid:
        return text.decode(errors="replace").encode()
    return text


def align_chunks_to_lines(chunks: Iterable[bytes], strip_bom: bool) -> Iterator[bytes]:
    """Re-split chunks at line boundaries, removing a leading BOM if `strip_bom` is set."""
    bom = BYTE_ORDER_MARK if strip_bom else b""
    pending = []
    for chunk in chunks:
        # Buffer a trailing CR, since a CRLF may be split across two chunks.
        if split_offset := max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1:
            yield b"".join([*pending, chunk[:split_offset]]).removeprefix(bom)
            bom, pending = b"", []
        pending.append(chunk[split_offset:])
    if remainder := b"".join(pending):
        yield remainder.removeprefix(bom) or b"\n"
