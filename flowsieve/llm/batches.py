"""Vectorized helpers for word tokenization, hashing and minimizers over batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 2 << 20

# Lookup tables flagging word bytes. Separators are ASCII, so UTF-8 sequences are never split.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NON_ASCII_SEPARATOR_MASK = bytes(
    byte > 127 or chr(byte).isalnum() for byte in range(256)
)

_ROW_BYTES = 256
_SHORT_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most `max_bytes` of text plus one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
        _, starts, counts = np.unique(
            offsets // max_bytes, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mixer to 64-bit values."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    values ^= values >> 29
    values *= _HASH_MULTIPLIER
    values ^= values >> 32
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts with batch-wide word indices. Null texts have no words.

    Word i is `data[starts[i]:ends[i]]`, and text t has the words `first[t]` to `first[t + 1] - 1`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_mask: bytes = NON_WHITESPACE_MASK,
        lower: bool = False,
    ) -> "Words":
        """Tokenize texts into runs of bytes flagged by `word_mask`; `lower` lowercases A-Z only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Trailing padding lets `hashes` read eight bytes from any offset within a word.
        data = b" ".join([b"", *encoded, b" " * 8])
        in_word = np.frombuffer(data.translate(word_mask), dtype=bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        first = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        return cls(data.lower() if lower else data, starts, ends, first)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map batch-wide word indices to row indices and word positions within those rows."""
        rows = np.searchsorted(self.first, word_indices, side="right") - 1
        return rows, (word_indices - self.first[rows]).astype(np.int32)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words with indices in `[start, end)`."""
        bounds = zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())
        return [self.data[low:high] for low, high in bounds]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, based only on its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = scramble(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = scramble(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values in O(log width) passes."""
    if width == 1:
        return hashes
    count = max(len(hashes) - width + 1, 0)
    prefix_width = width - 1 if width % 2 else width // 2
    prefixes = ngram_hashes(hashes, prefix_width)
    suffixes = hashes if width % 2 else prefixes
    return scramble(
        prefixes[:count] * _HASH_MULTIPLIER
        + suffixes[prefix_width : prefix_width + count]
    )


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` values, taking the first on ties.

    The low bits of each value are ignored and reused to track its offset within the window.
    """
    offset_mask = np.uint64((1 << width.bit_length()) - 1)
    minima, covered = values & ~offset_mask, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:] + np.uint64(step))
        covered += step
    return np.arange(len(minima)) + (minima & offset_mask).astype(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
