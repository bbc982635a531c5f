"""Latent semantic analysis (LSA): low-dimensional embeddings of the documents in a corpus.

Each text is counted into several feature groups: hashed words, byte-class bigrams, word repeat
distances, n-gram frequencies and line lengths. Each group is L1-normalized and square-rooted, so
that neither text length nor any single group dominates. A single pass sums the outer products of
these term vectors over all documents; the leading eigenvectors of their covariance, weighted by
inverse document frequency (IDF), span the latent space.

Term vectors, components and embeddings are quantized to integers. Their sums and products are
therefore exact, and do not depend on how documents are partitioned into tasks and batches.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.llm.batches import Words, split_batches, ngram_hashes, scramble
from flowsieve.llm.matrices import matrix_rows, sum_matrices
from flowsieve.session import get_input_bytes, register_pickle_by_value

register_pickle_by_value(__name__)

# L2 norm of a quantized embedding. Dot products stay below 2**24 and so are exact in float32.
QUANTIZATION_SCALE = 4000

# Byte classes for the bigram features. All unlisted bytes share one additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"`",
    "()[]{}",
    "-_",
    "|/\\",
    "<>=+",
    "#*$%&@^~",
    "".join(map(chr, range(128, 256))),
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_KINDS = len(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 512
_MAGNITUDES = 16
NUM_TERMS = _WORD_BUCKETS + _KINDS**2 + 3 * _MAGNITUDES

_PHRASE_WORDS = 3
_TERM_SCALE, _DIRECTION_SCALE = 255, 1 << 16
_SUMMED_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the mean term vector (`centre`) and component columns (`directions`)."""

    centre: np.ndarray
    directions: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return an embedding with L2 norm `QUANTIZATION_SCALE` for each text.

        Texts with no words or a zero projection get a zero vector.
        """
        terms = term_vectors(texts)
        vectors = (
            (terms - self.centre) @ self.directions * terms.any(axis=1, keepdims=True)
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(vectors * QUANTIZATION_SCALE / np.maximum(norms, 1)).astype(
            np.int16
        )


def fit_latent_space(docs: DataFrame, dimensions: int) -> LatentSpace:
    """Fit the latent space on all documents that contain words, without shuffling any text."""
    if not 0 < dimensions <= NUM_TERMS:
        raise ValueError(f"a latent space has from 1 to {NUM_TERMS} dimensions")
    # Every task emits a full matrix, so coalesce to avoid many small partitions.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select("text").coalesce(
        max(parallelism, get_input_bytes(docs) // _SUMMED_BYTES_PER_TASK)
    )
    moments = sum_matrices(texts, _compute_moments, (NUM_TERMS + 3, NUM_TERMS)).astype(
        np.float64
    )
    gram_matrix, (sums, doc_freqs, n_docs) = moments[:NUM_TERMS], moments[NUM_TERMS:]

    n_docs = np.maximum(n_docs, 1)
    mean = sums / n_docs
    idf = 1 + np.log((1 + n_docs) / (1 + doc_freqs))
    covariance = (gram_matrix / n_docs - np.outer(mean, mean)) * np.outer(idf, idf)
    components = np.linalg.eigh(covariance).eigenvectors[:, -dimensions:] * idf[:, None]
    return LatentSpace(np.rint(mean), np.rint(components * _DIRECTION_SCALE))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return a row of `NUM_TERMS` quantized features per text, all zero if it has no words."""
    words = Words.of(texts)
    hashes = Words(words.data.lower(), words.starts, words.ends, words.first).hashes()
    row_ids = np.repeat(np.arange(len(texts)), words.counts)

    def build_histograms(
        row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            row_ids * n_bins + bin_ids, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    def build_log2_histograms(row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return build_histograms(
            row_ids, np.minimum(np.frexp(values)[1], _MAGNITUDES - 1), _MAGNITUDES
        )

    starts = words.window_starts(_PHRASE_WORDS)
    ngram_keys = _salt_hashes_by_row(
        ngram_hashes(hashes, _PHRASE_WORDS)[starts], row_ids[starts]
    )
    feature_groups = [
        build_histograms(
            row_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        _count_byte_bigrams(words),
        build_log2_histograms(
            row_ids, _repeat_distances(_salt_hashes_by_row(hashes, row_ids))
        ),
        build_log2_histograms(row_ids[starts], _occurrence_counts(ngram_keys)),
        build_log2_histograms(row_ids, _line_lengths(words)),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in feature_groups
    ]
    return np.rint(np.sqrt(np.hstack(frequencies)) * _TERM_SCALE)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix, then rows of term sums, document frequencies and document count."""
    moments = np.zeros((NUM_TERMS + 3, NUM_TERMS), dtype=np.int64)
    for batch in split_batches(batches):
        terms = term_vectors(batch["text"])
        n_docs = np.full(NUM_TERMS, terms.any(axis=1).sum())
        batch_moments = [
            terms.T @ terms,
            terms.sum(axis=0),
            np.count_nonzero(terms, axis=0),
            n_docs,
        ]
        moments += np.vstack(batch_moments).astype(np.int64)
    yield matrix_rows(moments)


def _count_byte_bigrams(words: Words) -> np.ndarray:
    """Count the byte-class bigrams in each text, from its first word to its last."""
    class_ids = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), dtype=np.uint8)
    bigrams = class_ids[:-1] * np.uint8(_KINDS) + class_ids[1:]
    counts = np.zeros((len(words.counts), _KINDS**2), dtype=np.int64)
    for row in np.flatnonzero(words.counts):
        start = words.starts[words.first[row]]
        end = words.ends[words.first[row + 1] - 1]
        counts[row] = np.bincount(bigrams[start - 1 : end], minlength=_KINDS**2)
    return counts


def _salt_hashes_by_row(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they only match within the same text."""
    return hashes + scramble(row_ids.astype(np.uint64))


def _repeat_distances(keys: np.ndarray) -> np.ndarray:
    """Return each key's distance from its previous occurrence, or zero if there is none."""
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(keys), dtype=np.int64)
    distances[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)
    return distances


def _occurrence_counts(keys: np.ndarray) -> np.ndarray:
    """Return the total number of occurrences of the key at each position."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _line_lengths(words: Words) -> np.ndarray:
    """Return, for each word, the number of words in its line."""
    newline_offsets = np.flatnonzero(
        np.frombuffer(words.data, dtype=np.uint8) == ord("\n")
    )
    lengths = np.diff(
        np.sort(np.append(np.searchsorted(words.starts, newline_offsets), words.first))
    )
    return np.repeat(lengths, lengths)
