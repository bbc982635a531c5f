"""MinHash signatures and sequential Bayesian pair pruning (Satuluri and Parthasarathy, 2012).

This code runs within a single task; `near_duplicates` decides which documents each task compares.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowsieve.llm.batches import (
    Words,
    split_batches,
    ngram_hashes,
    lengths_to_offsets,
    run_starts,
    scramble,
)
from flowsieve.llm.memory import lean_task
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = (
    "n_bytes long, n_shingles long, content binary, bands array<long>, signature binary"
)

_HASHES_PER_BATCH = 32
_NUM_HASH_BATCHES = 8
_SHINGLE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 64
_GRID_SIZE = 4000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative budget for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. Half of `miss_probability` bounds the chance that a pair at
    the threshold shares no LSH band of `band_rows` hashes. The other half bounds the posterior
    probability that a pruned pair was similar.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingles and bands cannot be empty")

    @property
    def fraction(self) -> Fraction:
        """The threshold as a rational number, for comparisons without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies `miss_probability`."""
        log_band_miss_prob = math.log1p(-(self.threshold**self.band_rows))
        return math.ceil(math.log(self.miss_probability / 2) / log_band_miss_prob)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each hash batch to avoid pruning.

        Assumes a uniform prior on similarity. Signatures store one byte per MinHash value, so
        different values collide with probability 1/256.
        """
        similarity = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
        p_match = similarity + (1 - similarity) / 256
        min_matches = []
        for n_hashes in range(
            _HASHES_PER_BATCH,
            _HASHES_PER_BATCH * _NUM_HASH_BATCHES + 1,
            _HASHES_PER_BATCH,
        ):
            matches = np.arange(n_hashes + 1)[:, None]
            likelihood = np.exp(
                matches * np.log(p_match) + (n_hashes - matches) * np.log1p(-p_match)
            )
            p_similar = likelihood[:, similarity >= self.threshold].sum(
                1
            ) / likelihood.sum(1)
            min_matches.append(
                int(
                    np.argmax(
                        p_similar >= self.miss_probability / 2 / _NUM_HASH_BATCHES
                    )
                )
            )
        return min_matches


def shingle_hash_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, width)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= width:
            shingles = np.sort(ngrams[start : end - width + 1])
            yield shingles[run_starts(shingles)]
        else:
            short_text_hashes = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                if end > start
                else []
            )
            yield np.array(short_text_hashes, dtype=np.uint64)


@lean_task
def sketch(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its sizes, shingle set digest (`content`), LSH bands and signature.

    Texts with no words get a null digest. Texts shorter than one shingle can only match exactly,
    so they need no bands.
    """
    width = similarity.shingle_words
    n_band_hashes = similarity.bands * similarity.band_rows
    n_signature_hashes = _HASHES_PER_BATCH * _NUM_HASH_BATCHES
    seeds = np.arange(1, max(n_band_hashes, n_signature_hashes) + 1, dtype=np.uint64)
    multipliers = scramble(seeds).astype(np.uint32) | 1

    for batch in split_batches(batches):
        words = Words.of(batch["text"], lower=True)
        minhashes = np.full((len(batch), len(multipliers)), 0xFFFFFFFF, dtype=np.uint32)
        shingle_counts, digests = [], []
        for doc_minhashes, shingles in zip(minhashes, shingle_hash_sets(words, width)):
            shingle_counts.append(len(shingles))
            digests.append(
                hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
            )
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                chunk = shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                    np.uint32
                )
                np.minimum(
                    doc_minhashes, (chunk * multipliers).min(axis=0), out=doc_minhashes
                )

        mixed = scramble(minhashes + (seeds << 32))
        band_keys = (
            mixed[:, :n_band_hashes]
            .reshape(-1, similarity.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        offsets = np.arange(len(batch) + 1) * similarity.bands
        too_short = pa.array(words.counts < width)
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | {
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": shingle_counts,
                "content": pa.array(digests, pa.binary()),
                "bands": pa.ListArray.from_arrays(offsets, band_keys, mask=too_short),
                # Put hashes unused by the bands first, since candidate selection does not bias them.
                "signature": [
                    row.tobytes()
                    for row in mixed[:, ::-1][:, :n_signature_hashes].astype("u1")
                ],
            }
        )


def filter_candidate_nodes(nodes: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Filter a block pair's `nodes` to those in at least one pair that passes the sequential test."""
    block_pair = _BlockPair(nodes, similarity)
    keep_mask = np.zeros(len(nodes), dtype=bool)
    for node, candidates in block_pair.candidates(block_pair.components):
        # Pairs of already retained nodes need no test, so groups of true duplicates are cheap.
        retained = candidates[keep_mask[candidates]]
        initial_candidates = [
            candidates[~keep_mask[candidates]],
            retained[:_PAIR_BATCH_SIZE],
        ]
        passed = block_pair.plausible(node, np.concatenate(initial_candidates))
        if not len(passed):
            passed = block_pair.plausible(node, retained[_PAIR_BATCH_SIZE:])
        keep_mask[passed], keep_mask[node] = True, len(passed) > 0
    return block_pair.nodes.filter(keep_mask)


def link_nodes(nodes: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough edges (`a`, `b`) between components to connect a block pair's similar nodes.

    Pairs that pass the sequential test and are not yet connected are verified by exact Jaccard
    similarity.
    """
    block_pair = _BlockPair(nodes, similarity)
    shingle_sets = _ShingleSets(block_pair.nodes["text"].combine_chunks(), similarity)
    components = block_pair.components
    labels = block_pair.components.copy()
    for node, candidates in block_pair.candidates(labels):
        candidates = block_pair.plausible(node, candidates)
        batch_size = 1
        while len(candidates):
            labels_to_merge = np.append(
                labels[shingle_sets.similar_to(node, candidates[:batch_size])],
                labels[node],
            )
            if len(labels_to_merge) > 1:
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            candidates = candidates[batch_size:]
            batch_size = _PAIR_BATCH_SIZE
            candidates = candidates[labels[candidates] != labels[node]]

    edges = np.unique(np.stack([components, labels])[:, components != labels], axis=1)
    return pa.table({"a": edges[0], "b": edges[1]})


class _BlockPair:
    """Nodes to compare: all pairs within a single block, or only the pairs across two blocks."""

    def __init__(self, nodes: pa.Table, similarity: SimilarityConfig) -> None:
        self.nodes = nodes = nodes.sort_by(
            [("block", "ascending"), ("node", "ascending")]
        )
        self.components = nodes["component"].to_numpy()
        signatures = np.frombuffer(
            b"".join(nodes["signature"].to_pylist()), dtype=np.uint8
        )
        self._signatures = signatures.reshape(
            len(nodes), _NUM_HASH_BATCHES, _HASHES_PER_BATCH
        )
        self._least_matches = similarity.least_matches

    def candidates(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node with the earlier nodes that share a band but have a different label.

        In-place updates to `labels` during iteration apply to subsequent nodes.
        """
        bands = pc.list_flatten(self.nodes["bands"]).to_numpy().reshape(len(labels), -1)
        blocks = self.nodes["block"].to_numpy()
        last_block_start = np.searchsorted(blocks, blocks[-1])
        for node in range(last_block_start, len(labels)):
            end = last_block_start or node
            label_differs = labels[:end] != labels[node]
            yield node, np.flatnonzero(
                label_differs & (bands[:end] == bands[node]).any(axis=1)
            )

    def plausible(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass every batch of the sequential test, most matches first."""
        matches = np.zeros(len(candidates), dtype=np.int64)
        for batch_index, min_matches in enumerate(self._least_matches):
            if not len(candidates):
                break
            hashes = self._signatures[:, batch_index]
            matches += (hashes[candidates] == hashes[node]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]


class _ShingleSets:
    """Exact shingle sets for a batch of texts, dictionary-encoded to rule out hash collisions."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        word_ids = (
            words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        shingles = word_ids
        for offset in range(1, similarity.shingle_words):
            shingles = np.unique(
                shingles[:-1] << 32 | word_ids[offset:], return_inverse=True
            )[1]
        starts = words.offsets.to_numpy()
        ends = np.maximum(starts[1:] - similarity.shingle_words + 1, starts[:-1])
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        self._sets = [
            doc_shingles[run_starts(doc_shingles)] for doc_shingles in sorted_shingles
        ]
        self._sizes = np.array([len(doc_shingles) for doc_shingles in self._sets])
        self._holder = np.full(len(word_ids), -1, dtype=np.int32)
        self._threshold = similarity.fraction

    def similar_to(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to `doc` meets the threshold."""
        self._holder[self._sets[doc]] = doc
        in_doc = (
            self._holder[
                np.concatenate([self._sets[candidate] for candidate in candidates])
            ]
            == doc
        )
        n_shared = np.diff(
            lengths_to_offsets(in_doc)[lengths_to_offsets(self._sizes[candidates])]
        )
        n_union = self._sizes[doc] + self._sizes[candidates] - n_shared
        return candidates[
            n_shared * self._threshold.denominator
            >= n_union * self._threshold.numerator
        ]
