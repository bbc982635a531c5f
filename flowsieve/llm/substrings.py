"""Exact substring deduplication by compacting the corpus's de Bruijn graph.

1. Deduplicate identical texts into one source, then use minimizers to prune k-mers (windows of k
   words) that cannot occur twice. Both steps are lossless and leave a small fraction of the k-mers.
2. Turn the remaining k-mers into edges, each with its occurrence count and successors.
3. Self-join the edges, merging each with its successor when the two always occur together. The
   unmatched ends are the heads and tails of the repeated nonbranching paths.
4. Join those endpoints to the occurrences to locate each path in the sources. The words at those
   positions are compared by SHA-256, so collisions in the short edge hashes cause no false removals.

A passage may occur in any fraction of the documents. To handle this skew, each task salts the rows
it emits (the `lane` column), and window functions and joins use both the key and the salt.

Each row is a separate document, so duplicate rows count as copies of each other; internally they
are collapsed into one row with a count. Ids may be null and of any sortable type. Null, empty and
short texts contain no k-mers and are left unchanged, and very long texts are searched in full.
Empty input produces empty output, and columns other than `doc_id` and `text` are ignored.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns
from flowsieve.llm.batches import (
    Words,
    split_batches,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sliding_argmin,
)
from flowsieve.llm.expressions import record, repeat_rows, schema_with_doc_id
from flowsieve.llm.steps import Steps, materialize_result
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 35

_EDGE_BITS = 63
_NO_EDGE = -1
_LANES, _LANE_ROWS = 4096, 4
_MAX_TRACKED_KEYS = 1 << 16
_RESULT_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start:int,end:int>>, text string"
)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including the first and any repeats within a document. Words are
    split on ASCII whitespace and compared without normalization. For each input row, returns
    `doc_id`, `n_words`, `n_removed`, the removed `spans` (zero-based word positions, end exclusive)
    and the remaining `text`.
    """
    if window < 1:
        raise ValueError(f"a window must have at least one word, not {window}")
    key = record(doc_id=F.col("doc_id"), digest=F.unhex(F.sha2("text", 256)))
    texts = docs.groupBy(key.alias("key")).agg(
        *alias_columns(text=F.first("text"), rows=F.count("*"))
    )
    sources = materialize_result(
        texts.groupBy("key.digest")
        .agg(F.min("key.doc_id").alias("doc_id"), F.sum("rows").alias("copies"))
        .select(
            F.struct("doc_id", "digest").alias("key"),
            F.monotonically_increasing_id().alias("source"),
            "copies",
        )
    )

    with Steps() as steps:
        # Both joins on `texts` use the same join key, so this plan shuffles the texts only once.
        seeds = _repeated_minimizers(
            texts.join(sources, "key").select("source", "text"), window
        )
        candidates = texts.join(sources.join(seeds, "source"), "key").drop(
            "key", "copies", "rows"
        )
        candidates = steps.store(candidates, "suspects")
        occurrences = candidates.mapInArrow(
            partial(_edge_occurrences, window=window),
            "source long, position int, edge long, lane int, next long",
        )
        edges = steps.store(_repeated_edges(occurrences), "edges")
        paths = steps.store(
            _verify_paths(_compact_paths(edges, occurrences), candidates, window),
            "paths",
        )
        repeated = paths.filter("confirmed")
        if not paths.filter("NOT confirmed").isEmpty():
            rechecked = _verify_paths(_split_into_edges(paths), candidates, window)
            repeated = repeated.unionByName(rechecked.filter("confirmed"))
        spans = materialize_result(
            repeated.groupBy("source").agg(
                F.collect_list("head").alias("heads"),
                F.collect_list("tail").alias("tails"),
            )
        )

    is_duplicate = ~F.col("copies").eqNullSafe(1)
    deduplicated = (
        texts.join(sources.join(spans, "source", "left"), "key", "left")
        .select(
            "key.doc_id", "rows", "text", is_duplicate.alias("copied"), "heads", "tails"
        )
        .mapInArrow(
            partial(_remove_spans, window=window),
            schema_with_doc_id(docs, f"rows long, {_RESULT_SCHEMA}"),
        )
    )
    return repeat_rows(deduplicated, "rows")


def _repeated_minimizers(texts: DataFrame, window: int) -> DataFrame:
    """Return each source's `seeds`: the positions of minimizers that occur more than once."""
    return (
        texts.mapInArrow(
            partial(_minimizers, window=window),
            "source long, position int, seed long, lane int",
        )
        .withColumn("repeated", _is_duplicate_key("seed"))
        .filter("repeated")
        .groupBy("source")
        .agg(F.collect_list("position").alias("seeds"))
    )


def _repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return the edges that occur more than once, with their `count` and successor (`next`)."""
    # Branching and terminal edges get a unique sentinel successor that matches no edge.
    has_single_successor = (F.min("next") == F.max("next")) & (
        F.min("next") != _NO_EDGE
    )
    successor = F.when(has_single_successor, F.min("next")).otherwise(
        F.bitwise_not("edge")
    )
    return (
        occurrences.groupBy("edge")
        .agg(F.count("*").alias("count"), successor.alias("next"))
        .filter("count > 1")
    )


def _compact_paths(edges: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each source's repeated nonbranching `paths` with their head and tail positions."""
    edge, count = F.col("edge"), F.col("count")
    predecessors = edges.select(
        F.col("next").alias("joint"), count, edge.alias("tail_edge")
    )
    successors = edges.select(edge.alias("joint"), count, edge.alias("head_edge"))
    salts = F.sequence(
        F.lit(0), F.least((count - 1) / _LANE_ROWS, F.lit(_LANES - 1)).cast("int")
    )
    endpoints = (
        predecessors.join(successors, ["joint", "count"], "full")
        .filter("tail_edge IS NULL OR head_edge IS NULL")
        .select(
            F.coalesce("head_edge", "tail_edge").alias("edge"),
            F.col("head_edge").isNotNull().alias("is_head"),
            F.explode(salts).alias("lane"),
        )
    )
    is_head = F.col("is_head")
    return (
        occurrences.join(endpoints, ["edge", "lane"])
        .groupBy("source")
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_head, F.struct("position", edge)))
            ).alias("at"),
            F.sort_array(F.collect_list(F.when(~is_head, F.col("position")))).alias(
                "tails"
            ),
        )
        .selectExpr("source", "at.edge AS paths", "at.position AS heads", "tails")
    )


def _verify_paths(paths: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Return one row per path occurrence, `confirmed` if another occurrence has identical words."""
    return (
        paths.join(candidates.select("source", "text"), "source")
        .mapInArrow(
            partial(_hash_paths, window=window),
            "source long, path long, head int, tail int, digest binary, lane int",
        )
        .select(
            "source",
            "path",
            "head",
            "tail",
            _is_duplicate_key("digest").alias("confirmed"),
        )
    )


def _split_into_edges(paths: DataFrame) -> DataFrame:
    """Split paths caused by hash collisions into edges, as some of their k-mers may still repeat."""
    unconfirmed = paths.filter("NOT confirmed").select("path").distinct()
    return (
        paths.join(unconfirmed, "path", "left_semi")
        .groupBy("source")
        .agg(F.flatten(F.collect_list(F.sequence("head", "tail"))).alias("heads"))
        .selectExpr(
            "source",
            "array_repeat(0L, size(heads)) AS paths",
            "heads",
            "heads AS tails",
        )
    )


class _SaltAssigner:
    """Assigns salts round-robin per key within a task, `_LANE_ROWS` rows at a time, starting at 0.

    Recently repeated keys keep their row counts across batches; all other keys restart at salt 0.
    """

    def __init__(self, key_dtype: type | str) -> None:
        self._keys = np.empty(0, key_dtype)
        self._dealt = np.empty(0, np.int64)

    def deal(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        group_starts = run_starts(keys[order])
        unique_keys = keys[order[group_starts]]
        counts = np.diff(group_starts, append=len(keys))
        _, batch_idx, tracked_idx = np.intersect1d(
            unique_keys, self._keys, True, return_indices=True
        )
        prior_counts = np.zeros_like(counts)
        salts = np.empty(len(keys), dtype=np.int32)
        prior_counts[batch_idx] = self._dealt[tracked_idx]
        salts[order] = concat_ranges(prior_counts, counts) // _LANE_ROWS % _LANES

        totals = prior_counts + counts
        self._keys = np.append(
            np.delete(self._keys, tracked_idx), unique_keys[totals > 1]
        )[-_MAX_TRACKED_KEYS:]
        self._dealt = np.append(
            np.delete(self._dealt, tracked_idx), totals[totals > 1]
        )[-_MAX_TRACKED_KEYS:]
        return salts


def _is_duplicate_key(key: str) -> Column:
    """Check whether another row has the same key. A nonzero salt implies that the key repeats."""
    return (F.col("lane") > 0) | (
        F.count("*").over(Window.partitionBy(key, "lane")) > 1
    )


def _kmer_minimizers(
    words: Words, word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each k-mer's minimizer (lowest-hash n-gram), and all n-gram hashes."""
    ngram_size = (window + 2) // 3
    hashes = ngram_hashes(word_hashes, ngram_size)
    return (
        sliding_argmin(hashes, window - ngram_size + 1)[words.window_starts(window)],
        hashes,
    )


def _to_batch_positions(positions: pa.ListArray, words: Words) -> np.ndarray:
    """Convert per-text word positions to batch-level word indices."""
    lengths = pc.list_value_length(positions).fill_null(0).to_numpy()
    return positions.flatten().to_numpy() + np.repeat(words.first[:-1], lengths)


def _minimizers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    salt_assigner = _SaltAssigner(np.int64)
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        minimizer_starts, hashes = _kmer_minimizers(words, words.hashes(), window)
        minimizer_starts = minimizer_starts[run_starts(minimizer_starts)]
        rows, positions = words.locate(minimizer_starts)
        seeds = hashes[minimizer_starts].view(np.int64)
        yield pa.record_batch(
            [batch["source"].take(rows), positions, seeds, salt_assigner.deal(seeds)],
            ["source", "position", "seed", "lane"],
        )


def _edge_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield k-mers whose minimizer is a seed, each with the `next` k-mer if it also qualifies."""
    salt_assigner = _SaltAssigner(np.int64)
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        word_hashes = words.hashes()
        is_seed = np.zeros(len(word_hashes), dtype=bool)
        is_seed[_to_batch_positions(batch["seeds"], words)] = True
        starts = words.window_starts(window)[
            is_seed[_kmer_minimizers(words, word_hashes, window)[0]]
        ]
        edges = (ngram_hashes(word_hashes, window)[starts] >> 64 - _EDGE_BITS).view(
            np.int64
        )
        next_edges = np.full_like(edges, _NO_EDGE)
        rows, positions = words.locate(starts)
        next_edges[:-1] = np.where(
            (np.diff(starts) == 1) & (np.diff(rows) == 0), edges[1:], _NO_EDGE
        )
        yield pa.record_batch(
            [
                batch["source"].take(rows),
                positions,
                edges,
                salt_assigner.deal(edges),
                next_edges,
            ],
            ["source", "position", "edge", "lane", "next"],
        )


def _hash_paths(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compute a digest of the words covered by each path occurrence."""
    salt_assigner = _SaltAssigner("S16")
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        normalized = memoryview(b" ".join(words.data.split()) + b" ")
        byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        heads = _to_batch_positions(batch["heads"], words)
        tails = _to_batch_positions(batch["tails"], words)
        bounds = zip(
            byte_offsets[heads].tolist(), byte_offsets[tails + window].tolist()
        )
        digests = [
            hashlib.sha256(normalized[start:end]).digest()[:16] for start, end in bounds
        ]
        yield pa.record_batch(
            {
                "source": batch["source"].take(words.locate(heads)[0]),
                "path": batch["paths"].flatten(),
                "head": batch["heads"].flatten(),
                "tail": batch["tails"].flatten(),
                "digest": pa.array(digests, pa.binary()),
                "lane": salt_assigner.deal(np.array(digests, dtype="S16")),
            }
        )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping paths into spans and remove them from its text."""
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        texts, spans = [], []
        for row, doc in enumerate(batch.to_pylist()):
            first, last = words.first[row : row + 2].tolist()
            if doc["copied"] and last - first >= window:
                merged = [(0, last - first)]
            else:
                merged = (
                    _merged(doc["heads"], doc["tails"], window) if doc["heads"] else []
                )
            spans.append(merged)
            texts.append(
                _text_without_spans(words, first, last, merged)
                if merged
                else doc["text"]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "rows": batch["rows"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in merged) for merged in spans
                ],
                "spans": pa.array(spans, spans_type),
                "text": pa.array(texts, pa.string()),
            }
        )


def _merged(heads: list[int], tails: list[int], window: int) -> list[tuple[int, int]]:
    starts = np.sort(heads)
    ends = np.sort(tails) + window
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _text_without_spans(
    words: Words, first: int, last: int, spans: list[tuple[int, int]]
) -> bytes:
    """Join the text segments outside `spans` with newlines, preserving their inner whitespace."""
    boundaries = [
        first,
        *(first + boundary for span in spans for boundary in span),
        last,
    ]
    return b"\n".join(
        words.data[words.starts[start] : words.ends[end - 1]]
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    )
