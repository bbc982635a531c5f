"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

In each sliding window of words, the n-gram with the smallest hash is selected as a fingerprint.
Texts that share a window select the same n-gram, so joining on fingerprints finds every shared span
at least one window long. Each fingerprint stores the words of the windows that selected it, and
candidate matches are expanded to those windows and verified by exact match. Benchmark item ids are
joined only after verification, so a common phrase alone never produces document-item pairs.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than
a window must match in full. Null and empty texts have no words and match nothing. Each document row
produces one result, including duplicates and rows with null ids. Duplicate items count once; items
with null ids flag words but are not listed. Long texts are not truncated, ids may be of any type,
either table may be empty, and other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.batches import (
    NON_ASCII_SEPARATOR_MASK,
    Words,
    split_batches,
    ngram_hashes,
    run_starts,
    sliding_argmin,
)
from flowsieve.llm.expressions import bind, record
from flowsieve.llm.memory import lean_task, limit_arrow_batch_size
from flowsieve.llm.steps import materialize_result
from flowsieve.operators.joins import balanced_join, broadcast_if_small
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
NGRAM_WORDS = 7

# The Bloom filter has between 2**14 and 2**22 blocks of 64 bits, so it never exceeds 32 MiB.
_SCREEN_POWERS = (14, 22)
_FINGERPRINT_SCHEMA = "fingerprint long, length int, position int, stretch string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_words` and `item_ids` for each row of `docs`.

    A word is a hit if it is part of `window` consecutive words shared with a `benchmark` item
    (`item_id`, `text`). `hit_words` holds their zero-based positions. `gram` affects performance
    only: longer n-grams give fewer chance matches but more fingerprints.
    """
    if min(window, gram) < 1:
        raise ValueError("windows and grams must have at least one word")
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    test_windows = materialize_result(
        benchmark.select("item_id", "text")
        .mapInArrow(
            partial(_test_fingerprints, window=window, gram=gram),
            f"item_id {item_id_type}, {_FINGERPRINT_SCHEMA}",
        )
        .select(
            "item_id", "fingerprint", "length", F.explode(_windows()).alias("window")
        )
        .distinct()
    )
    length_counts = dict(test_windows.groupBy("length").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(test_windows, sum(length_counts.values()))
    )
    with limit_arrow_batch_size(docs.sparkSession):
        doc_fingerprints = materialize_result(
            docs.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "text"
            ).mapInArrow(
                partial(
                    _training_fingerprints,
                    lengths=list(length_counts),
                    gram=gram,
                    screen=bloom_filter,
                ),
                f"row long, doc_id {doc_id_type}, n_words long, {_FINGERPRINT_SCHEMA}",
            )
        )

    is_header = F.col("fingerprint").isNull()
    hits = materialize_result(
        _find_matching_windows(doc_fingerprints.filter(~is_header), test_windows)
    )
    position = F.col("position")
    hit_ranges = F.collect_set(F.sequence(position, position + F.col("length") - 1))
    matched_words = hits.groupBy("row").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_ranges))).alias("hit_words")
    )
    item_lookup = test_windows.select("window", "item_id")
    matched_items = (
        balanced_join(
            hits.select("row", "window").distinct(), item_lookup, "window", ["row"]
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_words, item_ids = (
        F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    )
    return (
        doc_fingerprints.filter(is_header)
        .join(matched_words.join(matched_items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.size(hit_words).cast("long").alias("n_hit"),
            hit_words.alias("hit_words"),
            item_ids.alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns."""
    # Include the text hash in the join key to distinguish rows with null or duplicate ids.
    join_key = record(doc_id=docs["doc_id"], text=F.xxhash64(docs["text"]))
    report = find_contamination(
        docs.withColumn("doc_id", join_key), benchmark, window, gram
    )
    contaminated = broadcast_if_small(
        materialize_result(report.filter("n_hit > 0").select("doc_id.*"))
    )
    contaminated = contaminated.select(F.struct("doc_id", "text").alias("identity"))
    return docs.join(contaminated, join_key == contaminated["identity"], "left_anti")


def _find_matching_windows(
    doc_fingerprints: DataFrame, test_windows: DataFrame
) -> DataFrame:
    """Expand fingerprint matches and return each exactly matching `window` with its `position`."""
    fingerprints, distinct_windows = (
        test_windows.select(name).distinct() for name in ("fingerprint", "window")
    )
    candidates = (
        balanced_join(
            doc_fingerprints, fingerprints, "fingerprint", ["row", "position"]
        )
        .select(
            "row",
            "position",
            "length",
            F.posexplode(_windows()).alias("shift", "window"),
        )
        .selectExpr("row", "position + shift AS position", "length", "window")
    )
    return balanced_join(candidates, distinct_windows, "window", ["row", "position"])


def _windows() -> Column:
    """Return all sliding windows of `length` words in a fingerprint's text span (`stretch`)."""
    length = F.col("length")

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - length + 1)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, length))
        )

    return bind(F.split("stretch", " "), build_windows)


def _build_bloom_filter(test_windows: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter of test fingerprints to prune most training ones before the join.

    A very large benchmark saturates the filter, adding false positives but no false negatives.
    """
    size = 1 << int(np.clip(n_fingerprints.bit_length() + 1, *_SCREEN_POWERS))
    mask_sql = "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(fingerprint >> 6 & 63))"
    blocks = (
        test_windows.groupBy(
            F.shiftright("fingerprint", 12).bitwiseAND(size - 1).alias("cell")
        )
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, dtype=np.int64)
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _might_contain(screen: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    mask = 1 << (fingerprints & 63) | 1 << (fingerprints >> 6 & 63)
    return screen[fingerprints >> 12 & len(screen) - 1] & mask == mask


def _winnow(words: Words, hashes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Select the minimizers of all `length`-word windows, returning one array column for each.

    The rows hold the fingerprint and the starts of the first and last windows that selected it.
    """
    width = min(gram, length)
    ngrams = ngram_hashes(hashes, width)
    starts = words.window_starts(length)
    minimizers = sliding_argmin(ngrams, length - width + 1)[starts]
    run_offsets = run_starts(minimizers)
    fingerprints = (ngrams[minimizers[run_offsets]] + np.uint64(length)).view(np.int64)
    return np.stack(
        [fingerprints, starts[run_offsets], starts[np.roll(run_offsets, -1) - 1]]
    )


def _build_fingerprint_batch(
    texts: pa.RecordBatch, words: Words, winnowed: np.ndarray, length: int
) -> pa.RecordBatch:
    """Build one row per fingerprint with its source columns and its windows' span (`stretch`)."""
    fingerprints, first_starts, last_starts = winnowed
    rows, positions = words.locate(first_starts)
    spans = [
        b" ".join(words.between(*bounds))
        for bounds in zip(first_starts, last_starts + length)
    ]
    return pa.record_batch(
        {name: texts[name].take(rows) for name in texts.column_names}
        | {
            "fingerprint": fingerprints,
            "length": np.full(len(first_starts), length, dtype=np.int32),
            "position": positions,
            "stretch": pa.array(spans, pa.string()),
        }
    )


@lean_task
def _test_fingerprints(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"], NON_ASCII_SEPARATOR_MASK, lower=True)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        for length in set(lengths.tolist()) - {0}:
            winnowed = _winnow(words, hashes, length, gram)
            length_mask = lengths[words.locate(winnowed[1])[0]] == length
            yield _build_fingerprint_batch(
                batch.select(["item_id"]), words, winnowed[:, length_mask], length
            )


@lean_task
def _training_fingerprints(
    batches: Iterator[pa.RecordBatch], lengths: list[int], gram: int, screen: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a header row per document, then Bloom-filtered fingerprints for each window length."""
    field_types = [pa.int64(), pa.int32(), pa.int32(), pa.string()]
    field_names = [field.split()[0] for field in _FINGERPRINT_SCHEMA.split(",")]
    for batch in split_batches(batches):
        words = Words.of(batch["text"], NON_ASCII_SEPARATOR_MASK, lower=True)
        metadata = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        nulls = [pa.nulls(len(batch), dtype) for dtype in field_types]
        yield pa.record_batch(
            metadata.columns + nulls, metadata.column_names + field_names
        )
        hashes = words.hashes()
        for length in lengths:
            winnowed = _winnow(words, hashes, length, gram)
            yield _build_fingerprint_batch(
                metadata,
                words,
                winnowed[:, _might_contain(screen.value, winnowed[0])],
                length,
            )
