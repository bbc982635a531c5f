"""Sequence packing that places similar documents next to each other in training sequences.

Each document's token counts are reduced to a few dimensions by a hash-based random projection, and
the resulting points are range-sorted along a Hilbert curve to preserve locality. Documents are
concatenated in that order and split into sequences, so only the last sequence needs padding.

Every row is packed, including duplicates and rows with null ids. A null or empty text produces only
the end token, and a long text spans as many sequences as needed. Ties on the curve are broken by
id, which may be of any sortable type. Empty input produces an empty result, and columns other than
`doc_id` and `text` are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.batches import split_batches, lengths_to_offsets, scramble
from flowsieve.llm.expressions import (
    bind,
    integer_divide,
    record,
    text_or_empty,
    schema_with_doc_id,
)
from flowsieve.llm.memory import lean_task, limit_arrow_batch_size
from flowsieve.llm.steps import materialize_result
from flowsieve.llm.tokens import (
    ENCODER_BATCH_BYTES,
    Encoder,
    Vocabulary,
    load_vocabulary,
)
from flowsieve.operators.running import add_running_totals
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HILBERT_DIMENSIONS = 4
_HILBERT_BITS = 15
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_BATCH_SIZE = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int,
    end_id: int,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, appending `end_id` to each. Return one row per document piece.

    A piece contains `length` of the document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1:
        raise ValueError(
            f"a sequence must hold at least one token, not {sequence_length}"
        )
    vocabulary = load_vocabulary(tokenizer_path)
    n_ids = max(vocabulary.tokenizer.get_vocab_size(), end_id + 1)
    tokenize = partial(
        _tokenize, vocabulary=vocabulary, n_ids=n_ids, end_id=end_id, seed=seed
    )
    # Tokenize once. The sort shuffles only keys and counts, so token ids are shuffled just once.
    with limit_arrow_batch_size(docs.sparkSession):
        tokenized = materialize_result(
            docs.select("doc_id", text_or_empty().alias("text"))
            .mapInArrow(
                tokenize,
                schema_with_doc_id(docs, "curve long, doc_tokens long, ids binary"),
            )
            .withColumn("row", F.monotonically_increasing_id())
        )
    doc_sizes = materialize_result(tokenized.withColumn("ids", F.xxhash64("ids")))
    order = [F.asc(name) for name in ("curve", "doc_id", "ids", "row")]
    doc_offsets = add_running_totals(doc_sizes, [], order, ["doc_tokens"]).select(
        "row", F.expr("running_doc_tokens - doc_tokens").alias("place")
    )
    narrow_dtype = np.min_scalar_type(n_ids - 1)
    pieces = _cut(
        tokenized.join(doc_offsets, "row"), sequence_length, narrow_dtype.itemsize
    )
    return pieces.mapInArrow(
        partial(_upcast_token_ids, narrow=narrow_dtype), pieces.schema
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return each sequence's padded `ids`, with the `doc_ids` and `lengths` of its pieces in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                token_ids, sequence_length * _TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates (Skilling, 2004)."""
    axes = list(coordinates.astype(np.int64).T)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(coordinates), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previously decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@lean_task
def _tokenize(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    n_ids: int,
    end_id: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's Hilbert index and its token ids in the smallest dtype that fits."""
    encoder = Encoder(vocabulary)
    narrow_dtype = np.min_scalar_type(n_ids - 1)
    hashes = scramble(
        scramble(np.arange(n_ids * _HILBERT_DIMENSIONS, dtype=np.uint64))
        + np.uint64(seed)
    )
    signs = np.where(hashes >> 63, 1.0, -1.0).reshape(n_ids, _HILBERT_DIMENSIONS)

    def project_tokens(ids: np.ndarray) -> np.ndarray:
        # Square roots of relative token frequencies form a unit vector, so each projected
        # coordinate is approximately standard normal.
        tokens, counts = np.unique(ids, return_counts=True)
        return np.sqrt(counts / len(ids)) @ signs.take(tokens, axis=0)

    for batch in split_batches(batches, ENCODER_BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy().astype(narrow_dtype), ends, end_id)
        documents = np.split(ids, ends[:-1] + np.arange(1, len(batch)))
        unit_coords = (
            1 + np.tanh(0.85 * np.array([project_tokens(ids) for ids in documents]))
        ) / 2
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve": hilbert_keys(
                    unit_coords * ((1 << _HILBERT_BITS) - 1), _HILBERT_BITS
                ),
                "doc_tokens": [len(ids) for ids in documents],
                "ids": [ids.tobytes() for ids in documents],
            }
        )


def _cut(docs: DataFrame, sequence_length: int, bytes_per_id: int) -> DataFrame:
    """Split each document at sequence boundaries, using its global token offset (`place`)."""
    doc_offset = F.col("place")
    n_tokens = F.col("doc_tokens")

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length - doc_offset
        start = F.greatest(sequence_start, F.lit(0))
        length = F.least(sequence_start + sequence_length, n_tokens) - start
        return record(
            start=start,
            length=length,
            doc_tokens=n_tokens,
            sequence_id=sequence_id,
            offset=start - sequence_start,
            ids=F.substr(ids, start * bytes_per_id + 1, length * bytes_per_id),
        )

    sequence_ids = F.sequence(
        *(
            integer_divide(pos, sequence_length)
            for pos in (doc_offset, doc_offset + n_tokens - 1)
        )
    )
    pieces = bind(
        F.col("ids"),
        lambda ids: F.transform(sequence_ids, lambda seq_id: build_piece(ids, seq_id)),
    )
    return docs.select("doc_id", F.inline_outer(pieces))


@lean_task
def _upcast_token_ids(
    batches: Iterator[pa.RecordBatch], narrow: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Upcast token ids to uint32 in batches, from the `narrow` dtype used for storage and shuffles."""
    step = _PIECE_BATCH_SIZE
    for batch in (
        source.slice(start, step)
        for source in batches
        for start in range(0, len(source), step)
    ):
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), narrow).astype(
            _TOKEN_ID_DTYPE
        )
        offsets = (
            lengths_to_offsets(batch["length"].to_numpy()) * _TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        upcast_ids = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield batch.drop_columns("ids").append_column("ids", upcast_ids)
