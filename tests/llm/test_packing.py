import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsieve.llm import queries
from flowsieve.llm.batches import scramble
from flowsieve.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from flowsieve.llm.tokens import tokenizer_file
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


def tokenize_rows(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, t in rows
    ]


def validate_and_sort_pieces(pieces, sequence_length):
    """Return sorted pieces, asserting they are contiguous and never cross a sequence boundary."""
    pieces = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        global_offset += piece.length
    return pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_edge_case_rows_round_trip_through_packing(spark, path):
    packed_df = pack_documents(
        documents(spark, make_edge_case_rows()), path, 100, end_id=2
    )
    restored, stream = [], []
    for piece in validate_and_sort_pieces(packed_df.collect(), 100):
        if piece.start == 0:
            restored.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
        stream.append(bytes(piece.ids))
    assert sort_rows(restored) == sort_rows(tokenize_rows(path, make_edge_case_rows()))

    sequences = (
        assemble_sequences(packed_df, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    assert {len(row.ids) for row in sequences} == {400}
    padding = b"\7\0\0\0" * (100 - sum(sequences[-1].lengths))
    assert b"".join(row.ids for row in sequences) == b"".join(stream) + padding


def test_clusters_by_topic_regardless_of_input_order_and_partitioning(spark, path):
    topics = [
        "goal match team coach",
        "flour oven butter dough",
        "court judge appeal law",
    ]
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=200))) for n in range(90)]
    pieces = pack_documents(documents(spark, rows), path, 512, end_id=2).collect()
    topic_order = [
        piece.doc_id % 3
        for piece in validate_and_sort_pieces(pieces, 512)
        if piece.start == 0
    ]
    assert sum(a == b for a, b in itertools.pairwise(topic_order)) > 75

    repacked_df = pack_documents(
        documents(spark, rows[::-1]).coalesce(1), path, 512, end_id=2
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(pieces)


def test_document_order_matches_reference_hilbert_keys(spark, path):
    def compute_coordinate(token_ids, axis):
        projection = 0
        for token, count in Counter(token_ids).items():
            hashed = scramble(
                scramble(np.array([4 * token + axis], np.uint64)) + np.uint64(5)
            )[0]
            projection += math.sqrt(count / len(token_ids)) * (
                1 if hashed >= 2**63 else -1
            )
        return int((1 + math.tanh(0.85 * projection)) / 2 * (2**15 - 1))

    def sort_key(document):
        doc_id, token_ids = document
        return (
            hilbert_keys(
                np.array([[compute_coordinate(token_ids, axis) for axis in range(4)]]),
                15,
            )[0],
            doc_id,
        )

    rows = [(f"page {n}", make_text(n % 50, n % 50)) for n in range(80)]
    docs_df = create_small_df(spark, rows, "doc_id string, text string").repartition(3)
    pieces = validate_and_sort_pieces(
        pack_documents(docs_df, path, 64, end_id=2, seed=5).collect(), 64
    )
    expected = [doc_id for doc_id, _ in sorted(tokenize_rows(path, rows), key=sort_key)]
    assert [piece.doc_id for piece in pieces if piece.start == 0] == expected


def test_empty_table(spark, path):
    assert pack_documents(documents(spark, []), path, 16, end_id=2).collect() == []


def test_sample_documents_match_reference(spark, sample_dir, path):
    expected = dict(tokenize_rows(path, read_sample_rows(sample_dir)))
    doc_offsets = dict.fromkeys(expected, 0)
    for piece in validate_and_sort_pieces(
        queries.packed_pieces(spark, sample_dir).collect(), 4096
    ):
        token_ids = expected[piece.doc_id]
        piece_tokens = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
