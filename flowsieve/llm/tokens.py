"""Exact token counting with a fast path that skips byte-pair (BPE) merges wherever possible.

Most pre-tokens exactly match a vocabulary entry. That alone is not enough, since the merge rules
may never produce that entry, so each entry is first encoded in isolation to verify that it yields
a single token. Pre-tokens that match a verified string are counted directly. Only the rest go
through BPE, and the results are cached per task.

Rows are counted independently, so duplicate rows and null or non-integer ids need no special
handling. Null text is treated as empty and has no tokens. Texts are never truncated. Empty input
produces empty output, and columns other than `doc_id` and `text` are ignored.
"""

import itertools
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from flowsieve.llm.batches import split_batches, lengths_to_offsets
from flowsieve.llm.expressions import text_or_empty, schema_with_doc_id
from flowsieve.llm.merges import LETTERS, WordMerger
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

ENCODER_BATCH_BYTES = 5 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORD_BATCH_BYTES = 4 << 20
_OTHER_BATCH_BYTES = 512 << 10
_MEMORY_BYTES = 32 << 20
_ANYTHING = 1
_LETTER = 2
_DIGIT = 4
_MARK = 8
_LINE_END = 16
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
_PROBE_PARTS = ["The", "s", "12", "3456", ".", "(", "'", " ", "\n", "é", "\u00a0"]


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer and its precomputed lookup tables.

    `whole` holds the strings (`text`) that encode to a single token (`ids`) in isolation. `cuts`
    maps each byte pair to two bitmasks: the character classes it ends in (low byte), and the
    classes after which it always starts a pre-token (high byte).
    """

    tokenizer: Tokenizer
    whole: pa.RecordBatch
    cuts: np.ndarray
    words: WordMerger


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a `tokenizers` file and verify its single-token strings, without reading any documents.

    Raises ValueError if pre-tokens cross the boundaries between letters, digits and punctuation.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    merger = WordMerger(tokenizer)
    boundary_table = _safe_split_boundaries(
        special_tokens, [letter.encode() for letter in merger.letters]
    )
    vocabulary = Vocabulary(
        tokenizer, _find_single_token_strings(tokenizer), boundary_table, merger
    )

    probes = [
        "".join(parts)
        for parts in itertools.product(_PROBE_PARTS + special_tokens[:2], repeat=3)
    ]
    probes += [f" {letter}x{letter}" for letter in LETTERS]
    expected = tokenizer.encode_batch_fast(probes, add_special_tokens=False)
    if Encoder(vocabulary).encode(pa.array(probes)).to_pylist() != [
        e.ids for e in expected
    ]:
        raise ValueError(
            f"{path} does not split texts between letters, digits and punctuation"
        )
    return vocabulary


class Encoder:
    """Tokenizes the batches of one task. Texts must not be null."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known = vocabulary.whole

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total token count and its number of fast-path tokens."""
        cache_indices, text_offsets = self._look_up(texts)
        lengths = pc.list_value_length(self._known["ids"]).to_numpy()[cache_indices]
        is_fast_path = cache_indices < len(self._vocabulary.whole)
        return np.diff(lengths_to_offsets(lengths)[text_offsets]), np.diff(
            lengths_to_offsets(is_fast_path)[text_offsets]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        cache_indices, text_offsets = self._look_up(texts)
        ids = self._known["ids"].take(cache_indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's index in the `_known` cache and each text's pre-token offset."""
        if self._known.nbytes > _MEMORY_BYTES:
            self._known = self._vocabulary.whole
        pieces, text_offsets = _pre_tokenize(texts, self._vocabulary.cuts)
        dict_encoded = (
            pa.chunked_array([self._known["text"], pieces])
            .dictionary_encode()
            .chunks[-1]
        )
        cache_misses = dict_encoded.dictionary[len(self._known) :]
        new_entries = pa.record_batch(
            {"text": cache_misses, "ids": self._merge(cache_misses)}
        )
        self._known = pa.concat_batches([self._known, new_entries])
        return dict_encoded.indices.to_numpy()[: len(pieces)], text_offsets

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        merger = self._vocabulary.words
        tokenizer = self._vocabulary.tokenizer
        is_plain_word = pc.match_substring_regex(pieces, merger.plain_word).to_numpy(
            zero_copy_only=False
        )
        ids = [
            _encode_in_batches(
                merger.encode, pieces.filter(is_plain_word), _WORD_BATCH_BYTES
            ),
            _encode_in_batches(
                partial(_encode_each, tokenizer),
                pieces.filter(~is_plain_word),
                _OTHER_BATCH_BYTES,
            ),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(~is_plain_word, kind="stable"))
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole` (fast-path tokens) for each row.

    No special tokens are added; any that appear in the text count as one token each.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            n_tokens, n_whole = encoder.count(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], batch["n_bytes"], n_tokens, n_whole],
                ["doc_id", "n_bytes", "n_tokens", "n_whole"],
            )

    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().alias("text"),
    ).mapInArrow(
        count_batch_tokens,
        schema_with_doc_id(docs, "n_bytes long, n_tokens long, n_whole long"),
    )


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.ListArray], pieces: pa.Array, batch_bytes: int
) -> pa.ListArray:
    batches = split_batches([pa.record_batch({"text": pieces})], batch_bytes)
    return pa.chunked_array(
        [encode(batch["text"]) for batch in batches], _TOKEN_IDS_TYPE
    ).combine_chunks()


def _encode_each(tokenizer: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    """Encode each string independently and return its token ids."""
    encoded = tokenizer.encode(
        pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    lengths = np.bincount(
        np.array(encoded.word_ids, dtype=np.int64), minlength=len(pieces)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), pa.array(encoded.ids, pa.uint32())
    )


def _find_single_token_strings(tokenizer: Tokenizer) -> pa.RecordBatch:
    decoder = decoders.ByteLevel()
    word_suffix = tokenizer.model.end_of_word_suffix or ""
    decoded = {
        decoder.decode([entry.removesuffix(word_suffix)])
        for entry in tokenizer.get_vocab()
    }
    # Tokenizers that drop whitespace also encode an entry with a leading space as a single token.
    space_prefixed = {f" {text}" for text in decoded} if word_suffix else set()
    candidates = pa.array(sorted(decoded | space_prefixed), pa.large_string())
    ids = _encode_each(tokenizer, candidates)
    is_single_token = pc.equal(pc.list_value_length(ids), 1)
    return pa.record_batch({"text": candidates, "ids": ids}).filter(is_single_token)


def _safe_split_boundaries(
    special_tokens: list[str], letters: list[bytes]
) -> np.ndarray:
    """Build a byte-pair lookup table of the pre-token boundaries that hold in any context.

    Apostrophes do not create boundaries because they can be part of a contraction.
    """
    special_lead_bytes = {token.encode()[0] for token in special_tokens}
    punctuation = sorted(
        set(string.punctuation.encode()) - {ord("'"), *special_lead_bytes}
    )
    non_whitespace = sorted(
        {*range(0x21, 0x7F), *range(0xC2, 0xF5)}
        - _WHITESPACE_LEAD_BYTES
        - special_lead_bytes
    )
    char_classes = {
        _LETTER: list(string.ascii_letters.encode()),
        _DIGIT: list(string.digits.encode()),
        _MARK: punctuation,
    }
    ends_in = np.full((256, 256), _ANYTHING, np.uint8)
    splits_after = np.zeros((256, 256), np.uint8)
    for char_class, members in char_classes.items():
        ends_in[:, members] |= char_class
        ends_in[members, ord("\n")] |= _LINE_END
        splits_after[members] = sum(char_classes) - char_class + _LINE_END
    for pair in (tuple(letter) for letter in letters if len(letter) == 2):
        ends_in[pair] |= _LETTER
        splits_after[pair] = _DIGIT | _MARK | _LINE_END
    splits_after[list(b" \n")] = sum(char_classes)
    splits_after[ord(" "), non_whitespace] = _ANYTHING
    for token in special_tokens:
        for left, right in itertools.pairwise(token.encode()):
            splits_after[right] &= ~np.bitwise_or.reduce(ends_in[:, left])
    return (splits_after.astype(np.uint16) << 8 | ends_in).ravel()


def _pre_tokenize(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at all safe boundaries. The tokenizer splits pieces with several pre-tokens."""
    texts = texts.cast(pa.large_string())
    text_bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[text_bounds[0] : text_bounds[-1]]
    text_bounds = text_bounds - text_bounds[0]

    pair_flags = boundary_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[2:-2] = pair_flags[:-2] & pair_flags[2:] >> 8
    # Never split before a text's last byte: it was paired with the next text's first byte.
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    pieces = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return pieces, np.searchsorted(offsets, text_bounds)
