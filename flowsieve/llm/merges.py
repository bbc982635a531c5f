"""Vectorized byte-pair encoding (BPE) for batches of alphabetic words.

Words of ordinary letters can skip the tokenizer's normalization, pre-tokenization and alignment,
which dominate its runtime. The remaining merge step runs in NumPy, using the tokenizer's own
vocabulary and merge table.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from flowsieve.llm.batches import lengths_to_offsets
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Latin, Greek and Cyrillic letters. None of them combines with the preceding character.
_LETTER_RANGES = ["AZ", "az", "ÀÖ", "Øö", "øɏ", "ΑΡ", "Σώ", "Ѐҁ"]
LETTERS = [
    chr(code) for low, high in _LETTER_RANGES for code in range(ord(low), ord(high) + 1)
]

# Merging is quadratic in word length, so longer words fall back to the tokenizer.
_PLAIN_LETTERS = 32


class WordMerger:
    """Encodes the strings that match `plain_word` exactly as a byte-level BPE tokenizer does."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                symbols
                for symbols, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        pre_tokens = {char: pre_tokenize(f"{char}x") for char in [" ", *LETTERS]}
        self._spelling = {
            ord(c): parts[0][:-1] for c, parts in pre_tokens.items() if len(parts) == 1
        }
        self.letters = [letter for letter in LETTERS if ord(letter) in self._spelling]
        self.plain_word = f"^ ?[{''.join(self.letters)}]{{1,{_PLAIN_LETTERS}}}$"

        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"] or "")
        code_points = range(ord(max("".join(self._spelling.values()))) + 1)
        self._symbols = np.array(
            [
                [vocab.get(chr(c) + suffix, -1) for suffix in suffixes]
                for c in code_points
            ]
        )
        self._n_ids = max(vocab.values()) + 1
        self._pairs = pd.Index(
            [vocab[a] * self._n_ids + vocab[b] for a, b in model["merges"]]
        )
        self._merged = np.array([vocab[a + b] for a, b in model["merges"]])

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word.

        Words with the same symbol count form a matrix. Each row merges its lowest-rank (earliest
        learned) pair, the leftmost on ties, and moves to the next narrower matrix. A row is
        finished when it has no mergeable pair.
        """
        byte_level_text = "\n".join([*words.to_pylist(), ""]).translate(self._spelling)
        code_points = np.frombuffer(byte_level_text.encode("utf-32-le"), "<u4")
        ends = np.flatnonzero(code_points == ord("\n"))
        lengths = np.diff(ends, prepend=-1) - 1
        symbols = self._symbols[code_points, 0]
        symbols[ends - 1] = self._symbols[code_points[ends - 1], 1]

        word_ids = rows = np.empty(0, dtype=np.int64)
        finished_word_ids = [word_ids]
        finished_token_ids = [rows]
        for width in range(lengths.max(initial=0), 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            positions = np.arange(width)
            word_ids = np.append(word_ids, new_word_ids)
            rows = np.append(
                rows, symbols[ends[new_word_ids, None] - width + positions]
            ).reshape(-1, width)
            pairs = rows[:, :-1] * self._n_ids + rows[:, 1:]
            ranks = np.full(rows.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # View ranks as unsigned so that -1 (no merge rule) compares as the largest value.
            best_pairs = np.arange(len(rows)), ranks.view(np.uint64).argmin(axis=1)
            can_merge = ranks[best_pairs] >= 0
            finished_word_ids.append(word_ids[~can_merge].repeat(width))
            finished_token_ids.append(rows[~can_merge].ravel())
            rows[best_pairs] = self._merged[ranks[best_pairs]]
            word_ids = word_ids[can_merge]
            rows = rows[can_merge[:, None] & (positions != best_pairs[1][:, None] + 1)]

        word_ids = np.concatenate(finished_word_ids)
        token_ids = np.concatenate(finished_token_ids).astype(np.uint32)[
            np.argsort(word_ids, kind="stable")
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_ids)), token_ids
        )
