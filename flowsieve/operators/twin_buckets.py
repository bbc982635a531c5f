"""Nearest-neighbor search over a bounded subset of the `near_twins` buckets within one task.

Rows are compared by value rather than by hash, so collisions cannot occur.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_closest_pairs(
    rows: pa.Table, levels: Sequence, max_distance: int, split_threshold: int
) -> pa.Table:
    """Pair each hold-out `pattern` with its nearest training row (`other`) and pattern (`theirs`).

    `rows` must contain complete buckets for masks of the first level in `levels`. A bucket with
    more than `split_threshold` rows on both sides is split using the next level's narrower masks
    instead of being compared pairwise.
    """
    rows = _sort_by_row_fields(rows)
    cells = [
        _dictionary_encode(values)
        for values in rows["pattern"].combine_chunks().flatten()
    ]
    is_test = pc.equal(rows["src"], "test").to_numpy()
    # Encode each match as one integer score that sorts by distance, then by row index.
    no_match_score = (min(max_distance, len(cells)) + 1) * len(rows)
    best_scores = np.full(len(rows), no_match_score)

    def search_buckets(
        indices: np.ndarray,
        buckets: np.ndarray,
        parent_masked: set,
        level: int,
        mask: dict,
    ) -> None:
        n_groups = levels[level][0]
        masked = {c for c in parent_masked if c % n_groups in mask["groups"]}
        buckets = _split_buckets(
            buckets, (cells[c][indices] for c in parent_masked - masked)
        )
        test_flags = is_test[indices]
        sizes = np.bincount(buckets)
        n_train = np.bincount(buckets[~test_flags], minlength=len(sizes))
        is_last_level = n_groups == len(cells)
        oversized = (np.minimum(n_train, sizes - n_train) > split_threshold) & (
            not is_last_level
        )
        train_limits = (
            np.minimum(n_train, 1) if is_last_level else np.where(oversized, 0, n_train)
        )
        test_idx, train_idx = (
            indices[side] for side in _pairs(buckets, test_flags, train_limits)
        )
        distances = sum(cells[c][test_idx] != cells[c][train_idx] for c in masked)
        np.minimum.at(best_scores, test_idx, distances * len(rows) + train_idx)
        if (needs_split := oversized[buckets]).any():
            for child_mask in levels[level + 1][1][mask["mask"]]:
                search_buckets(
                    indices[needs_split],
                    buckets[needs_split],
                    masked,
                    level + 1,
                    child_mask,
                )

    pattern_ids = _split_buckets(is_test.astype(np.int64), cells)
    first_occurrence = np.unique(pattern_ids, return_index=True)[1][pattern_ids]
    masks = rows["mask"].to_numpy()
    for mask in chain.from_iterable(levels[0][1]):
        if len(indices := np.unique(first_occurrence[masks == mask["mask"]])):
            search_buckets(
                indices, np.zeros_like(indices), set(range(len(cells))), 0, mask
            )

    has_match = best_scores < no_match_score
    test_rows = rows.filter(has_match)
    matches = rows.take(best_scores[has_match] % len(rows))
    return pa.table(
        {
            "pattern": test_rows["pattern"],
            "other": matches["row"],
            "theirs": matches["pattern"],
        }
    )


def _sort_by_row_fields(rows: pa.Table) -> pa.Table:
    """Sort by the fields of the `row` struct, with nulls first to match Spark."""
    keys = [key for field in rows["row"].flatten() for key in (field.is_valid(), field)]
    key_table = pa.table({str(n): key for n, key in enumerate(keys)})
    return rows.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values, including nulls, as small integers so that equal values share a code."""
    if pa.types.is_floating(values.type):
        # Adding zero normalizes -0.0 to 0.0.
        values = pc.add(values, 0.0)
    elif pa.types.is_nested(values.type):
        values = pa.array(map(repr, values.to_pylist()))
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _split_buckets(buckets: np.ndarray, cells: Iterable[np.ndarray]) -> np.ndarray:
    """Group rows by their bucket and their codes in all `cells`, and return 0-based group IDs."""
    for codes in cells:
        if buckets.max() >> 31:
            buckets = np.unique(buckets, return_inverse=True)[1]
        buckets = buckets * (int(codes.max()) + 1) + codes
    return np.unique(buckets, return_inverse=True)[1]


def _pairs(
    buckets: np.ndarray, is_test: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices pairing each hold-out row with its bucket's first `wanted` training rows."""
    test_idx = np.flatnonzero(is_test)
    train_idx = np.flatnonzero(~is_test)
    train_idx = train_idx[np.argsort(buckets[train_idx], kind="stable")]
    starts = np.searchsorted(buckets[train_idx], np.arange(len(wanted)))[
        buckets[test_idx]
    ]
    counts = wanted[buckets[test_idx]]
    positions = np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
        counts.sum()
    )
    return np.repeat(test_idx, counts), train_idx[positions]
