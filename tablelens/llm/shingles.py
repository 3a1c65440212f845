"""Word shingle sets as 64-bit hashes, and exact Jaccard similarity matching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tablelens.llm.batches import to_list_array, lengths_to_offsets

# An odd multiplier with good bit dispersion: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width``
    words produces one shingle, or none if it has no words.
    """
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.zeros(max(len(words) - width + 1, min(len(words), 1)), np.uint64)
        for offset in range(min(width, len(words))):
            shingles += hashes[offset : offset + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> 32
        shingles.sort()
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    """Return ``shingle_sets`` as Arrow lists of signed 64-bit integers."""
    sets = list(shingle_sets(texts, width))
    return to_list_array(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
    )


def jaccard_matcher(
    sets: pa.ListArray, threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a function that tests one set against others for Jaccard similarity >= ``threshold``.

    Each set is delta-encoded against the shingles present in a majority of ``sets``. This preserves
    all symmetric differences and reduces near-duplicates to a few edits.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_ids, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(sets)
    majority_mask = is_majority[shingle_ids]
    is_missing = np.ones((len(sets), is_majority.sum()), bool)
    is_missing[
        set_ids[majority_mask],
        lengths_to_offsets(is_majority)[shingle_ids[majority_mask]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.append(set_ids[~majority_mask], missing_rows)
    edits = np.append(
        shingle_ids[~majority_mask], np.flatnonzero(is_majority)[missing_cols]
    )
    n_edits = np.bincount(set_ids, minlength=len(sets))
    is_shared = np.bincount(edits)[edits] > 1
    set_ids, edits = set_ids[is_shared], edits[is_shared]

    def meets_threshold(query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        has_edit = np.zeros(len(counts), bool)
        has_edit[edits[set_ids == query_id]] = True
        n_shared_edits = np.bincount(set_ids[has_edit[edits]], minlength=len(sets))[
            candidate_ids
        ]
        n_different = (
            n_edits[query_id] + n_edits[candidate_ids] - 2 * n_shared_edits
        ) * (candidate_ids != query_id)
        n_union = (sizes[query_id] + sizes[candidate_ids] + n_different) // 2
        return (
            threshold.denominator * (n_union - n_different)
            >= threshold.numerator * n_union
        )

    return meets_threshold
