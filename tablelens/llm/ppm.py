"""Byte-level prediction by partial matching (PPM) with static counts.

A byte is encoded in the longest context seen in training. If it never followed that context, an
escape is encoded and the model backs off to the next shorter context, excluding the bytes already
ruled out. The escape count is the number of distinct successors (method C), and unseen bytes share
a uniform distribution. The result is the exact length of an arithmetic code.

An n-gram is packed into an integer with the most recent byte lowest. A *key* adds a sentinel 1 bit
above the highest byte, so n-grams of all lengths can share a table and ``key >> 8`` is the key of
the context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_ORDER = 6

_WINDOW_BYTES = 2 * 2**20


def ngram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams and window-relative text offsets for each window of ``data``.

    Each n-gram holds a byte and the ``order`` bytes before it. Texts are left-padded with 0xFF,
    which never occurs in UTF-8.
    """
    dtype = np.uint32 if order < 4 else np.uint64
    padded = np.append(np.zeros(order, np.uint8), data)
    for start in range(0, len(data), _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, len(data))
        ngrams = np.zeros(end - start, dtype)
        for position in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + position : end + position]
        for position in range(order):
            indices = (
                offsets[(start <= offsets + position) & (offsets + position < end)]
                + position
            )
            ngrams[indices - start] |= dtype(256 ** (order + 1) - 256 ** (position + 1))
        yield ngrams, np.clip(offsets, start, end) - start


class ContextTree:
    """Next-byte counts for one language's contexts of up to ``order`` bytes.

    ``keys`` must include all suffixes of every n-gram it contains.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_indices = np.argsort(keys)
        self.order = order
        # Index 0 of both tables is reserved for unseen keys.
        self._keys = np.append(0, keys[sort_indices])
        self._counts = np.append(0, counts[sort_indices])
        self._contexts, nodes = np.unique(self._keys >> 8, return_inverse=True)
        self._totals = np.bincount(nodes, self._counts)
        self._n_followers = np.bincount(nodes, self._counts > 0)
        backoff_keys = np.zeros_like(self._keys)
        for length in range(2, order + 2):
            length_mask = self._keys >> 8 * length == 1
            backoff_keys[length_mask] = _suffix_keys(
                self._keys[length_mask], length - 1
            )
        # Total count of a context's successors in the next shorter context, excluded on escape.
        self._ruled_out = np.bincount(
            nodes, self._counts[_lookup_indices(self._keys, backoff_keys)]
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        prev_nodes = np.zeros(len(ngrams), np.int64)
        for length in range(self.order + 1, 0, -1):
            keys = _suffix_keys(ngrams[pending].astype(np.int64), length)
            nodes = _lookup_indices(self._contexts, keys >> 8)
            counts = self._counts[_lookup_indices(self._keys, keys)]
            escapes = self._n_followers[nodes] - self._n_followers[prev_nodes]
            totals = self._totals[nodes] - self._ruled_out[prev_nodes] + escapes
            frequencies = np.where(counts > 0, counts, escapes)
            bits[pending] += np.log2(np.maximum(totals, 1) / np.maximum(frequencies, 1))
            pending = pending[counts == 0]
            prev_nodes = nodes[counts == 0]
        bits[pending] += np.log2(256 - self._n_followers[prev_nodes])
        return bits


def _suffix_keys(ngrams: np.ndarray, length: int) -> np.ndarray:
    return (ngrams & (256**length - 1)) | 256**length


def _lookup_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(table, keys, side="right") - 1
    return np.where(table[indices] == keys, indices, 0)
