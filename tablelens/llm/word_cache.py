"""Word-level token cache, so that each distinct word is encoded only once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tablelens.llm.batches import BATCH_BYTES, lengths_to_offsets

ID_LIST_TYPE = pa.list_(pa.int32())


def word_batches(
    data: np.ndarray, offsets: np.ndarray, separators: bytes, batch_bytes: int
) -> Iterator[np.ndarray]:
    """Split texts at safe boundaries and yield word offsets in batches of about ``batch_bytes``.

    A boundary is safe at the end of a text, or before one of ``separators`` if the preceding
    character is definitely not whitespace. A long text can therefore span several batches, but a
    span with no safe boundary is never split, regardless of its length.
    """
    batch_bounds = np.linspace(
        0, len(data), max(round(len(data) / batch_bytes), 1) + 1
    ).astype(np.int64)
    start = 0
    for low, high in zip(batch_bounds[:-1] + 1, batch_bounds[1:] + 1):
        is_boundary = np.zeros(high - low, bool)
        chunk = data[low:high]
        for separator in separators:
            is_boundary[: len(chunk)] |= chunk == separator
        positions = np.flatnonzero(is_boundary) + low
        is_boundary[positions[_may_follow_white_space(data, positions)] - low] = False
        is_boundary[offsets[(low <= offsets) & (offsets < high)] - low] = True
        if is_boundary.any():
            word_offsets = np.append(start, np.flatnonzero(is_boundary) + low)
            start = word_offsets[-1]
            yield word_offsets


def _may_follow_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_bytes = data[positions - 1]
    maybe_whitespace = prev_bytes <= 0x20
    multibyte_idx = np.flatnonzero(prev_bytes >= 0x80)
    two_byte_lead = data[positions[multibyte_idx] - 2]
    three_byte_lead = data[positions[multibyte_idx] - 3]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    maybe_whitespace[multibyte_idx] = (two_byte_lead == 0xC2) | (
        (0xE1 <= three_byte_lead) & (three_byte_lead <= 0xE3)
    )
    return maybe_whitespace


class WordCache:
    """Encodes texts by concatenating the cached token ids of their words.

    ``encode_words`` maps an array of words to lists of token ids. No token may span a safe boundary
    before one of ``separators``; with no separators, each text is treated as one word. Texts are
    passed as the ``data`` and ``offsets`` from ``get_byte_buffers``. When cached words exceed
    ``max_bytes``, all but the oldest quarter, which holds the common words, are evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        separators: bytes,
        batch_bytes: int = BATCH_BYTES,
        max_bytes: int = 8 * 2**20,
    ) -> None:
        self._encode_words = encode_words
        self._separators = separators
        self._batch_bytes = batch_bytes
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each text without materialising its token ids."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        for _, batch_counts in self._batches(data, offsets):
            counts += batch_counts
        return counts

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        id_chunks = [np.zeros(0, np.int32)]
        for cache_indices, batch_counts in self._batches(data, offsets):
            counts += batch_counts
            id_chunks.append(self._ids.take(cache_indices).flatten().to_numpy())
        return np.concatenate(id_chunks), lengths_to_offsets(counts)

    def _batches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each batch, yield the cache index of each word and the token count per text."""
        for word_offsets in word_batches(
            data, offsets, self._separators, self._batch_bytes
        ):
            buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
            cache_indices = self._learn(
                pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
            )
            token_offsets = lengths_to_offsets(
                self._ids.value_lengths().to_numpy()[cache_indices]
            )
            yield cache_indices, np.diff(
                token_offsets[np.searchsorted(word_offsets[:-1], offsets)]
            )

    def _learn(self, words: pa.Array) -> np.ndarray:
        while len(self._words) and self._words.nbytes > self._max_bytes:
            n_retained = len(self._words) // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_array.dictionary
        if len(self._words) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(self._words[n_cached:])]
            )
        return dict_array.indices.to_numpy()[n_cached:]
