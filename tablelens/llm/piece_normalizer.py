"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tablelens.llm.batches import lengths_to_offsets, concat_ranges

_SPACE_BYTE = 0x20
SPACE_MARK = "▁"


class AlignedTexts(NamedTuple):
    """Concatenated normalised texts, delimited by ``offsets``, with space marks as plain spaces.

    ``origins`` maps each byte of ``data`` to the start offset of the source characters that
    produced it. ``ends`` holds the end offset of each source text, excluding any trimmed suffix.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """A model's precompiled character map: a double-array trie, then null-terminated replacements.

    Each of the user-defined ``symbols`` adds a rule that leaves the symbol unchanged and takes
    precedence over any compiled rule that starts at the same byte.
    """

    def __init__(self, compiled_map: bytes, symbols: Sequence[str] = ()) -> None:
        n_bytes = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", n_bytes // 4, 4).astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._has_rule = (units & 0x100) > 0
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        replacements = bytearray(compiled_map[4 + n_bytes :])
        self._symbols = {}
        for symbol in sorted(map(str.encode, symbols), key=len):
            self._symbols[symbol] = len(replacements)
            replacements += symbol + b"\0"
        self._replacements = np.frombuffer(replacements, np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace leftmost-longest matches, returning the output bytes and their source offsets."""
        starts, ends, values = self._longest_matches(data, offsets)
        selected = _select_leftmost_matches(starts, ends)
        starts = starts[selected]
        ends = ends[selected]
        values = values[selected]
        sizes = self._terminators[np.searchsorted(self._terminators, values)] - values
        output_lengths = np.ones(len(data), np.int32)
        output_lengths[concat_ranges(starts, ends - starts)] = 0
        output_lengths[starts] = sizes
        origins = np.repeat(np.arange(len(data), dtype=np.int32), output_lengths)
        rewritten = data[origins]
        replaced_indices = concat_ranges(
            lengths_to_offsets(output_lengths)[starts], sizes
        )
        rewritten[replaced_indices] = self._replacements[concat_ranges(values, sizes)]
        return rewritten, origins

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the longest match at every character with a vectorised, byte-by-byte trie walk."""
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[offsets] = True
        ends, values = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(~_is_continuation_byte(data))
        depth = 0
        nodes = np.full(len(starts), self._jumps[0])
        while len(starts):
            next_bytes = data[starts + depth]
            nodes ^= next_bytes
            is_active = (self._labels[nodes] == next_bytes) & (next_bytes > 0)
            starts = starts[is_active]
            nodes = nodes[is_active]
            depth = depth + 1
            matched = self._has_rule[nodes]
            nodes ^= self._jumps[nodes]
            ends[starts[matched]] = starts[matched] + depth
            values[starts[matched]] = self._values[nodes[matched]]
            is_active = ~is_text_end[starts + depth]
            starts = starts[is_active]
            nodes = nodes[is_active]
        for symbol, starts in self._symbol_matches(data, is_text_end):
            ends[starts], values[starts] = starts + len(symbol), self._symbols[symbol]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], values[starts]

    def _symbol_matches(
        self, data: np.ndarray, is_text_end: np.ndarray
    ) -> Iterator[tuple[bytes, np.ndarray]]:
        """Yield each symbol, shortest first, with its match offsets. Matches never span texts."""
        starts_by_byte = {
            lead: np.flatnonzero(data == lead) for lead in {s[0] for s in self._symbols}
        }
        for symbol in self._symbols:
            starts = starts_by_byte[symbol[0]]
            for depth, byte in enumerate(symbol[1:], start=1):
                starts = starts[~is_text_end[starts + depth]]
                starts = starts[data[starts + depth] == byte]
            yield symbol, starts


class Normalizer:
    """Applies a model's character map, followed by its whitespace settings."""

    def __init__(
        self,
        compiled_map: bytes,
        symbols: Sequence[str],
        squeeze_spaces: bool,
        leading_space: bool,
    ) -> None:
        self._map = CharacterMap(compiled_map, symbols) if compiled_map else None
        self._squeeze_spaces = squeeze_spaces
        self._leading_space = leading_space

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Normalise texts in the format returned by ``get_byte_buffers``."""
        if self._map:
            data, origins = self._map.rewrite(data, offsets)
        else:
            origins = np.arange(len(data), dtype=np.int32)
        continuation_indices = np.flatnonzero(_is_continuation_byte(data))
        for _ in range(3):
            origins[continuation_indices] = origins[continuation_indices - 1]

        ends = offsets[1:]
        if self._squeeze_spaces:
            data, origins = _replace_space_marks(
                *_collapse_spaces(data, origins, offsets)
            )
            data, origins, ends = _trim_trailing_spaces(data, origins, offsets)
        else:
            data, origins = _replace_space_marks(data, origins)
        bounds = _map_offsets(origins, offsets)
        if self._leading_space:
            is_nonempty = np.diff(bounds if self._squeeze_spaces else offsets) > 0
            starts = bounds[:-1][is_nonempty]
            prefix_origins = (
                origins[starts] if self._squeeze_spaces else offsets[:-1][is_nonempty]
            )
            data = np.insert(data, starts, _SPACE_BYTE)
            origins = np.insert(origins, starts, prefix_origins)
            bounds = bounds + lengths_to_offsets(is_nonempty)
        return AlignedTexts(data, bounds, origins, ends)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _map_offsets(origins: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(origins, source_offsets.astype(origins.dtype))


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the matches a left-to-right scan selects, looping only over overlaps."""
    selected = np.ones(len(starts), bool)
    overlapping = np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
    last_end = 0
    for index in overlapping.tolist():
        if selected[index - 1]:
            last_end = ends[index - 1]
        selected[index] = starts[index] >= last_end
    return selected


def _find_space_runs(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of spaces, split at text boundaries."""
    is_space = data == _SPACE_BYTE
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = is_space[1:] & is_space[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(is_space & ~continues_run[:-1]),
        np.flatnonzero(is_space & ~continues_run[1:]) + 1,
    )


def _collapse_spaces(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop leading spaces and collapse other runs to the output of their first source character."""
    bounds = _map_offsets(origins, offsets)
    starts, ends = _find_space_runs(data, bounds)
    spaces = concat_ranges(starts, ends - starts)
    run_starts = np.repeat(starts, ends - starts)
    drop_indices = spaces[
        (origins[spaces] != origins[run_starts]) | np.isin(run_starts, bounds)
    ]
    return np.delete(data, drop_indices), np.delete(origins, drop_indices)


def _replace_space_marks(
    data: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace literal space marks with plain spaces, since the model treats them the same."""
    lead, middle, last = SPACE_MARK.encode()
    starts = np.flatnonzero(data == lead)
    starts = starts[(data[starts + 1] == middle) & (data[starts + 2] == last)]
    if not len(starts):
        return data, origins
    data = data.copy()
    drop_indices = np.append(starts + 1, starts + 2)
    data[starts] = _SPACE_BYTE
    return np.delete(data, drop_indices), np.delete(origins, drop_indices)


def _trim_trailing_spaces(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop trailing spaces, also returning the trimmed end offset of each source text."""
    bounds = _map_offsets(origins, offsets)
    starts, ends = _find_space_runs(data, bounds)
    is_trailing = np.isin(ends, bounds)
    starts = starts[is_trailing]
    ends = ends[is_trailing]
    source_ends = offsets[1:].copy()
    source_ends[np.searchsorted(bounds, ends) - 1] = origins[starts]
    drop_indices = concat_ranges(starts, ends - starts)
    return np.delete(data, drop_indices), np.delete(origins, drop_indices), source_ends
