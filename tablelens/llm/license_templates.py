"""License templates with optional and replaceable regions, compiled to word-level automata.

Templates use the SPDX license template markup::

    <<beginOptional>> ... <<endOptional>>     optional text, which may be nested
    <<var;name="...";match="...">>            replaceable text

Case, punctuation and whitespace are ignored; all other text must match exactly.
Because matching is word-based, ``match`` is either alternatives such as ``"licence|license"``, or a
wildcard: ``.+``, ``.*`` or ``.{m,n}``, where the bounds count words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)(.*?)>>", re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d*)\}")

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A to Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Match(NamedTuple):
    """A span of words from ``start`` to ``end`` (exclusive), with ``n_literal`` literal matches."""

    start: int
    end: int
    n_literal: int


class Template:
    """A nondeterministic finite automaton (NFA) with states numbered in template order."""

    def __init__(self, label: str, markup: str) -> None:
        self.label, self.mandatory = label, set()
        # Per state: the word transition (None matches any word) and the epsilon transitions.
        self._steps: dict[int, tuple[bytes | None, int]] = {}
        self._skips: list[list[int]] = [[]]
        optional_starts: list[int] = []
        parts = _MARKUP_PATTERN.split(markup)
        for text, tag, attributes in zip(
            parts[::3], [*parts[1::3], ""], [*parts[2::3], ""]
        ):
            if "<<" in text:
                raise ValueError(f"{label}: unknown markup in {text!r}")
            words = split_words(text.encode())
            self._add_words(words)
            self.mandatory.update([] if optional_starts else words)
            if tag == "var":
                self._add_replaceable(attributes)
            elif tag == "beginOptional":
                optional_starts.append(self._last)
                self._add_junction([self._last])
            elif tag == "endOptional":
                if not optional_starts:
                    raise ValueError(
                        f"{label}: an optional region ends that never began"
                    )
                self._add_junction([optional_starts.pop(), self._last])
        if optional_starts or not self.mandatory:
            raise ValueError(
                f"{label}: an optional region is open, or no wording is mandatory"
            )

        self._reach: list[set[int]] = [{state} for state in range(len(self._skips))]
        for state in reversed(range(len(self._skips))):
            self._reach[state].update(
                *(self._reach[target] for target in self._skips[state])
            )
        self._openers = {
            self._steps[state][0] for state in self._reach[0] if state in self._steps
        }

    def matches(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield the best match for each end position in ``words``, in a single pass.

        Among matches with the same end position, the best has the most literal words. Ties are
        broken by the latest start.
        """
        start_words, threads = self._openers, {}
        for position, word in enumerate(words):
            if word in start_words or None in start_words:
                for state in self._reach[0]:
                    threads[state] = max(threads.get(state, ()), (0, position))
            if threads:
                threads = self._advance(threads, word)
                if self._last in threads:
                    n_literal, start = threads[self._last]
                    yield Match(start, position + 1, n_literal)

    def _advance(self, threads: dict[int, tuple], word: bytes) -> dict[int, tuple]:
        next_threads: dict[int, tuple] = {}
        for state, (n_literal, start) in threads.items():
            if state in self._steps and self._steps[state][0] in (word, None):
                expected, next_state = self._steps[state]
                thread = n_literal + (expected is not None), start
                for target in self._reach[next_state]:
                    next_threads[target] = max(next_threads.get(target, ()), thread)
        return next_threads

    @property
    def _last(self) -> int:
        return len(self._skips) - 1

    def _add_junction(self, sources: Sequence[int]) -> None:
        """Add a state with an epsilon transition from each state in ``sources``."""
        self._skips.append([])
        for source in sources:
            self._skips[source].append(self._last)

    def _add_words(self, words: Sequence[bytes | None]) -> None:
        for word in words:
            self._steps[self._last] = word, self._last + 1
            self._skips.append([])

    def _add_replaceable(self, attributes: str) -> None:
        match = re.search(r'match="(.*)"\s*$', attributes, re.DOTALL)
        pattern = (
            {".+": ".{1,}", ".*": ".{0,}"}.get(match[1], match[1]) if match else ".{1,}"
        )
        exit_states, entry_state = [], self._last
        if wildcard := _WILDCARD_PATTERN.fullmatch(pattern):
            self._add_words([None] * int(wildcard[1]))
            if not wildcard[2]:
                self._steps[self._last] = None, self._last
            for _ in range(int(wildcard[1]), int(wildcard[2] or 0)):
                exit_states.append(self._last)
                self._add_words([None])
            exit_states.append(self._last)
        elif re.search(r"[\\()\[\]{}*+?^$]", pattern):
            raise ValueError(
                f"{self.label}: {pattern!r} is neither a wildcard nor alternatives"
            )
        else:
            for alternative in pattern.split("|"):
                self._add_junction([entry_state])
                self._add_words(split_words(alternative.encode()))
                exit_states.append(self._last)
        self._add_junction(exit_states)
