"""Candidate secret detection and feature extraction for the secret classifier.

The patterns deliberately favour recall: they also match checksums, identifiers and placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 80

# API key prefixes used by well-known services.
_TOKEN_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|hf_|eyJ"
_SECRET_NAME_PATTERN = r"password|passwd|passphrase|pwd|secret|token|key|credentials?"

# Group 1 of each pattern captures the candidate. Earlier patterns take precedence on overlap.
_PATTERNS = {
    "private_key": r"PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])\s*-----END",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": rf"""(?i:{_SECRET_NAME_PATTERN})["']?[ \t]*[:=][=>]?[ \t]*["']?([^\s"'`,;]{{6,}})""",
    "issued_key": rf"\b((?:{_TOKEN_PREFIX_PATTERN})[\w-]{{16,}}(?:\.[\w-]{{8,}})*)",
    "opaque": r"([\w+/-]{20,}={0,2})",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}

# An opaque string must contain a digit. In 20+ characters, at least 10 precede or follow it.
_PREFILTER_PATTERNS = _PATTERNS | {"opaque": r"[0-9][\w+/-]{10}|[\w+/-]{10}[0-9]"}

# Keywords that indicate a credential, a non-sensitive identifier or a placeholder.
CONTEXT_KEYWORDS = {
    "credential": """password passwd passphrase pwd secret token key apikey credential credentials
        auth authorization bearer access private""".split(),
    "identifier": """commit sha md hash checksum digest revision etag uuid guid id build version
        integrity fingerprint public trace request https http""".split(),
    "sample": "example sample dummy fake placeholder your changeme redacted xxx".split(),
}

# Path patterns for configuration, example and generated files.
_PATH_KINDS = {
    "settings": re.compile(
        r"env|conf|setting|secret|credential|deploy|ya?ml|properties"
    ),
    "sample": re.compile(r"test|example|sample|fixture|mock|readme|doc|tutorial"),
    "generated": re.compile(r"lock|\.sum|\.min\.|\.svg|\.map|changelog|manifest"),
}

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DICTIONARY_LENGTHS = range(16, 3, -1)


class Candidate(NamedTuple):
    """A character span ``[start, end)`` and the kind of pattern that matched it."""

    start: int
    end: int
    kind: str


class Finding(NamedTuple):
    """A candidate's ``value`` with its surrounding context and source path."""

    path: str
    before: str
    value: str
    after: str


def prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield (row index, pattern kinds) for rows that may have candidates, without decoding text."""
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(_PREFILTER_PATTERNS.values()))
    )
    matched_texts = texts.take(row_indices)
    match_masks = [
        pc.match_substring_regex(matched_texts, pattern).to_pylist()
        for pattern in _PREFILTER_PATTERNS.values()
    ]
    for row_idx, *row_matches in zip(row_indices.to_pylist(), *match_masks):
        yield row_idx, [
            kind for kind, is_match in zip(_PREFILTER_PATTERNS, row_matches) if is_match
        ]


def find_candidates(
    text: str, kinds: Collection[str] = tuple(_PATTERNS)
) -> list[Candidate]:
    """Return the non-overlapping candidates in ``text``, sorted by position."""
    candidates = []
    covered_mask = bytearray(len(text))
    for kind in kinds:
        for match in _COMPILED_PATTERNS[kind].finditer(text):
            start, end = match.span(1)
            if 1 not in covered_mask[start:end] and (
                kind != "opaque" or re.search("[0-9]", match[1])
            ):
                covered_mask[start:end] = b"\1" * (end - start)
                candidates.append(Candidate(start, end, kind))
    return sorted(candidates)


def build_finding(text: str, candidate: Candidate, path: str) -> Finding:
    """Extract a candidate's value and surrounding context from ``text``."""
    start, end, _ = candidate
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    return Finding(path, before, text[start:end], text[end : end + CONTEXT_CHARS])


def features(finding: Finding, dictionary: Collection[str]) -> dict[str, float]:
    """Extract length, character transition, dictionary coverage, path and context features."""
    path, before, value, after = finding
    feature_values = {
        "length": len(value),
        **_transition_features(value),
        "dictionary_coverage": _dictionary_coverage(value.lower(), dictionary),
        "has_issuer_prefix": bool(re.match(_TOKEN_PREFIX_PATTERN, value)),
        "is_reference": bool(
            re.search(r"^[$%<{]|[(\[<{]\w+[)\]>}]|\(\)|[(\[]$", value)
        ),
        "is_assigned": bool(re.search(r"""[:=>]\s*["']?\Z""", before)),
        "is_in_url": before.endswith(":") and after.startswith("@"),
    }
    for kind, pattern in _PATH_KINDS.items():
        feature_values[f"{kind}_path"] = bool(pattern.search(path.lower()))
    words_before = _words(before)[::-1]
    value_words = _words(value)
    words_after = _words(after)
    for kind, keywords in CONTEXT_KEYWORDS.items():
        feature_values[f"{kind}_before"] = _keyword_proximity(words_before, keywords)
        feature_values[f"{kind}_after"] = _keyword_proximity(words_after, keywords)
    feature_values["sample_inside"] = any(
        word in CONTEXT_KEYWORDS["sample"] for word in value_words
    )
    return {name: float(feature) for name, feature in feature_values.items()}


def _transition_features(value: str) -> dict[str, float]:
    """Compute character transition rates. Random strings change class often and rarely repeat."""
    char_classes = "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "_"
        for c in value
    )
    transitions = list(map(str.__add__, char_classes, char_classes[1:]))
    bigrams = list(zip(value, value[1:]))
    counts = {
        "letter_digit_steps": sum(
            pair in ("a9", "9a", "A9", "9A") for pair in transitions
        ),
        "case_steps": sum(pair in ("aA", "Aa") for pair in transitions),
        "symbol_steps": sum("_" in pair for pair in transitions),
        "digit_steps": transitions.count("99"),
        "counting_steps": sum(
            ord(curr) - ord(prev) in (0, 1) for prev, curr in bigrams
        ),
        "distinct_steps": len(set(bigrams)),
    }
    return {name: count / max(len(transitions), 1) for name, count in counts.items()}


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of ``value`` covered by dictionary words, using greedy longest match."""
    pos = n_covered = 0
    while pos < len(value):
        substrings = (value[pos : pos + length] for length in _DICTIONARY_LENGTHS)
        word = next(
            (substring for substring in substrings if substring in dictionary), ""
        )
        pos, n_covered = pos + max(len(word), 1), n_covered + len(word)
    return n_covered / max(len(value), 1)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _keyword_proximity(words: list[str], keywords: Collection[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
