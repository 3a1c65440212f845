"""Bulk encoding with tokenizers in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tablelens.llm.batches import (
    BATCH_BYTES,
    get_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    release_memory,
)
from tablelens.llm.tokenizer_files import read_tokenizer
from tablelens.llm.word_cache import ID_LIST_TYPE, WordCache

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A separator followed by a short run of printable characters whose categories are the same in all
# Unicode versions in use.
_PLAIN_WORD_PATTERN = r"^[ \n][!-~\x{A1}-\x{52F}]{1,100}$"


class JsonTokenizer:
    """Matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Safe split boundaries are only known for byte-level pre-tokenizers; other tokenizers receive
    whole texts. If a byte-level tokenizer's merges are also ordered by token id, plain words are
    encoded with ``tiktoken``, which produces the same ids several times faster.
    """

    def __init__(self, path: str) -> None:
        self._definition = read_tokenizer(path).decode()
        spec = json.loads(self._definition)
        self._added = [token["content"] for token in spec["added_tokens"]]
        self.separators = b" \n" if _splits_before_white_space(spec) else b""
        self._ranks = (
            _build_merge_ranks(spec["model"], self._library())
            if self.separators
            else None
        )
        del spec
        release_memory()

    def word_cache(self, batch_bytes: int = BATCH_BYTES) -> WordCache:
        """Create a new caching encoder for a single task."""
        get_tokenizer = cache(self._library)

        def encode_with_tokenizers(words: pa.Array) -> pa.ListArray:
            encoded = get_tokenizer().encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            return pa.array([word.ids for word in encoded], ID_LIST_TYPE)

        if self._ranks is None:
            return WordCache(encode_with_tokenizers, self.separators, batch_bytes)
        rank_encoder = _RankEncoder(self._ranks)

        def encode_with_fallback(words: pa.Array) -> pa.ListArray:
            is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
            for added_token in self._added:
                is_plain = pc.and_not(is_plain, pc.match_substring(words, added_token))
            fallback = pc.invert(is_plain)
            ids = [
                rank_encoder(words.filter(is_plain)),
                encode_with_tokenizers(words.filter(fallback)),
            ]
            return pa.concat_arrays(ids).take(
                pc.subtract(pc.rank(fallback, tiebreaker="first"), 1)
            )

        return WordCache(encode_with_fallback, self.separators, batch_bytes)

    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _RankEncoder:
    """Encodes plain words concatenated at safe boundaries, then splits the token ids by word."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_byte_buffers(words)
        ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(np.int32)
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets), ids
        )


def _splits_before_white_space(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in spec["added_tokens"]
        )
    )


def _build_merge_ranks(model: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if merging by lowest id may not match the merge list.

    The two are equivalent if ids increase along the list and every token encodes to itself, because
    adjacent tokens can then only form a token if they are exactly the pair listed for that merge.
    """
    # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if "merges" not in model or any(map(model.get, unsupported)):
        return None
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, [*printable, *remapped]), *merged]
    vocabulary = model["vocab"]
    if (
        any(token not in vocabulary for token in tokens)
        or any(
            vocabulary[prev] >= vocabulary[curr]
            for prev, curr in zip(merged, merged[1:])
        )
        or any(len(parts) != 1 for parts in map(tokenizer.model.tokenize, merged))
    ):
        return None
    return {
        token.translate(remapped).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
