"""Counts and ratios for text quality filtering, using built-in Spark expressions.

Words are split on ASCII whitespace and lines on line feeds. Each metric is computed per row, in
O(n log n) time in the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablelens.llm.expressions import let, total

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_counts(text: Column | str) -> Column:
    """Return a struct of bigint counts for the full text, all 0 if it is null or empty.

    Fields: ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in
    any repeated 8-gram); ``n_lines`` (non-blank lines); ``n_doubled_words`` (words equal to the
    previous word); ``n_capitals`` (uppercase letters); and ``n_non_letters`` (characters in words
    that are neither Unicode letters nor marks).
    """

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(full_text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(full_text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(
                full_text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")
            ),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    full_text = coalesce(text, lit(""))
    parts = struct(
        regexp_extract_all(full_text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(full_text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        parts, lambda parsed: build_counts(full_text, parsed["words"], parsed["lines"])
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive the metrics used by quality rules from a ``text_counts`` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams exactly. A cheap hash check skips texts with no repeats."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    ngram_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda pos: xxhash64(F.slice(hashes, pos, REPEAT_WINDOW))
        ),
    )
    ngrams = transform(
        starts,
        lambda pos: struct(
            concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW)).alias("words"),
            pos.alias("start"),
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(ngram_hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(sort_array(ngrams), _find_repeat_starts), _count_covered_words)
        )
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, idx: Column) -> Column:
        return ngram["words"].isin(
            *(get(ordered, idx + offset)["words"] for offset in (-1, 1))
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, idx: Column) -> Column:
        return least(start - get(starts, idx - 1), lit(REPEAT_WINDOW))

    return total(transform(starts, count_newly_covered))
