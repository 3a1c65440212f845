"""Test template automata against equivalent regexes and standard templates on real notices."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelens.llm import queries
from tablelens.llm.license_notices import standard_templates
from tablelens.llm.license_scan import scan_licenses
from tablelens.llm.license_templates import Template, split_words
from tests.llm.corpus import ascii_lower, documents, generate_text
from tests.support import assert_rows_equal, column

# The copyright holders are made up for the tests.
MIT = """// Copyright (c) 2020 Example Works
// Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
// associated documentation files (the "Software"), to deal in the Software without restriction,
// including without limitation the rights to use, copy, modify, merge, publish, distribute,
// sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
// furnished to do so, subject to the following conditions: The above copyright notice and this
// permission notice shall be included in all copies or substantial portions of the Software."""

GPL = """you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2 of the License"""

# (template markup, equivalent regex) pairs, where each word is a single letter.
LEAVES = [("a", "a"), ("b", "b"), ('<<var;name="x";match="a b|c|">>', "(?:ab|c|)")]
LEAVES += [
    (f'<<var;name="x";match="{wildcard}">>', wildcard)
    for wildcard in (".{1,2}", ".{0,1}", ".+", ".*")
]


def join_template_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(parts):
    markup, pattern = join_template_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


regions = st.recursive(
    st.sampled_from(LEAVES),
    lambda children: st.lists(children).map(optional),
    max_leaves=4,
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(regions, max_size=3),
    st.lists(regions, max_size=3),
    st.text("abc", max_size=9),
)
def test_automaton_agrees_with_equivalent_regex(before, after, letters):
    markup, pattern = join_template_parts([*before, ("c", "c"), *after])
    spans = [(start, end) for end in range(len(letters) + 1) for start in range(end)]
    expected = {span for span in spans if re.fullmatch(pattern, letters[slice(*span)])}
    actual = {
        match[:2]
        for match in Template("t", markup).matches([c.encode() for c in letters])
    }
    assert actual <= expected and {end for _, end in actual} == {
        end for _, end in expected
    }


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (MIT, {"mit"}),
        (
            MIT.replace("notice shall", "notice (including the next paragraph) shall"),
            {"mit"},
        ),
        (MIT.replace("without restriction", "with restrictions"), set()),
        (MIT.replace("and/or sell ", ""), set()),
        (GPL, {"gpl-2"}),
        (GPL.replace("GNU", "GNU Lesser").replace("2", "2.1"), {"lgpl-2.1"}),
        ("Licensed under the Apache Licence, v2.0.", {"apache-2"}),
        ("# SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", {"cc-by-nc-sa"}),
        ("Licensed under CC BY 4.0", {"cc-by"}),
        ("They studied at MIT, got a driving license and flew an Apache.", set()),
    ],
)
def test_required_text_must_match_exactly(text, labels):
    words = split_words(text.encode())
    assert {t.label for t in standard_templates() if any(t.matches(words))} == labels


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        'a <<var;match="[0-9]">>',
        "",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="faulty"):
        Template("faulty", markup)


def test_locates_and_scores_notice_at_end_of_long_text(spark):
    docs = documents(spark, [(1, f"{generate_text(0, 50_000)}\n{MIT}")])
    ((n_words, (notice,)),) = docs.select(scan_licenses("text")).first()
    assert (notice.label, notice.start, notice.end) == ("mit", 50_000, n_words)
    assert notice.score == pytest.approx(1 - 12 / (n_words - 50_000))


def test_report_finds_all_base_phrase_occurrences(spark, corpus, rows):
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = {
            pos: label
            for phrase, label in queries.LICENSE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted({*matches.values()})),
            )
        )
    report = queries.license_scan(spark, corpus).collect()
    assert_rows_equal([row[:6] for row in report], expected)
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_templates_detect_licenses_missed_by_base_phrases(spark, sample_dir):
    assert "gpl-3" in column(
        queries.license_scan(spark, sample_dir).filter("n_base = 0"), "labels"
    )
