"""Test PPM code lengths against a reference implementation and predictions on held-out data."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import ppm, queries
from tablelens.llm.language_id import filter_by_language_score, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, column, make_df

SYLLABLES = {
    "en": "th he in er an re on ed ly ing",
    "de": "ein ung sch ver ge ich ß ü en er",
}
TRAINING = [
    (lang, generate_text(n, 300, syllables))
    for lang, syllables in SYLLABLES.items()
    for n in range(4)
]


def reference_ppm_bits(training_texts, text, order):
    """Return the code length in bits using byte-level PPM with escape method C and exclusions."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[pos - length : pos]][padded[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                b: n
                for b, n in context_counts[data[pos - length : pos]].items()
                if b not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts))
                    / counts.get(data[pos], len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train(spark, **options):
    invalid_rows = [(None, "unlabelled text"), ("xx", None), ("en", "")]
    return train_language_model(
        make_df(spark, "lang string, text string", TRAINING + invalid_rows), **options
    )


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference_across_windows(spark, monkeypatch, order):
    model = train(spark, order=order)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(9, 80, syllables) for syllables in SYLLABLES.values()
    ]
    expected = [
        [
            reference_ppm_bits(
                [t for label, t in TRAINING if label == lang], text, order
            )
            for lang in model.trees
        ]
        for text in texts
    ]
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", 101)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-9)


def test_pruned_model_probabilities_sum_to_one(spark):
    for tree in train(spark, max_ngrams=200).trees.values():
        assert 50 < len(tree._keys) - 1 <= 100
        for context in (b"ing", b"ein", b"zzz", b"\xff\xff\xff"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_filter_keeps_only_trained_languages(spark):
    known_lang_texts = [
        generate_text(20, 12, syllables) for syllables in SYLLABLES.values()
    ]
    docs = documents(
        spark,
        enumerate(
            [*known_lang_texts, None, "", "123 !?", "Совсем другой язык", "日本語"]
        ),
    )
    filtered_df = filter_by_language_score(docs, train(spark))
    assert filtered_df.columns == docs.columns and column(filtered_df, "doc_id") == [
        0,
        1,
    ]
    untrained_model = train_language_model(docs.limit(0))
    assert column(filter_by_language_score(docs, untrained_model), "doc_id") == [
        0,
        1,
        5,
        6,
    ]


def test_predict_breaks_ties_alphabetically_and_returns_und_when_untrained(spark):
    tied_df = make_df(
        spark,
        "lang string, text string",
        [(lang, generate_text(0, 99)) for lang in "ba"],
    )
    for training_df, expected in (
        (tied_df, ("a", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = tied_df.select(
            train_language_model(training_df).predict("text").alias("best")
        )
        assert_rows_equal(
            predictions_df.select("best.lang", "best.score"), [expected] * 2
        )


def test_report_covers_every_row(spark, corpus, rows):
    report = queries.language_id(spark, corpus).collect()
    assert all(0 <= row.score <= 1 for row in report)
    assert_rows_equal(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in report],
        [
            (
                n,
                n is not None and zlib.crc32(b"%d" % n) % 3 == 1,
                any(map(str.isalpha, text or "")),
            )
            for n, text in rows
        ],
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.load_documents(spark, sample_dir)
    mislabel_expr = "if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang) AS lang"
    docs.selectExpr("doc_id", "text", mislabel_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = (
        queries.language_id(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    accuracy, n_leaked = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "count_if(lang_pred = 'wrong')"
    ).first()
    assert accuracy >= 0.98 and n_leaked == 0
