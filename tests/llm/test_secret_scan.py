"""Test that secrets are redacted and false positives are not. All credentials here are fake."""

from __future__ import annotations

import base64
import re

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from tablelens.llm import queries
from tablelens.llm.forest import train_forest
from tablelens.llm.secret_candidates import Finding, features
from tablelens.llm.secret_examples import generate_synthetic_findings
from tablelens.llm.secret_scan import (
    train_default_scanner,
    train_secret_scanner,
    load_vocabulary_words,
)
from tests.llm.corpus import documents, generate_text, sha256
from tests.support import assert_rows_equal, make_df

HEX = "9f2c41d07be85a36c1e4907d5b3fa8620c7d1e95"
FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

SECRETS = {
    'é😀 token = "{}" and so on': HEX,
    "log in with password={} today": HEX[:18],
    "as seen {} in the log": "AKIA" + "Q7ZK3M5XW2JD4HVB",
    "export GH={}": "ghp_" + "r8Tq2LmZx0Vb7NcK4sWd9YhE3uJa6PfG1oXi",
    "postgres://app:{}@db.example.com/shop": "k9Xv2mQp7Lw",
    "Authorization: Bearer {}": "Zq81mXk2Lp0Vb7RtN4sWd9YhE3uJ",
    "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----": (
        base64.encodebytes(bytes.fromhex(sha256("a") + sha256("b"))).decode().strip()
    ),
}
NON_SECRETS = [
    f"fixed in commit {HEX} last week",
    f"sha256: {HEX}{HEX[:24]}",
    "request id 3f2b8c1e-9a47-4d06-b5e2-7c81d0a6f493 failed",
    'api_key = "your_api_key_here"',
    "password=xxxxxxxxxxxx",
    "token: ${DEPLOY_TOKEN}",
    'secret = os.environ["SECRET"]',
    "see how-to-bake-bread-at-home-2021 for more",
]


@pytest.fixture(scope="module")
def dictionary(byte_tokenizer):
    return load_vocabulary_words(byte_tokenizer)


@pytest.fixture(scope="module")
def scanner(spark, dictionary):
    return train_default_scanner(spark, dictionary)


def test_redacts_secrets_and_preserves_other_text(spark, scanner):
    cases = [
        (text.format(value), text.format("[REDACTED]"))
        for text, value in SECRETS.items()
    ]
    cases.append(
        tuple(
            f"{generate_text(0, 50_000)} {first}\n{second}"
            for first, second in zip(*cases[:2])
        )
    )
    cases += [
        (text, text) for text in (*NON_SECRETS, None, "", "A1" * 3 + "x" * 100_000)
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    redacted_df = docs.select("doc_id", scanner.redact("text", "source"))
    assert_rows_equal(redacted_df, enumerate(text for _, text in cases))


def test_classifier_rejects_false_positive_candidates(spark, scanner):
    scans_df = documents(spark, enumerate(NON_SECRETS)).select(
        scanner.scan("text", "source")
    )
    predictions = [
        [candidate.is_secret for candidate in scan.candidates]
        for (scan,) in scans_df.collect()
    ]
    assert predictions == [[False]] * len(NON_SECRETS)


def test_classifier_is_accurate_on_held_out_findings(scanner, dictionary):
    held_out = list(generate_synthetic_findings(list(dictionary), n_each=2_500))[4_000:]
    feature_matrix = np.array(
        [[*features(Finding(*row[:4]), dictionary).values()] for row in held_out]
    )
    predictions = scanner.forest.probabilities(feature_matrix) >= 0.5
    assert np.mean(predictions == [row[4] for row in held_out]) >= 0.98


def test_scanner_learns_path_signal_from_labeled_findings(spark):
    labeled_rows = [
        (path, "key=", HEX, None, path == ".env") for path in (".env", "tests/a.py")
    ] * 30
    custom_scanner = train_secret_scanner(
        make_df(spark, FINDINGS_SCHEMA, [*labeled_rows, (None,) * 5]), [], n_trees=20
    )
    texts_df = make_df(
        spark,
        "text string, path string",
        [(f"key={HEX}", p) for p in ("b/.env", "test_b.py")],
    )
    candidates = dict(
        texts_df.select(
            "path", custom_scanner.scan("text", "path")["candidates"][0]
        ).collect()
    )
    assert candidates["b/.env"].score > candidates["test_b.py"].score
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        train_secret_scanner(make_df(spark, FINDINGS_SCHEMA, labeled_rows[:1]), [])


def test_exported_forest_matches_spark_model_probabilities(spark, monkeypatch):
    rows = np.random.default_rng(0).random((300, 3))
    models = []
    fit = RandomForestClassifier.fit

    def fit_spy(*args):
        models.append(fit(*args))
        return models[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    labeled_rows = zip(rows.tolist(), (rows.sum(axis=1) > 1.5).tolist())
    forest = train_forest(
        make_df(spark, "features array<double>, label boolean", labeled_rows), 5, 4
    )
    expected = [
        models[0].predictProbability(Vectors.dense(row))[1] for row in rows[:50]
    ]
    np.testing.assert_allclose(forest.probabilities(rows[:50]), expected)


def test_report_flags_only_token_assignments(spark, corpus, rows):
    token_pattern = re.compile(r'(?<=token = ")[0-9a-f]{40}', re.IGNORECASE)
    expected = []
    for doc_id, text in rows:
        spans = ",".join(
            f"{match.start()}-{match.end()}"
            for match in token_pattern.finditer(text or "")
        )
        expected.append(
            (doc_id, spans, sha256(token_pattern.sub("[REDACTED]", text or "")))
        )
    assert_rows_equal(
        queries.secret_scan(spark, corpus).select("doc_id", "spans", "redacted_sha256"),
        expected,
    )
