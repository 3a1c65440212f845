"""Test quality metrics against a pure-Python reference and learned rules on held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tablelens.llm import queries
from tablelens.llm.decision_list import Condition, Rule, learn_rules
from tablelens.llm.quality_rules import evaluate_quality, learn_quality_rules
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import assert_rows_equal, get_executed_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed


def test_report_matches_reference_without_python_udfs_or_shuffle(spark, corpus, rows):
    report = queries.quality_rules(spark, corpus)
    actual = report.collect()
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in actual],
        [reference_quality_metrics(*row) for row in rows],
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in actual
    )
    assert not any(
        node in get_executed_plan(report) for node in ("Python", "Arrow", "Exchange")
    )


def test_overlapping_repeats_and_thresholds(spark):
    rng, ngram = random.Random(0), "a b c d e f g h"
    texts = ["".join(rng.choices(["a ", "b ", "a\n", " "], k=n)) for n in range(90)]
    texts += [
        ngram,
        f"{ngram} {ngram}",
        "x " * 8,
        "x " * 9,
        "a\n a\na\n \n \n<é>",
        generate_text(0, 19),
        generate_text(0, 20),
    ]
    texts += [f"{ngram} i {generate_text(1, n)} {ngram} i" for n in (41, 42)]
    metrics_df = evaluate_quality(documents(spark, enumerate(texts)), rules=[]).select(
        *BASE_COLUMNS
    )
    assert_rows_equal(
        metrics_df, [reference_quality_metrics(*row) for row in enumerate(texts)]
    )


def test_recovers_ground_truth_rules_from_noisy_labels():
    def make_dataset(seed):
        values = dict(zip("abcd", np.random.default_rng(seed).random((4, 6_000))))
        return values, (values["a"] > 0.8) & (values["b"] <= 0.5) | (values["c"] > 0.95)

    train_features, train_labels = make_dataset(0)
    rules = learn_rules(
        train_features, train_labels ^ (np.random.default_rng(9).random(6_000) < 0.03)
    )
    test_features, test_labels = make_dataset(1)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) <= 4


def test_random_or_single_class_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    features = {"a": rng.random(900), "b": rng.random(900), "constant": np.zeros(900)}
    for labels in (rng.random(900) < 0.15, np.ones(900, bool), np.zeros(900, bool)):
        assert learn_rules(features, labels) == []


def test_rejected_by_reports_first_matching_rule(spark):
    above_25 = Condition("n_words", True, 25)
    at_most_30 = Condition("n_words", False, 30)
    docs = documents(spark, [(n, generate_text(n, n)) for n in (25, 30, 31)])
    evaluated_df = evaluate_quality(
        docs, [Rule((above_25, at_most_30)), Rule((above_25,))]
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", "rejected_by", "kept"),
        [
            (25, None, True),
            (30, "n_words > 25 AND n_words <= 30", False),
            (31, "n_words > 25", False),
        ],
    )


def test_learned_rules_separate_low_and_high_quality_held_out_docs(spark, sample_dir):
    docs = queries.load_documents(spark, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rules = learn_quality_rules(docs, labels_df.filter("doc_id % 4 > 0"))
    evaluated_df = evaluate_quality(docs, rules).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    low_quality_pass_rate, high_quality_pass_rate = evaluated_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 0)",
        "avg(int(kept)) FILTER (WHERE quality = 1 AND NOT base_failed)",
    ).first()
    assert low_quality_pass_rate <= 0.1 and high_quality_pass_rate >= 0.98
