"""Secret detection and redaction: broad regexes, then a random forest to filter false positives."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from tablelens.llm.batches import to_valid_utf8
from tablelens.llm.forest import Forest, train_forest
from tablelens.llm.secret_candidates import (
    Finding,
    features,
    find_candidates,
    build_finding,
    prefilter_texts,
)
from tablelens.llm.secret_examples import generate_synthetic_findings
from tablelens.llm.tokenizer_files import read_tokenizer

REDACTED = "[REDACTED]"

_CANDIDATE_SCHEMA = "start int, end int, kind string, score double, is_secret boolean"
_CANDIDATE_ARROW_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "score": pa.float64(),
    "is_secret": pa.bool_(),
}


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if its random forest score is at least ``min_score``."""

    forest: Forest
    dictionary: frozenset[str]
    min_score: float = 0.5

    def scan(self, text: Column | str, path: Column | str) -> Column:
        """Return a struct of all ``candidates`` and the ``redacted`` text (null if no secrets).

        Each candidate has ``start`` and ``end`` character offsets, ``kind``, ``score`` and
        ``is_secret``. Its value is omitted so that reports do not leak secrets. ``path`` is the
        text's source path and may be null. Null or empty text has no candidates. Rows are scanned
        independently.
        """

        @arrow_udf(f"candidates array<struct<{_CANDIDATE_SCHEMA}>>, redacted string")
        def scan_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            result_fields = {
                "candidates": pa.list_(pa.struct(_CANDIDATE_ARROW_FIELDS)),
                "redacted": pa.string(),
            }
            for texts, paths in batches:
                results = [([], None)] * len(texts)
                for idx, kinds in prefilter_texts(texts):
                    results[idx] = self._scan_text(
                        texts[idx].as_py(), paths[idx].as_py(), kinds
                    )
                yield pa.array(results, pa.struct(result_fields))

        return scan_batches(to_valid_utf8(text), to_valid_utf8(path))

    def redact(self, text: Column | str, path: Column | str) -> Column:
        """Replace each secret in ``text`` with ``[REDACTED]``. Nulls are preserved."""
        return coalesce(self.scan(text, path)["redacted"], text)

    def _scan_text(
        self, text: str, path: str, kinds: list[str]
    ) -> tuple[list[tuple], str | None]:
        candidates = find_candidates(text, kinds)
        feature_rows = [
            [*features(build_finding(text, c, path), self.dictionary).values()]
            for c in candidates
        ]
        scores = (
            self.forest.probabilities(np.array(feature_rows)).tolist()
            if candidates
            else []
        )
        scored_candidates, clean_segments, pos = [], [], 0
        for candidate, score in zip(candidates, scores):
            scored_candidates.append((*candidate, score, score >= self.min_score))
            if score >= self.min_score:
                clean_segments.append(text[pos : candidate.start])
                pos = candidate.end
        return scored_candidates, (
            REDACTED.join([*clean_segments, text[pos:]]) if clean_segments else None
        )


def train_secret_scanner(
    findings: DataFrame,
    dictionary: Collection[str],
    max_examples: int = 50_000,
    n_trees: int = 40,
    max_depth: int = 10,
) -> SecretScanner:
    """Train on labelled ``findings``: ``path``, ``before``, ``value``, ``after``, ``is_secret``.

    Samples at most ``max_examples`` rows by hash. Unlabelled findings are ignored, and null strings
    are treated as empty. Raises ``ValueError`` unless the sample contains both classes.
    """
    words = frozenset(dictionary)
    text_cols = [to_valid_utf8(name).alias(name) for name in Finding._fields]
    labelled_df = findings.filter(col("is_secret").isNotNull()).select(
        *text_cols, "is_secret"
    )
    sample = labelled_df.orderBy(xxhash64(*labelled_df.columns)).take(max_examples)
    labels = [bool(row.is_secret) for row in sample]
    if len(set(labels)) < 2:
        raise ValueError("Training needs both secrets and false alarms")
    feature_rows = [[*features(Finding(*row[:-1]), words).values()] for row in sample]
    training_df = findings.sparkSession.createDataFrame(
        pa.table({"features": feature_rows, "label": labels})
    )
    # Bagging samples per partition, so one partition makes training reproducible across clusters.
    return SecretScanner(
        train_forest(training_df.coalesce(1), n_trees, max_depth), words
    )


def train_default_scanner(
    spark: SparkSession, dictionary: Collection[str]
) -> SecretScanner:
    """Train a scanner on the synthetic findings from ``secret_examples``."""
    columns = list(map(list, zip(*generate_synthetic_findings(list(dictionary)))))
    findings = spark.createDataFrame(pa.table(columns, [*Finding._fields, "is_secret"]))
    return train_secret_scanner(findings, dictionary)


def load_vocabulary_words(tokenizer_path: str) -> frozenset[str]:
    """Load a byte-level tokenizer's whole-word tokens as a dictionary of common words."""
    tokens = json.loads(read_tokenizer(tokenizer_path))["model"]["vocab"]
    # Byte-level vocabularies encode a word's leading space as Ġ.
    return frozenset(token[1:] for token in tokens if re.fullmatch("Ġ[a-z]{4,}", token))
