"""Filter low-quality documents with interpretable rules learned from labelled examples.

Statistics and rules are built-in Spark expressions, so evaluating a corpus takes a single scan,
with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tablelens.llm.decision_list import Rule, first_match, learn_rules
from tablelens.llm.text_statistics import text_counts, text_ratios
from tablelens.plans.projection import with_column_no_pushdown


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn ordered rejection rules from ``labels`` (``doc_id``, ``quality``: 0 for junk, or 1).

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id.
    Labels that are null or match no document are ignored. A document with several labels is junk
    only if all are 0, and one with duplicate rows counts once. Returns no rules unless both classes
    are present.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("is_junk"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    ratios = text_ratios(col("counts"))
    examples = (
        _with_text_counts(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        .groupBy("doc_id", "is_junk")
        .agg(F.max("counts").alias("counts"))
        .select(col("is_junk").cast("double"), *ratios.values())
        .collect()
    )
    is_junk, *features = (
        np.array(sorted(examples), float).reshape(-1, len(ratios) + 1).T
    )
    return learn_rules(dict(zip(ratios, features)), is_junk > 0)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_counts`` columns and quality check results.

    ``base_failed`` flags texts that are too short or too repetitive regardless of the rules,
    including null and empty texts. ``rejected_by`` describes the first matching rule, and ``kept``
    is true if neither applies. Each row is evaluated independently on its full text; other columns
    are ignored.
    """
    counts = col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    return (
        _with_text_counts(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            "counts.*",
            ((counts["n_words"] < min_words) | too_repetitive).alias("base_failed"),
            first_match(rules, text_ratios(counts)).alias("rejected_by"),
        )
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def _with_text_counts(docs: DataFrame) -> DataFrame:
    return with_column_no_pushdown(docs, "counts", text_counts("text"))
