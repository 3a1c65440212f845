"""Language identification: predict the language whose model compresses a text best."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, log2

from tablelens.llm.batches import get_byte_buffers, map_texts, to_valid_utf8
from tablelens.llm.ppm import MAX_ORDER, ContextTree, ngram_windows
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import discarding_staged, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one immutable context tree per language."""

    trees: Mapping[str, ContextTree]
    order: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte`` computed on the full text.

        The score is the probability of the predicted language relative to all other languages and a
        random-bytes baseline, so it is near 0 for an unseen script. Ties are broken alphabetically.
        Null texts and texts without letters get ``und``, a score of 0 and null ``bits_per_byte``,
        as do all texts if the model has no languages.
        """
        return map_texts(
            text,
            lambda: self._predict_batch,
            "lang string, score double, bits_per_byte double",
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in ngram_windows(*get_byte_buffers(texts), self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            values = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            sort_order = np.argsort(values)
            non_empty = np.flatnonzero(np.diff(offsets))
            costs = np.zeros(len(values))
            indices = indices.astype(np.intp)
            for lang_index, tree in enumerate(self.trees.values()):
                costs[sort_order] = tree.code_lengths(values[sort_order])
                bits[non_empty, lang_index] += np.add.reduceat(
                    costs[indices], offsets[non_empty]
                )
        return bits

    def _predict_batch(self, texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letters & bool(self.trees)
        min_bits = bits.min(axis=1)
        log_evidence = np.logaddexp2(
            np.logaddexp2.reduce(-bits, axis=1), -8.0 * n_bytes
        )
        labels = pa.array([UNDETERMINED, *self.trees])
        columns = {
            "lang": labels.take(np.where(is_scorable, bits.argmin(axis=1) + 1, 0)),
            "score": pa.array(
                np.where(is_scorable, np.exp2(-min_bits - log_evidence), 0.0)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(n_bytes, 1), mask=~is_scorable
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def train_language_model(
    docs: DataFrame, order: int = 3, max_ngrams: int = 2_000_000
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on every ``text`` that has a ``lang``.

    N-grams are counted over the full texts, including duplicate rows; other columns are ignored.
    The model holds at most ``max_ngrams``, divided evenly among languages, and a language over its
    limit keeps its most frequent n-grams. Without labelled text, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", to_valid_utf8("text").alias("text")
    )
    suffixes = [
        col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    with discarding_staged():
        counts = materialize(
            labelled.mapInArrow(
                partial(_count_ngrams, order), "lang string, gram long, n long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .withColumn("key", explode(array(*suffixes)))
            .groupBy("lang", "key")
            .agg(F.sum("n").alias("n"))
        )
        langs = sorted(
            row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(langs) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} different values"
            )
        top_ngrams = _top_ngrams(counts, max_ngrams // max(len(langs), 1)).toArrow()
    trees = {}
    for lang in langs:
        lang_ngrams = top_ngrams.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_ngrams["key"].to_numpy(), lang_ngrams["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language score exceeds ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.trees:
        return docs.filter(col("text").rlike(_LETTER))
    return docs.filter(model.predict("text")["score"] > min_score)


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for ngrams, _ in ngram_windows(*get_byte_buffers(texts), order):
                values, counts = np.unique(ngrams, return_counts=True)
                columns = [
                    pa.repeat(lang, len(values)),
                    values.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])


def _top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` n-grams per language. Pruning by count preserves their suffixes."""
    bucketed = counts.withColumn("grade", floor(log2("n") * 8))
    window = Window.partitionBy("lang").orderBy(desc("grade"))
    top_buckets = (
        bucketed.groupBy("lang", "grade")
        .count()
        .withColumn("n_kept", F.sum("count").over(window))
        .filter(col("n_kept") <= limit)
    )
    return join_lookup(
        bucketed, materialize(top_buckets), ["lang", "grade"], "left_semi"
    )
