"""Line-level deduplication: long boilerplate lines shared by many documents are kept in only one.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII
letters lowercased. Keys are compared by a 128-bit hash, so only hashes are stored and sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    percentile_approx,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tablelens.functions.names import unique_column_name
from tablelens.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_valid_utf8,
)
from tablelens.llm.line_runs import LineHashIndex
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize, scratch_path, stage


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    n_batches: int = 4,
    output: str = "deduped",
) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` characters and is in ``min_docs``+ documents.

    All occurrences of such a line are kept in the document with the largest ``doc_id`` that has it.
    The corpus is added to a temporary index in ``n_batches`` ranges of descending ids; the number
    of batches does not affect the result.

    Returns all rows and columns of ``docs``, plus a struct column ``output`` with the remaining
    ``text``, the original ``n_lines`` and ``n_dropped``. A null or empty text counts as one empty
    line and is unchanged. Rows sharing an id count as one document. Rows with a null id are
    unchanged.
    """
    quantiles = array(*(lit(i / n_batches) for i in range(n_batches)))
    lines = stage(
        _line_hashes(docs, min_chars), cuts=percentile_approx("doc_id", quantiles)
    )
    index = LineHashIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "line-runs")
    )
    pending = lines.rows
    for boundary in sorted(set((lines.metrics["cuts"] or [])[1:]), reverse=True):
        index.add(index.n_batches(), pending.filter(col("doc_id") >= boundary))
        pending = lines.rows.filter(col("doc_id") < boundary)
    index.add(index.n_batches(), pending)
    return _drop_duplicate_lines(docs, lines.rows, index, min_chars, min_docs, output)


def dedup_batch(
    docs: DataFrame,
    index: LineHashIndex,
    batch_id: int,
    min_chars: int = 40,
    min_docs: int = 5,
    output: str = "deduped",
) -> DataFrame:
    """Apply ``dedup_lines`` incrementally, adding batch ``batch_id`` to a persistent index.

    Lines are counted across all batches so far and kept in the first batch that contained them. The
    latest batch can be retried after an interruption; the retry raises if it has unindexed lines.
    """
    lines = materialize(_line_hashes(docs, min_chars))
    if batch_id != index.n_batches() - 1:
        index.add(batch_id, lines)
    elif (
        not lines.select("line_hash")
        .subtract(index.entries().select("line_hash"))
        .isEmpty()
    ):
        raise ValueError(f"Batch {batch_id} was indexed with other documents")
    return _drop_duplicate_lines(docs, lines, index, min_chars, min_docs, output)


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> pa.Array:
        _, hashes = _hash_lines(texts, min_chars)
        return pa.array(
            [sorted(set(row) - {None}) for row in hashes], pa.list_(pa.binary())
        )

    hashes = map_texts("text", lambda: hash_batch, "array<binary>")
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        explode(hashes).alias("line_hash"),
    )


def _drop_duplicate_lines(
    docs: DataFrame,
    lines: DataFrame,
    index: LineHashIndex,
    min_chars: int,
    min_docs: int,
    output: str,
) -> DataFrame:
    frequent_lines = materialize(
        index.entries().filter(col("n_docs") >= min_docs).drop("n_docs")
    )
    drop_hashes_col, text_hash_col = (
        unique_column_name(f"{output}_{suffix}", docs) for suffix in ("hashes", "text")
    )
    # Also grouping by text hash limits each set to one text's lines, even if many rows share an id.
    lines_to_drop = materialize(
        join_lookup(lines, frequent_lines, "line_hash")
        .filter("doc_id <> keeper")
        .groupBy("doc_id", col("text_hash").alias(text_hash_col))
        .agg(collect_set("line_hash").alias(drop_hashes_col))
    )

    @arrow_udf("text string, n_dropped bigint")
    def remove_lines_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (_remove_lines(texts, hashes, min_chars) for texts, hashes in batches)

    # Only texts with lines to drop are sent to Python.
    has_duplicates = col(drop_hashes_col).isNotNull()
    deduped = remove_lines_udf(
        to_valid_utf8(when(has_duplicates, col("text"))), drop_hashes_col
    )
    result = struct(
        when(has_duplicates, deduped["text"]).otherwise(col("text")).alias("text"),
        size(split(to_valid_utf8("text"), "\n")).cast("long").alias("n_lines"),
        deduped["n_dropped"].alias("n_dropped"),
    )
    hashed_docs = docs.withColumn(text_hash_col, xxhash64("text"))
    joined = join_lookup(hashed_docs, lines_to_drop, ["doc_id", text_hash_col], "left")
    return joined.withColumn(output, result).drop(drop_hashes_col, text_hash_col)


def _hash_lines(
    texts: pa.Array, min_chars: int
) -> tuple[pa.Array, list[list[bytes | None]]]:
    """Return each text's lines and their hashes, with None for lines whose key is too short."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    long_keys = pc.if_else(
        pc.greater_equal(pc.utf8_length(keys), min_chars), keys, None
    )
    encoded = long_keys.cast(pa.large_binary()).to_pylist()
    hashes = [None if key is None else xxh3_128_digest(key) for key in encoded]
    offsets = lines.offsets.to_pylist()
    return lines, [hashes[start:end] for start, end in zip(offsets, offsets[1:])]


def _remove_lines(texts: pa.Array, drop_hashes: pa.Array, min_chars: int) -> pa.Array:
    lines, hashes = _hash_lines(texts, min_chars)
    drop_sets = (set(row or ()) for row in drop_hashes.to_pylist())
    keep_mask = np.array(
        [h not in drop for row, drop in zip(hashes, drop_sets) for h in row], bool
    )
    old_offsets = lines.offsets.to_numpy()
    new_offsets = lengths_to_offsets(keep_mask)[old_offsets]
    remaining = pc.binary_join(
        to_list_array(new_offsets, lines.values.filter(keep_mask).cast(pa.string())),
        "\n",
    )
    n_dropped = pa.array(np.diff(old_offsets - new_offsets))
    return pa.StructArray.from_arrays([remaining, n_dropped], ["text", "n_dropped"])
