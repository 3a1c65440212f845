"""Pack tokenised documents into as few training sequences as possible.

The planner receives only a histogram of chunk lengths. Its plan assigns a slot to the nth chunk of
each length, so a chunk's position is determined by its length and rank alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    sort_array,
    struct,
)

from tablelens.llm.batches import (
    slice_by_bytes,
    get_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    to_valid_utf8,
)
from tablelens.llm.json_tokenizer import JsonTokenizer
from tablelens.llm.packing_plan import Pattern, plan_sequences
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize

# Bounds the plan size and planning time, which grow only with the capacity.
MAX_CAPACITY = 32_768

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields only that
    id. Only documents that exceed the capacity are split: the first chunk holds the remainder and
    the rest are full. Every row is packed, including duplicates and rows with a null ``doc_id``.
    Empty input gives empty output.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` within
    the document, ``length``, ``ids_crc32`` of its ids as little-endian 32-bit integers,
    ``sequence_id``, ``offset`` within the sequence and, if ``with_ids`` is set, the ``ids``. Other
    columns of ``docs`` are ignored.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be between 1 and {MAX_CAPACITY}")
    chunk_fn = partial(
        _tokenize_and_chunk, JsonTokenizer(tokenizer_path), capacity, end_id, with_ids
    )
    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
    chunks = materialize(
        texts.mapInArrow(chunk_fn, _PIECE_SCHEMA + ", ids array<int>" * with_ids)
    )

    length_window = Window.partitionBy("length").orderBy("task")
    task_counts = materialize(
        chunks.groupBy("length", "task")
        .count()
        .withColumn("n_before", F.sum("count").over(length_window) - col("count"))
    )
    histogram = dict(task_counts.groupBy("length").agg(F.sum("count")).collect())
    slots = _build_slots(docs.sparkSession, plan_sequences(histogram, capacity))

    ranked_chunks = join_lookup(chunks, task_counts, ["length", "task"])
    slot_index = col("n_before") + col("rank") - col("first_rank")
    return (
        ranked_chunks.join(broadcast(slots), "length")
        .filter(slot_index.between(0, col("n_sequences") * col("n_each") - 1))
        .select(
            *("doc_id", "piece", "start", "length", "ids_crc32"),
            (col("first_sequence") + slot_index % col("n_sequences")).alias(
                "sequence_id"
            ),
            (
                col("offset") + floor(slot_index / col("n_sequences")) * col("length")
            ).alias("offset"),
            *["ids"] * with_ids,
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence: ``ids`` and chunk ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
        )
    )


def _tokenize_and_chunk(
    tokenizer: JsonTokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise and chunk documents, ranking chunks of the same length within the partition."""
    get_word_cache = cache(tokenizer.word_cache)
    length_counts = Counter()
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in slice_by_bytes(batch["text"]):
            ids, doc_offsets = get_word_cache().encode(*get_byte_buffers(texts))
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
            n_full, remainder = np.divmod(np.diff(doc_offsets), capacity)
            row_index = np.repeat(np.arange(len(texts)), n_full + 1)
            chunk_index = concat_ranges(0, n_full + 1)
            lengths = np.where(chunk_index == 0, remainder[row_index] + 1, capacity)
            offsets, ranks = lengths_to_offsets(lengths), []
            for length in lengths.tolist():
                ranks.append(length_counts[length])
                length_counts[length] += 1
            columns = {
                "doc_id": doc_ids.take(row_index),
                "piece": chunk_index.astype(np.int32),
                "start": remainder[row_index] + 1 + chunk_index * capacity - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                "task": np.full(
                    len(row_index), TaskContext.get().partitionId(), np.int32
                ),
                "rank": ranks,
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(offsets, ids)} if with_ids else {})
            )
            doc_ids = doc_ids[len(texts) :]
    get_word_cache.cache_clear()
    release_memory()


def _build_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table of the chunk ranks and positions for each length in each pattern."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n_each in Counter(pattern).items():
            slots.append(
                (
                    length,
                    n_assigned[length],
                    n_sequences,
                    n_each,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += n_sequences * n_each
            offset += length * n_each
        first_sequence += n_sequences
    names = [
        "length",
        "first_rank",
        "n_sequences",
        "n_each",
        "first_sequence",
        "offset",
    ]
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
