"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles.

1. Compute a MinHash signature and a shingle set digest for each text. Documents with identical
   sets are collapsed to one representative for the remaining steps.
2. Connect signatures within a Hamming radius into candidate clusters with a multi-index join.
3. Shingle only the candidate texts again, and verify edges against their full shingle sets.
4. Take the connected components of the verified edges as the final clusters.

No step enumerates all pairs in a cluster or loads a whole cluster into one task.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tablelens.functions.names import unique_column_name
from tablelens.graph.components import connected_components
from tablelens.llm.batches import to_list_array, map_texts
from tablelens.llm.group_links import find_spanning_edges
from tablelens.llm.hamming_index import SignatureLayout, find_candidate_buckets
from tablelens.llm.shingles import jaccard_matcher, shingle_lists, shingle_sets
from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize, stage

# Caps a block of full shingle sets at roughly this many shingles per row of block capacity.
_SHINGLES_PER_ROW = 256


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents connected by edges with a Jaccard similarity of at least ``threshold``.

    Edges have no false positives, and the false negative rate at exactly the threshold is below one
    in a million. A task compares two blocks of about ``block_rows`` documents at a time; the block
    size does not affect the result.

    Returns one row per ``doc_id`` with ``n_shingles``, the cluster's lowest id as ``component_id``,
    and ``kept``, which is true for the document with that id. Texts that are null or have no words
    match nothing. Rows with the same id are deduplicated to the lexicographically greatest text,
    and rows with a null id are dropped. Other columns are ignored. Empty input gives empty output.
    """
    texts = _deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id"
    )
    return _cluster_texts(texts, threshold, shingle_words, block_rows)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the row with the lowest ``doc_id`` in each near-duplicate cluster, unchanged.

    Invalid ids do not cause data loss: a row with a null or duplicate id is compared by its own
    text like any other, and null ids sort last. Rows with the same id and text are deduplicated.
    """
    node_col = unique_column_name("node", docs)
    invalid_ids = stage(
        docs.groupBy("doc_id")
        .agg(count("*").alias(node_col))
        .filter(f"{node_col} > 1 OR doc_id IS NULL")
    )
    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.withColumn(node_col, doc_id)
    if invalid_ids.n_rows:
        has_valid_id = doc_id.isNotNull() & isnull(node_col)
        surrogate_key = when(has_valid_id, doc_id).otherwise(xxhash64("doc_id", "text"))
        flagged_docs = join_lookup(docs, invalid_ids.rows, "doc_id", "left")
        keyed_docs = _deduplicate_by_key(
            flagged_docs.withColumn(node_col, surrogate_key), node_col
        )

    texts = keyed_docs.select(col(node_col).alias("doc_id"), "text")
    clusters = _cluster_texts(
        texts, threshold, shingle_words, block_rows
    ).withColumnRenamed("doc_id", node_col)
    if invalid_ids.n_rows:
        clusters = _select_representatives(
            clusters.join(keyed_docs.select(node_col, "doc_id"), node_col), node_col
        )
    duplicates = materialize(clusters.filter("NOT kept").select(node_col))
    return join_lookup(keyed_docs, duplicates, node_col, "left_anti").drop(node_col)


def _select_representatives(clusters: DataFrame, node_col: str) -> DataFrame:
    """Recompute ``kept`` from the original ids, since surrogate keys have no meaningful order."""
    members = materialize(clusters)
    representative = expr(
        f"min(struct(doc_id IS NULL, doc_id, {node_col})).{node_col} AS keeper"
    )
    representatives = materialize(members.groupBy("component_id").agg(representative))
    return join_lookup(members, representatives, "component_id").withColumn(
        "kept", col(node_col) == col("keeper")
    )


def _cluster_texts(
    texts: DataFrame, threshold: float, shingle_words: int, block_rows: int
) -> DataFrame:
    """Cluster ``texts`` as ``find_near_duplicates`` does, assuming that ``doc_id`` is unique."""
    layout = SignatureLayout.for_similarity(threshold)
    sketch = map_texts(
        "text",
        lambda: partial(_compute_sketches, layout, shingle_words),
        "n_shingles bigint, digest binary, signature array<bigint>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("s")).select("doc_id", "s.*")
    )
    unique_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("node"))
    )

    buckets = materialize(
        find_candidate_buckets(unique_sets, layout).withColumn(
            "weight", lit(1).cast("long")
        )
    )
    signatures = unique_sets.join(buckets, "node", "left_semi").selectExpr(
        "node", "signature AS payload"
    )
    candidate_edges = find_spanning_edges(
        buckets, materialize(signatures), layout.matcher, block_rows
    )
    candidate_clusters = _find_components(candidate_edges).toDF("doc_id", "group")

    shingles = map_texts(
        "text", lambda: partial(shingle_lists, width=shingle_words), "array<long>"
    )
    candidates = materialize(
        join_lookup(texts, candidate_clusters, "doc_id")
        .select("group", col("doc_id").alias("node"), shingles.alias("payload"))
        .withColumn("weight", ceil(size("payload") / _SHINGLES_PER_ROW))
    )
    matcher = partial(
        jaccard_matcher, threshold=Fraction(threshold).limit_denominator(10**6)
    )
    verified_edges = find_spanning_edges(
        candidates.drop("payload"),
        candidates.select("node", "payload"),
        matcher,
        block_rows,
    )

    doc_nodes = join_lookup(
        sketches.drop("signature"),
        unique_sets.select("digest", "node"),
        "digest",
        "left",
    )
    return (
        join_lookup(doc_nodes, _find_components(verified_edges), "node", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(group_id, node, doc_id) AS component_id"
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _deduplicate_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Keep the row with the greatest text for each non-null ``key``.

    Texts are shuffled only for duplicate keys.
    """
    keyed_docs = docs.filter(col(key).isNotNull())
    duplicate_keys = stage(
        keyed_docs.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_keys.n_rows:
        return keyed_docs
    rank_col = unique_column_name("place", docs)
    deduped = (
        join_lookup(keyed_docs, duplicate_keys.rows, key, "left_semi")
        .withColumn(
            rank_col, expr(f"row_number() OVER (PARTITION BY {key} ORDER BY text DESC)")
        )
        .filter(col(rank_col) == 1)
    )
    return join_lookup(keyed_docs, duplicate_keys.rows, key, "left_anti").union(
        deduped.drop(rank_col)
    )


def _compute_sketches(
    layout: SignatureLayout, shingle_words: int, texts: pa.Array
) -> pa.Array:
    doc_shingles = list(shingle_sets(texts, shingle_words))
    chunks = np.concatenate([layout.sign(shingles) for shingles in doc_shingles])
    columns = {
        "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
        "digest": pa.array(map(xxh3_128_digest, doc_shingles), pa.binary()),
        "signature": to_list_array(
            np.arange(len(doc_shingles) + 1) * layout.n_chunks, chunks
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _find_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node in its connected component as ``group_id``."""
    edges = materialize(edges_df)
    nodes = edges.select(explode(array("node", "parent")).alias("node")).distinct()
    return materialize(connected_components(nodes, edges).select("node", "group_id"))
