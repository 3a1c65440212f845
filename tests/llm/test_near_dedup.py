"""Test near-duplicate clustering against a brute-force reference and check component invariants."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tablelens.llm import group_links, queries, queries_sql
from tablelens.llm.hamming_index import SignatureLayout, find_candidate_buckets
from tablelens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tablelens.llm.shingles import jaccard_matcher
from tests.llm.corpus import ascii_lower, documents, run_duckdb_query, split_words
from tests.support import assert_rows_equal, make_df


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, threshold_pct):
    shingles = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[1] or ""
    ):
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        } - {""}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return [
        (n, len(shingles[n]), min_id, n == min_id)
        for n, min_id in reference_connected_components(shingles, edges).items()
    ]


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_report_matches_reference(spark, corpus, rows):
    expected = reference_near_dedup(rows, 85)
    assert_rows_equal(queries.near_dedup(spark, corpus), expected)
    assert_rows_equal(run_duckdb_query(queries_sql.NEAR_DEDUP, rows), expected)


def test_handles_chains_large_clusters_and_borderline_pairs_with_small_blocks(crowded):
    rng = random.Random(0)
    base_words = make_numbered_words(0, 120, "flood").split()
    texts = [make_numbered_words(3 * n, 3 * n + 64) for n in range(25)]
    for copy_id in range(70):
        edit_positions = rng.sample(range(120), rng.choice([1, 1, 2, 3, 4]))
        texts.append(
            " ".join(
                f"e{copy_id}" if n in edit_positions else word
                for n, word in enumerate(base_words)
            )
        )
    # A Jaccard similarity of 16/20 is exactly at the threshold; 79/99 is just below it.
    texts += [
        make_numbered_words(0, 24, "at"),
        make_numbered_words(0, 20, "AT"),
        make_numbered_words(0, 103, "u"),
        make_numbered_words(0, 83, "u"),
    ]
    texts += ["a b", "A\tb ", "a b c", "É b", "é b", "", " ", None] + [
        " ".join(base_words)
    ] * 60
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    assert_rows_equal(
        find_near_duplicates(documents(crowded, rows), block_rows=8),
        reference_near_dedup(rows, 80),
    )


def test_rows_with_null_or_duplicate_ids_are_deduplicated_by_text(either):
    text_a, text_b, text_c, text_d, text_e = (
        make_numbered_words(0, 60, prefix) for prefix in "abcde"
    )
    expected = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, text_d),
        (9, text_e),
        (None, None),
        (7, ""),
    ]
    duplicates = [
        (1, text_a),
        (2, f"{text_b} x"),
        (None, text_c),
        (None, f"{text_e} x"),
        (7, ""),
    ]
    docs = documents(
        either, [*duplicates, *expected, (5, f"{text_d} x"), (5, f"{text_d} y")]
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "layout",
    [SignatureLayout(4, 6, 0), SignatureLayout(5, 4), SignatureLayout(3, 8, 2)],
)
def test_pairs_within_hamming_radius_share_a_bucket(spark, layout):
    rng, rows = np.random.default_rng(0), []
    for pair in range(60):
        symbols = rng.integers(0, 2**layout.bits, (2, layout.n_chunks, layout.width))
        symbols[1] = symbols[0]
        # Worst case: all chunks except one exceed the per-chunk error limit by one.
        for chunk in range(layout.n_chunks):
            n_errors = layout.errors + (chunk != pair % layout.n_chunks)
            symbols[1, chunk, rng.choice(layout.width, n_errors, replace=False)] ^= 1
        assert (symbols[0] != symbols[1]).sum() == layout.radius
        chunks = (symbols << np.arange(layout.width) * layout.bits).sum(axis=2).tolist()
        assert layout.matcher(pa.array(chunks))(0, np.array([1])).all()
        rows += [(2 * pair, chunks[0]), (2 * pair + 1, chunks[1])]
    buckets = defaultdict(set)
    for row in find_candidate_buckets(
        make_df(spark, "node long, signature array<long>", rows), layout
    ).collect():
        buckets[row.node].add(row.group)
    assert all(buckets[2 * pair] & buckets[2 * pair + 1] for pair in range(60))


def test_signature_distances_follow_binomial_distribution_assumed_by_radius():
    layout = SignatureLayout.for_similarity(0.8)
    rng = np.random.default_rng(1)
    distances = []
    for _ in range(2_000):
        shingles = rng.integers(0, 2**64, 100, np.uint64)
        diff_bits = layout.sign(shingles[:90]) ^ layout.sign(shingles[10:])
        distances.append(
            sum(np.count_nonzero(diff_bits & ~mask) for mask in layout.masks())
        )
    n_symbols = layout.n_chunks * layout.width
    assert np.mean(distances) == pytest.approx(0.2 * n_symbols, rel=0.02)
    assert np.var(distances) == pytest.approx(0.16 * n_symbols, rel=0.1)
    assert max(distances) <= layout.radius and layout.miss_rate(0.8) <= 1e-6


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=8),
    st.fractions(0, 1, max_denominator=12),
)
def test_jaccard_matcher_is_exact(sets, threshold):
    matcher = jaccard_matcher(
        pa.array(map(sorted, sets), pa.list_(pa.int64())), threshold
    )
    for i, left in enumerate(sets):
        expected = [
            len(left & right) >= threshold * len(left | right) for right in sets
        ]
        assert matcher(i, np.arange(len(sets))).tolist() == expected


def test_skewed_bucket_takes_linear_work_in_small_tiles_and_links_outliers(
    spark, monkeypatch
):
    values = dict.fromkeys(range(10, 2_010), 0) | {0: 50, 1: 51, 2: 90, 3: 1, 4: 2}
    nodes_df = make_df(
        spark, "node long, payload array<long>", [(n, [v]) for n, v in values.items()]
    )
    members_df = nodes_df.selectExpr("7L AS group", "node", "1L AS weight")
    tile_sizes, find_roots = [], group_links._roots

    def make_matcher(payloads):
        numbers = payloads.flatten().to_numpy()
        return lambda i, candidates: abs(numbers[candidates] - numbers[i]) <= 1

    def find_roots_spy(tiles_df, *args):
        tile_sizes.extend(
            row[2] for row in tiles_df.groupBy("low", "high").agg(count("*")).collect()
        )
        return find_roots(tiles_df, *args)

    monkeypatch.setattr(group_links, "_roots", find_roots_spy)
    edges = group_links.find_spanning_edges(
        members_df, nodes_df, make_matcher, block_weight=50
    ).collect()
    assert reference_connected_components(values, edges) == dict.fromkeys(values, 3) | {
        0: 0,
        1: 0,
        2: 2,
    }
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 4 * len(values)
    assert len(edges) < 3 * len(values)
