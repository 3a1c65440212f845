"""Test that packing preserves all tokens, leaves no gaps and uses a near-minimal sequence count."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelens.llm import queries
from tablelens.llm.packing import assemble_sequences, pack_documents
from tablelens.llm.packing_plan import plan_sequences, round_solution, solve_relaxation
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            yield doc_id, piece_index, start, end - start, checksum, ids[start:end]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_report_packs_all_pieces_into_nearly_full_sequences(
    spark, corpus, rows, byte_tokenizer
):
    pieces = queries.sequence_packing(spark, corpus).collect()
    expected = [piece[:5] for piece in expected_pieces(rows, byte_tokenizer, 1024)]
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths.values(), default=0) <= 1024
    assert len(lengths) <= 1.01 * math.ceil(lengths.total() / 1024) + 1


def test_assembled_sequences_preserve_pieces_with_skewed_lengths(
    either, byte_tokenizer
):
    rows = (
        [(n, generate_text(n, n % 40)) for n in range(80)]
        + [(99, "a b c")] * 200
        + [(98, " a" * 31)]
    )
    packed_df = pack_documents(
        documents(either, rows), byte_tokenizer, capacity=32, end_id=2
    )
    pieces = packed_df.collect()
    sequences = dict(assemble_sequences(packed_df).drop("offsets").collect())
    assert_rows_equal(
        [
            (*p[:5], sequences[p.sequence_id][p.offset : p.offset + p.length])
            for p in pieces
        ],
        expected_pieces(rows, byte_tokenizer, 32),
    )
    assert sequence_lengths(pieces) == {
        seq_id: len(ids) for seq_id, ids in sequences.items()
    }
    assert max(map(len, sequences.values())) == 32


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 10**12)))
def test_plan_preserves_length_histogram(histogram):
    planned_counts = Counter()
    for pattern, n in plan_sequences(histogram, 20).items():
        assert n > 0 and 0 < sum(pattern) <= 20
        for length in pattern:
            planned_counts[length] += n
    assert planned_counts == histogram


def test_lp_plan_is_near_optimal_and_outperforms_best_fit():
    # The optimum has no padding: 600 sequences of 51 + 26 + 23 and 300 of 27 + 27 + 23 + 23.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert sum(solve_relaxation(histogram, 100).values()) == pytest.approx(
        900, rel=0.01
    )
    assert plan_sequences(histogram, 100).total() <= 905
    assert round_solution({}, histogram, 100).total() == 1_100


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    rng = random.Random(0)
    histogram = {n: rng.randrange(10**8, 10**9) // (1 + n // 40) for n in range(5, 257)}
    lower_bound = sum(length * n for length, n in histogram.items()) / 256
    assert plan_sequences(histogram, 256).total() <= 1.001 * lower_bound
