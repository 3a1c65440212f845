"""Compare token counts and IDs with the reference tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablelens.llm import queries
from tablelens.llm.batches import (
    slice_by_bytes,
    get_byte_buffers,
    limit_arrow_batches,
    to_list_array,
)
from tablelens.llm.json_tokenizer import JsonTokenizer
from tablelens.llm.token_counts import token_count
from tablelens.llm.tokenizer_files import tokenizer_path
from tablelens.llm.word_cache import ID_LIST_TYPE, WordCache, word_batches
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_executed_plan

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aZ9.é日😀",
    "'s",
    "'",
    "  ",
    " the",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def in_tiny_batches(byte_tokenizer):
    return JsonTokenizer(byte_tokenizer).word_cache(batch_bytes=16)


def encode_texts(cache, texts):
    ids, offsets = cache.encode(*get_byte_buffers(pa.array(texts, pa.string())))
    return to_list_array(offsets, ids).to_pylist()


def test_token_counts_report_matches_reference_without_shuffle(
    spark, corpus, rows, library
):
    counts = [
        len(library.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    expected = [
        (i, len((text or "").encode()), n, n > 512)
        for (i, text), n in zip(rows, counts)
    ]
    report = queries.token_counts(spark, corpus)
    assert_rows_equal(report, expected)
    assert "Exchange" not in get_executed_plan(report)


def test_word_bpe_and_sentencepiece_counts_match_reference(spark, piece_model):
    bpe_path = tokenizer_path("word_bpe_49k.json")
    bpe = Tokenizer.from_file(bpe_path)
    sp = SentencePieceProcessor(model_file=piece_model)
    texts = [text or "" for _, text in make_edge_case_rows()]
    assert_rows_equal(
        documents(spark, make_edge_case_rows()).select(
            token_count("text", bpe_path),
            token_count("text", piece_model, batch_bytes=5_000),
        ),
        [
            (len(bpe.encode(t, add_special_tokens=False)), len(sp.encode(t)))
            for t in texts
        ],
    )


@settings(deadline=None, max_examples=300)
@given(tricky_texts)
def test_splitting_at_safe_boundaries_preserves_token_ids(
    library, in_tiny_batches, texts
):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(in_tiny_batches, texts) == expected


def test_character_classification_matches_reference(byte_tokenizer, library):
    texts = [f" a{c}a {c}1{c} .{c}.\n{c}{c}'s" for c in map(chr, range(0x600))]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(JsonTokenizer(byte_tokenizer).word_cache(), texts) == expected


def test_respects_merge_order_and_ignores_saved_truncation(byte_tokenizer, tmp_path):
    spec = json.loads(Path(byte_tokenizer).read_text())
    text = generate_text(0, 300)
    spec["model"]["merges"].reverse()
    reordered = Tokenizer.from_str(json.dumps(spec))
    expected = reordered.encode(text).ids
    reordered.enable_truncation(8)
    reordered.save(str(tmp_path / "reordered.json"))
    assert encode_texts(
        JsonTokenizer(str(tmp_path / "reordered.json")).word_cache(), [text]
    ) == [expected]


def test_batch_byte_sizes_are_balanced_for_skewed_text_lengths():
    data, offsets = get_byte_buffers(
        pa.array(["a b", generate_text(0, 20_000), "", *["short one"] * 5_000])
    )
    sizes = [
        bounds[-1] - bounds[0] for bounds in word_batches(data, offsets, b" ", 10_000)
    ]
    assert sum(sizes) == len(data) and max(sizes) - min(sizes) < 100


def test_slice_by_bytes_yields_each_text_once():
    texts = ["", "x" * 100, "", "a", "bb", "y" * 30, ""]
    for n_bytes in (1, 10, 1_000):
        assert [
            t
            for chunk in slice_by_bytes(pa.array(texts), n_bytes)
            for t in chunk.to_pylist()
        ] == texts


def test_words_are_encoded_once_until_cache_is_full():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], ID_LIST_TYPE)

    cache = WordCache(encode_as_lengths, b" ", max_bytes=200)
    assert encode_texts(cache, ["a bb bb", "a"]) + encode_texts(cache, ["a bb"]) == [
        [1, 3, 3],
        [1],
        [1, 3],
    ]
    assert cache_misses == ["a", " bb"]
    long_text = "".join(f" {number}" for number in range(100, 200))
    assert np.all(
        np.array(encode_texts(cache, [long_text]) + encode_texts(cache, [long_text]))
        == 4
    )
    assert cache_misses.count(" 199") == 2


def test_invalid_utf8_counts_as_replacement_characters(spark, byte_tokenizer, library):
    counts_df = spark.range(1).select(
        token_count(expr("string(X'61FF62')"), byte_tokenizer)
    )
    assert_rows_equal(counts_df, [(len(library.encode("a�b")),)])


def test_limit_arrow_batches_preserves_existing_session_limit(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    limit_arrow_batches(session)
    assert session.conf.get(conf_key) == str(4 * 2**20)
    session.conf.set(conf_key, "1000")
    limit_arrow_batches(session)
    assert session.conf.get(conf_key) == "1000"
