"""Test token IDs, source spans and decoded text against the SentencePiece library."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from tablelens.llm import queries
from tablelens.llm.sentence_pieces import decode, encode, load_piece_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sha256
from tests.support import assert_rows_equal, make_df

FRAGMENTS = [*"  \n\ta▁é日😀ﬁ①㍿ｶﾞ΅̣　​\x01각", "the", "e", "\U000e0001"]

# User-defined symbols that normalization would rewrite, including overlaps and shared prefixes.
SYMBOLS = ["①", "①ﬁ", "ﬁ㍿", "ｶ", "aﬁ", "㍿㍿"]


def variant(
    path,
    output_dir,
    rules="",
    squeeze=False,
    prefix=True,
    fallback=True,
    kind=TrainerSpec.BPE,
    symbols=(),
):
    """Copy the model at ``path`` with new settings and ``symbols`` added; return the new path."""
    with open(path, "rb") as file:
        model = ModelProto.FromString(file.read())
    if rules:
        serialized_spec = SentencePieceNormalizer(
            rule_name=rules
        ).serialized_normalizer_spec()
        charsmap = NormalizerSpec.FromString(serialized_spec).precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    model.normalizer_spec.add_dummy_prefix = prefix
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = kind, fallback
    for piece in model.pieces:
        if piece.type == piece.BYTE and not fallback:
            piece.type = piece.CONTROL
    for symbol in symbols:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


def test_report_matches_sentencepiece_ids_and_decoded_text(
    spark, corpus, rows, piece_model
):
    processor = SentencePieceProcessor(model_file=piece_model)
    expected = []
    for doc_id, text in rows:
        ids = processor.encode(text or "")
        digests = sha256(",".join(map(str, ids))), sha256(
            processor.decode(ids) if ids else ""
        )
        expected.append((doc_id, len(ids), *digests, len((text or "").encode())))
    assert_rows_equal(queries.piece_round_trip(spark, corpus), expected)


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"squeeze": True, "prefix": False},
        {"rules": "nmt_nfkc", "squeeze": True},
        {"rules": "nmt_nfkc_cf"},
        {"rules": "nfkc", "fallback": False},
        {"rules": "nmt_nfkc", "squeeze": True, "kind": TrainerSpec.UNIGRAM},
        {"rules": "nmt_nfkc", "squeeze": True, "symbols": SYMBOLS},
        {"rules": "nfkc_cf", "kind": TrainerSpec.UNIGRAM, "symbols": SYMBOLS},
    ],
    ids=str,
)
def test_ids_and_spans_match_sentencepiece_across_normalization_settings(
    spark, piece_model, tmp_path, changes
):
    path = variant(piece_model, tmp_path, **changes)
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "▁",
        " ▁ ",
        "\x01",
        generate_text(0, 200),
    ]
    texts += [
        rng.choice(["a", " é", "　 ㍿"])
        + "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
        for _ in range(1_500)
    ]
    processor = SentencePieceProcessor(model_file=path)
    for text, encoded in (
        documents(spark, enumerate(texts))
        .select("text", encode("text", path))
        .collect()
    ):
        expected = [
            (p.id, p.begin, p.end) for p in processor.encode_as_proto(text).pieces
        ]
        assert list(zip(*encoded)) == expected, repr(text)


def test_spans_map_normalized_pieces_to_source_bytes(spark, piece_model, tmp_path):
    path = variant(piece_model, tmp_path, "nmt_nfkc", squeeze=True)
    text = "  ﬁne   ｄａｙ "
    (encoded,) = documents(spark, [(1, text)]).select(encode("text", path)).first()
    substrings = [
        text.encode()[start:end].decode()
        for start, end in zip(encoded.starts, encoded.ends)
    ]
    assert substrings == ["ﬁne", "   ｄａｙ"]
    assert SentencePieceProcessor(model_file=path).id_to_piece(encoded.ids) == [
        "▁fine",
        "▁day",
    ]


def test_decode_handles_null_arrays_null_ids_and_invalid_utf8(spark, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    word_ids = processor.encode("day")
    lead_byte_id = processor.piece_to_id("<0xE3>")
    ids_df = make_df(
        spark,
        "ids array<int>",
        zip([None, [], [None, *word_ids], [1, lead_byte_id, 2]]),
    )
    assert_rows_equal(
        ids_df.select(decode("ids", piece_model)), zip(["", "", "day", "�"])
    )


def test_rejects_model_with_whitespace_as_suffix(tmp_path):
    model = ModelProto(trainer_spec=TrainerSpec(treat_whitespace_as_suffix=True))
    (tmp_path / "suffix.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="start of words"):
        load_piece_model(str(tmp_path / "suffix.model"))
