"""Test that each pipeline stage consumes the previous stage's output. The credential is fake."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablelens.sources.versions import VersionedFolder
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import Stop, assert_rows_equal, stop

BANNER = "Then read on in the other edition, and then on and on."
REUSED_ID = 71


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, byte_tokenizer):
    clean_texts = {n: generate_text(n, 150) for n in range(100, 110)}
    rows = [
        (n, f"{BANNER}\n{text}") for n, text in clean_texts.items()
    ] + make_edge_case_rows()
    single_line = generate_text(200, 150).replace("\n", " ")
    rows += [
        (200, single_line),
        (201, f"{single_line} more"),
        (300, f"{generate_text(300, 80)} password=4be1c09d7a35f8e2c6"),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    texts = {}
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = VersionedFolder(spark, str(tmp_path / "out" / stage)).read("rows")
        stage_rows = stage_df.collect()
        assert stage_df.dtypes == docs.dtypes and {row[5:] for row in stage_rows} == {
            tuple(CONFLICTING_COLUMNS)
        }
        texts[stage] = {
            row.doc_id: row.text for row in stage_rows if row.doc_id != REUSED_ID
        }
        reused_id_texts = sorted(
            row.text for row in stage_rows if row.doc_id == REUSED_ID
        )
        assert reused_id_texts == ["one text", "two texts"]
    assert all(row.n_chars == len(row.text) for row in stage_rows)
    assert (
        len(stage_rows)
        == len(texts[stage]) + len(reused_id_texts)
        == sum(piece.piece == 0 for piece in pieces)
    )

    assert texts["language_id"].keys().isdisjoint({0, 1, 2, 3, 4, 6})
    assert texts["line_dedup"].keys() == texts["language_id"].keys()
    assert {n: texts["line_dedup"][n] for n in clean_texts} == clean_texts | {
        109: f"{BANNER}\n{clean_texts[109]}"
    }
    assert texts["line_dedup"].keys() - texts["near_dedup"].keys() == {201, 2**62}
    assert texts["secret_scan"] == texts["near_dedup"] | {
        300: f"{generate_text(300, 80)} password=[REDACTED]"
    }
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    sorted_pieces = sorted(pieces, key=lambda piece: piece.start)
    for doc_id, text in texts["secret_scan"].items():
        *ids, end_id = [
            token
            for piece in sorted_pieces
            if piece.doc_id == doc_id
            for token in piece.ids
        ]
        assert (tokenizer.decode(ids, skip_special_tokens=False), end_id) == (text, 2)


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    calls = []
    source_path = str(tmp_path / "documents.parquet")

    def make_noop_stage(name):
        return name, lambda spark, docs, sf_dir: calls.append(name) or docs

    def run_pipeline(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).select(
            "doc_id"
        )

    documents(spark, [(1, "one")]).write.parquet(source_path)
    with pytest.raises(Stop):
        run_pipeline(make_noop_stage("first"), ("second", stop))
    assert_rows_equal(
        run_pipeline(make_noop_stage("first"), make_noop_stage("second")), [(1,)]
    )
    assert calls == ["first", "second"]

    documents(spark, [(2, "two")]).write.parquet(source_path, mode="append")
    assert_rows_equal(
        run_pipeline(make_noop_stage("first"), make_noop_stage("second")), [(1,), (2,)]
    )
    assert calls == ["first", "second"] * 2
