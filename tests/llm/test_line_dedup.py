"""Test line deduplication against a brute-force reference, and test the sorted-run hash index."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tablelens import filesystem
from tablelens.llm import line_dedup, queries, queries_sql
from tablelens.llm.line_dedup import dedup_batch, dedup_lines
from tablelens.llm.line_runs import LineHashIndex
from tablelens.plans.staging import materialize
from tests.llm.corpus import ascii_lower, documents, sha256, run_duckdb_query
from tests.support import Stop, assert_rows_equal, get_executed_plan, make_df, stop

LINE = "Accept all cookies to read the rest of É"


def reference_line_dedup(rows, min_chars=40, min_docs=5):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= min_chars and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_line_hash_df(spark, rows):
    return make_df(spark, "doc_id bigint, line_hash binary", rows)


def test_report_matches_reference(spark, corpus, rows):
    expected = [
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts in reference_line_dedup(rows)
    ]
    assert_rows_equal(queries.line_dedup(spark, corpus), expected)
    assert_rows_equal(run_duckdb_query(queries_sql.LINE_DEDUP, rows), expected)


@pytest.mark.parametrize(("session", "n_batches"), [("spark", 1), ("crowded", 4)])
def test_handles_normalization_thresholds_and_repeats_for_any_batch_count(
    request, session, n_batches
):
    variants = [LINE, f" \t{LINE}\r", LINE.upper(), f"{LINE}\n{LINE}", f"own\n{LINE}\n"]
    non_duplicates = [LINE.lower(), f"\xa0{LINE}", None, ""]
    rows = [
        *enumerate(variants + non_duplicates),
        (9, f"{LINE}\nmine\n{LINE}"),
        (None, LINE),
        (0, LINE),
    ]
    rows += [(n, LINE[1:]) for n in range(10, 16)] + [
        (20 + n % 4, "z" * 40) for n in range(8)
    ]
    docs = documents(request.getfixturevalue(session), rows)
    result = dedup_lines(docs, n_batches=n_batches, output="result")
    assert result.columns == [*docs.columns, "result"]
    expected = list(reference_line_dedup(rows))
    assert_rows_equal(result.select("doc_id", "result.*"), expected)
    assert {doc_id for doc_id, *_, n_dropped in expected if n_dropped} == {
        0,
        1,
        2,
        3,
        4,
    }


def test_texts_sharing_a_doc_id_are_not_aggregated_into_one_row(spark, monkeypatch):
    rows = [(doc_id, f"own\n{LINE} {n}") for doc_id in (1, 2) for n in range(50)]
    staged_dfs = []

    def materialize_spy(df):
        staged_dfs.append(materialize(df))
        return staged_dfs[-1]

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    result = dedup_lines(documents(spark, rows), min_docs=2, n_batches=1)
    assert_rows_equal(
        result.select("doc_id", "deduped.*"), reference_line_dedup(rows, min_docs=2)
    )
    assert [len(hashes) for *_, hashes in staged_dfs[-1].collect()] == [1] * 50


def test_index_compacts_runs_by_level_and_recovers_from_interrupted_write(
    spark, tmp_path, monkeypatch
):
    index_dir = str(tmp_path / "it's 50% runs")
    for batch_id in range(5):
        index = LineHashIndex(spark, index_dir, fanout=2, n_buckets=2 + batch_id)
        lines_df = make_line_hash_df(
            spark,
            [
                (10 * batch_id, b"all"),
                (10 * batch_id + 1, b"all"),
                (7, b"%d" % batch_id),
            ],
        )
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(Stop):
                patch.setattr(filesystem, "touch", stop)
                index.add(batch_id, lines_df)
        index.add(batch_id, lines_df)
    assert [run[:4] for run in index.runs()] == [(2, 0, 3, 2), (0, 4, 4, 2)]
    assert_rows_equal(
        index.entries(),
        [(b"all", 10, 1), *((b"%d" % batch_id, 1, 7) for batch_id in range(5))],
    )
    with pytest.raises(ValueError, match="expects batch 5"):
        index.add(4, lines_df)


def test_existing_run_is_joined_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    index = LineHashIndex(spark, str(tmp_path), n_buckets=3)
    plans = []
    index.add(0, make_line_hash_df(spark, [(1, b"a"), (2, b"b")]))
    monkeypatch.setattr(
        index, "_write", lambda entries, *_: plans.append(get_executed_plan(entries))
    )
    index.add(1, make_line_hash_df(spark, [(3, b"a"), (4, b"c")]))
    (plan,) = plans
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Sort [") == 1


def test_incremental_dedup_keeps_line_in_earliest_batch(spark, tmp_path):
    index = LineHashIndex(spark, str(tmp_path), n_buckets=2)

    def run_batch(batch_id, doc_ids, text=LINE):
        docs = documents(spark, [(doc_id, text) for doc_id in doc_ids])
        return dedup_batch(docs, index, batch_id, min_docs=3).select(
            "doc_id", "deduped.n_dropped"
        )

    assert_rows_equal(run_batch(0, [1, 2]), [(1, 0), (2, 0)])
    for _ in range(2):
        assert_rows_equal(run_batch(1, [3]), [(3, 1)])
    assert_rows_equal(index.entries().drop("line_hash"), [(3, 2)])
    with pytest.raises(ValueError, match="other documents"):
        run_batch(1, [3], LINE * 2)
