"""Test Merkle root hashes against a Python reference, along with tree similarity and diffs."""

from __future__ import annotations

import random
from os.path import commonprefix

from pyspark.sql.functions import col

from tablelens.llm.fingerprints import (
    first_diff_position,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tablelens.llm.queries import load_documents
from tests.llm.corpus import sha256
from tests.support import assert_rows_equal, get_executed_plan, make_df

LINES = [f"paragraph {n}" for n in range(200)]


def reference_root_hash(text):
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        digest = sha256(f"paragraph {paragraph}")
        sections[-1].append(f"{digest}:{len(paragraph) + 1}")
        if not paragraph or digest[0] in "0123":
            sections.append([])
    digests = [sha256(" ".join(["section", *leaves])) for leaves in sections if leaves]
    return sha256(" ".join(["root", *digests]))


def versions(spark, pairs):
    texts = make_df(
        spark,
        "doc_id int, old string, new string",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    return texts.withColumns(
        {col_name: build_merkle_tree(col_name) for col_name in ("old", "new")}
    )


def test_root_hashes_match_reference_without_python_udfs_or_shuffles(
    spark, corpus, rows
):
    roots = load_documents(spark, corpus).select(
        "doc_id", build_merkle_tree("text")["root"]
    )
    assert_rows_equal(
        roots, [(doc_id, reference_root_hash(text)) for doc_id, text in rows]
    )
    assert not any(node in get_executed_plan(roots) for node in ("Python", "Exchange"))


def test_similarity_weights_shared_paragraphs_and_is_one_only_for_equal_texts(spark):
    pairs = [
        (None, ""),
        ("a\nb", "a\nb"),
        ("a\nb", "b\na"),
        ("a", "b"),
        ("long one\na", "long one\nb"),
    ]
    actual = versions(spark, pairs).select(
        "doc_id", tree_similarity(col("old"), col("new"))
    )
    assert_rows_equal(actual, enumerate([1.0, 1.0, 8 / 10, 0.0, 18 / 24]))


def test_first_diff_position_returns_first_edited_paragraph(spark):
    rng = random.Random(0)
    pairs = [("a", "a"), ("a\n", "a\n\nb")]
    for n in range(150):
        suffixes = (
            rng.choices(["", "x", "y. z"], k=rng.randrange(3)) for _ in range(2)
        )
        pairs.append(tuple("\n".join(LINES[: n % 20] + suffix) for suffix in suffixes))
    expected = [
        None if old == new else len(commonprefix([old.split("\n"), new.split("\n")]))
        for old, new in pairs
    ]
    actual = versions(spark, pairs).select(
        "doc_id", first_diff_position(col("old"), col("new"))
    )
    assert_rows_equal(actual, enumerate(expected))


def test_locate_edits_returns_only_edited_paragraphs(spark):
    edited = [
        *LINES[:10],
        "inserted",
        *LINES[10:50],
        "rewritten",
        *LINES[51:120],
        *LINES[121:],
    ]
    pairs = [
        ("\n".join(LINES), "\n".join(lines)) for lines in (edited, LINES, LINES[::-1])
    ]
    trees = versions(spark, [*pairs, ("a", "a\na")])
    assert_rows_equal(
        locate_edits(trees).drop("section"),
        [
            (0, "added", 10),
            (0, "removed", 50),
            (0, "added", 51),
            (0, "removed", 120),
            (3, "added", 1),
        ],
    )
    _, old, new = trees.filter("doc_id = 0").first()
    changed_digests = {section.digest for section in new.sections} - {
        s.digest for s in old.sections
    }
    assert len(changed_digests) <= 6 and len(new.sections) > 30


def test_tree_comparison_scales_linearly_with_paragraph_count(spark):
    text = "\n".join(map(str, range(100_000)))
    trees = versions(spark, [(text, text + "!")])
    assert trees.select(tree_similarity(col("old"), col("new"))).first()[0] > 0.999
    assert_rows_equal(locate_edits(trees).select("paragraph"), [(99_999,)] * 2)
