"""Merkle trees over the paragraphs and sections of texts, using built-in Spark expressions.

Paragraphs are separated by line feeds. A section ends at an empty paragraph, or at one whose digest
starts with 0 to 3. Boundaries are content-defined, so inserting a paragraph changes its own section
without shifting the others. Every node is labelled with a SHA-256 hex digest, and each leaf also
with its size, so trees can be stored and compared without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tablelens.llm.expressions import let, total


def build_merkle_tree(text: Column | str) -> Column:
    """Build a struct of a text's ``root`` and ``sections``, each with a ``digest`` and ``leaves``.

    Two roots are equal if and only if the texts are. A null text is treated as empty, and an empty
    text is one empty paragraph. The cost is linear in the length of the text.
    """
    paragraphs = split(coalesce(text, lit("")), "\n")
    leaves = transform(
        paragraphs,
        lambda para: concat_ws(":", _digest("paragraph", para), length(para) + 1),
    )
    return let(
        let(leaves, _build_sections),
        lambda sections: struct(
            _digest("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the size-weighted Dice similarity of two trees' distinct paragraphs.

    Each root counts as one extra character, so the result is 1 only for identical texts.
    """

    def dice_score(left_leaves: Column, right_leaves: Column) -> Column:
        return (
            2
            * _size(array_intersect(left_leaves, right_leaves))
            / (_size(left_leaves) + _size(right_leaves) + 2)
        )

    similarity = let(
        _distinct_leaves(left),
        lambda a: let(_distinct_leaves(right), lambda b: dice_score(a, b)),
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def first_diff_position(left: Column, right: Column) -> Column:
    """Return the 0-based index of the first differing paragraph, or null for equal or null trees.

    Only the leaves of the first differing section are compared.
    """

    def find_diff_in_section(index: Column) -> Column:
        left_section, right_section = (
            get(tree["sections"], index) for tree in (left, right)
        )
        prefix_length = _common_prefix_length(
            left_section["leaves"], right_section["leaves"]
        )
        return coalesce(left_section["first"], right_section["first"]) + coalesce(
            prefix_length, lit(0)
        )

    section_index = _common_prefix_length(
        left["sections"]["digest"], right["sections"]["digest"]
    )
    return when(left["root"] != right["root"], let(section_index, find_diff_in_section))


def locate_edits(versions: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between the ``old`` and ``new`` trees of each ``doc_id``.

    Only pairs with different roots are exploded, and within them only the unmatched sections.
    Returns ``doc_id``, ``change`` (``removed`` from the old text or ``added`` to the new one), and
    the ``section`` and ``paragraph`` indices, both 0-based within that text. A rewritten paragraph
    is both removed and added, and one that only moved is neither. A null tree has no paragraphs.
    ``doc_id`` must be unique in the input.
    """
    sections = (
        versions.filter("old.root IS DISTINCT FROM new.root")
        .selectExpr(
            "doc_id",
            "stack(2, 'removed', old.sections, 'added', new.sections) AS (change, sections)",
        )
        .selectExpr("doc_id", "change", "posexplode(sections) AS (section, node)")
        .select("doc_id", "change", "section", "node.*")
    )
    paragraphs = (
        _find_unmatched_nodes(sections, "section")
        .selectExpr(
            "doc_id",
            "change",
            "section",
            "first",
            "posexplode(leaves) AS (place, digest)",
        )
        .withColumn("paragraph", col("first") + col("place"))
    )
    return _find_unmatched_nodes(paragraphs, "paragraph").select(
        "doc_id", "change", "section", "paragraph"
    )


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its ``level``, so a leaf cannot collide with an inner node."""
    return sha2(concat_ws(" ", lit(level), content), 256)


def _build_sections(leaves: Column) -> Column:
    def is_section_start(index: Column) -> Column:
        previous = get(leaves, index - 1)
        return (index == 0) | (previous < "4") | previous.endswith(":1")

    def build_section(start: Column, next_start: Column) -> Column:
        section_leaves = F.slice(
            leaves, start + 1, coalesce(next_start, size(leaves)) - start
        )
        return struct(
            _digest("section", section_leaves).alias("digest"),
            start.alias("first"),
            section_leaves.alias("leaves"),
        )

    return let(
        F.filter(sequence(lit(0), size(leaves) - 1), is_section_start),
        lambda starts: transform(
            starts, lambda start, i: build_section(start, get(starts, i + 1))
        ),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the first index at which two unequal digest arrays differ or one of them ends."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(matches, False) - 1).cast("int")


def _distinct_leaves(tree: Column) -> Column:
    return array_distinct(flatten(tree["sections"]["leaves"]))


def _size(leaves: Column) -> Column:
    return total(
        transform(leaves, lambda leaf: substring_index(leaf, ":", -1).cast("long"))
    )


def _find_unmatched_nodes(nodes: DataFrame, position_column: str) -> DataFrame:
    """Return the nodes left unmatched after pairing each digest's k-th occurrence on both sides."""
    digest_window = Window.partitionBy("doc_id", "digest")
    side_window = Window.partitionBy("doc_id", "digest", "change")
    n_other_side = count("*").over(digest_window) - count("*").over(side_window)
    is_unmatched = (
        row_number().over(side_window.orderBy(position_column)) > n_other_side
    )
    return nodes.withColumn("surplus", is_unmatched).filter("surplus").drop("surplus")
