"""Connected components of matches within each group, without materializing all matching pairs.

Groups are split into blocks of bounded weight, and a task holds only two blocks at a time: a
*tile*. It emits one edge per member, pointing to the root of its component within the tile.

The first pass compares every block with block 0, a random sample of its group. This resolves all
groups of up to two blocks. In a large group of near-duplicates, it also merges almost all members
into one component, the *core*, in linear time. The second pass compares the blocks of non-core
members with all other blocks in their group, so only pairs known to be connected are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from tablelens.plans.joins import join_lookup
from tablelens.plans.staging import materialize, stage

Matcher = Callable[[pa.ListArray], Callable[[int, np.ndarray], np.ndarray]]

_TILE = ["group", "low", "high"]
_PASSED_ON = ["group", "node", "weight", "n_blocks"]


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges that span the components formed by matches within groups.

    ``members`` has the bigint columns ``group``, ``node`` and ``weight``, and ``payloads`` has an
    array ``payload`` for each ``node``; both should be materialized. ``matcher`` takes a tile's
    payloads and returns a symmetric predicate that compares one row with other rows.
    """
    sizes = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("n_blocks")
    )
    tiles = (
        join_lookup(members, materialize(sizes), "group")
        .selectExpr(
            "*", "node AS root", "pmod(xxhash64(node), n_blocks) AS block", "0L AS low"
        )
        .withColumn(
            "high",
            expr(
                "explode(if(block > 0, array(block), sequence(1, greatest(n_blocks - 1, 1))))"
            ),
        )
    )
    first_pass = stage(
        _roots(tiles, payloads, matcher), n_open=expr("count_if(n_blocks > 2)")
    )
    roots = first_pass.rows
    if first_pass.metrics["n_open"]:
        remaining = _build_remaining_tiles(
            first_pass.rows.filter("n_blocks > 2"), block_weight
        )
        roots = roots.union(_roots(remaining, payloads, matcher))
    return roots.filter("node <> root").selectExpr("node", "root AS parent").distinct()


def _build_remaining_tiles(roots: DataFrame, block_weight: int) -> DataFrame:
    """Pair each block of non-core members with every other block in its group."""
    members = roots.groupBy(*_PASSED_ON).agg(expr("mode(root, true) AS root"))
    cores = (
        members.groupBy("group", "root")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("group")
        .agg(
            expr("max(struct(weight, root)).root AS core"),
            expr(f"ceil(max(weight) / {block_weight}) AS n_core"),
            expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS n_loose"),
        )
        .filter("n_loose > 0")
    )
    hashed = "xxhash64(node, group)"
    block = f"if(root = core, n_loose + pmod({hashed}, n_core), pmod({hashed}, n_loose)) AS block"
    partners = (
        "explode(sequence(0, n_loose - 1 + if(root = core, 0, n_core))) AS partner"
    )
    return (
        join_lookup(members, materialize(cores), "group")
        .selectExpr("*", block, partners)
        .filter("block <> partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )


def _roots(tiles: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in [*_PASSED_ON, "root"])
    return (
        join_lookup(tiles, payloads, "node")
        .select(*_PASSED_ON, "root", "low", "high", "block", "payload")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "block", "node")
        .mapInArrow(partial(_link_tiles, matcher), schema)
    )


def _link_tiles(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in _rebatch_by_tile(batches):
        roots = batch["root"].to_numpy().copy()
        payloads = batch["payload"]
        for start, end in zip(offsets, offsets[1:]):
            _union_matches(roots[start:end], matcher(payloads[start:end]))
        yield batch.select(_PASSED_ON).append_column("root", pa.array(roots))


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches of complete tiles with their tile offsets. The input must be sorted by tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = np.stack([rows[name].to_numpy() for name in _TILE])
        offsets = [
            0,
            *(np.flatnonzero((tiles[:, 1:] != tiles[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, [0, len(rows)]


def _union_matches(
    roots: np.ndarray, is_match: Callable[[int, np.ndarray], np.ndarray]
) -> None:
    """Merge rows connected by a match or a shared root in place, using the first row's root."""
    unvisited = np.arange(len(roots))
    while len(unvisited):
        root = roots[unvisited[0]]
        same_root = roots[unvisited] == root
        stack = unvisited[same_root].tolist()
        unvisited = unvisited[~same_root]
        while stack and len(unvisited):
            matched = is_match(stack.pop(), unvisited)
            if matched.any():
                connected = np.isin(roots[unvisited], roots[unvisited[matched]])
                roots[unvisited[connected]] = root
                stack += unvisited[connected].tolist()
                unvisited = unvisited[~connected]
