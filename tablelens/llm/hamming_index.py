"""b-bit MinHash signatures and multi-index hashing to find all pairs within a Hamming distance.

A signature is a sequence of b-bit symbols, and the distance between two is the number of positions
where they differ. By the pigeonhole principle, two signatures split into m chunks have a chunk with
at most e mismatches if their distance is below m * (e + 1). Each chunk is indexed once for every
way to mask e of its symbols, so such a pair always shares a key, while unrelated signatures almost
never do.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, posexplode
from xxhash import xxh32_intdigest

from tablelens.plans.joins import join_lookup
from tablelens.plans.limits import get_shuffle_partitions
from tablelens.plans.staging import materialize

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SignatureLayout:
    """``n_chunks`` 64-bit chunks of ``width`` symbols, allowing ``errors`` mismatches per chunk."""

    n_chunks: int
    width: int
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-6, max_keys: int = 128
    ) -> SignatureLayout:
        """Return the most selective layout with at most ``max_keys`` index keys per signature.

        The false negative rate is at most ``miss_rate`` for sets with exactly this Jaccard
        ``similarity``, and much lower for more similar sets.
        """
        for width in range(8, 1, -1):
            for n_chunks in range(1, max_keys // width + 1):
                if (layout := cls(n_chunks, width)).miss_rate(similarity) <= miss_rate:
                    return layout
        raise ValueError(
            f"{max_keys} keys are too few to find a similarity of {similarity}"
        )

    @property
    def bits(self) -> int:
        """The number of bits of each MinHash value stored in a symbol."""
        return min(64 // self.width, 16)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.n_chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity fall outside the radius."""
        n = self.n_chunks * self.width
        p_diff = (1 - similarity) * (1 - 2.0**-self.bits)
        distances = range(self.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k) for k in distances
        )

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit shingle hashes, packed into chunks."""
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                min_hashes, (self._multipliers * batch).min(axis=1), out=min_hashes
            )
        symbols = (min_hashes & (2**self.bits - 1)).reshape(self.n_chunks, self.width)
        return (symbols.astype(np.int64) << self._shifts).sum(axis=1)

    def matcher(
        self, signatures: pa.ListArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks which rows are within the radius of a given row."""
        unpacked = (signatures.flatten().to_numpy()[:, None] >> self._shifts) & (
            2**self.bits - 1
        )
        symbols = unpacked.astype(np.uint16).reshape(len(signatures), -1)
        return (
            lambda row, others: (symbols[others] != symbols[row]).sum(axis=1)
            <= self.radius
        )

    def masks(self) -> list[int]:
        """Return one chunk bitmask for each combination of positions allowed to differ."""
        symbol_masks = np.int64(2**self.bits - 1) << self._shifts
        return [
            int(~np.sum(ignored, dtype=np.int64))
            for ignored in combinations(symbol_masks, self.errors)
        ]

    @cached_property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.width) * self.bits

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Hash multipliers, made odd so that each one permutes the 32-bit integers."""
        seeds = range(self.n_chunks * self.width)
        return np.array([[xxh32_intdigest(b"", seed) | 1] for seed in seeds], np.uint32)


def find_candidate_buckets(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return (``group``, ``node``) rows for each index key shared by multiple signatures.

    Any two nodes within the radius share a group. Near-duplicates share most of their keys, so
    buckets containing identical sets of nodes are deduplicated.
    """
    # Each row explodes into about a hundred keys, so repartition to give each task fewer rows.
    n_partitions = get_shuffle_partitions(signatures.sparkSession)
    shared_keys = (
        _build_index_keys(signatures.repartition(n_partitions, "node"), layout)
        .groupBy("group")
        .agg(expr("count(*) AS size"), expr("bit_xor(xxhash64(node)) AS content"))
        .filter("size > 1")
        .groupBy("size", "content")
        .agg(expr("min(group) AS group"))
    )
    keys = _build_index_keys(signatures, layout)
    return join_lookup(
        keys, materialize(shared_keys.select("group")), "group", "left_semi"
    )


def _build_index_keys(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    return (
        signatures.select("node", posexplode("signature").alias("place", "chunk"))
        .withColumn(
            "mask", explode(array(*(lit(m).cast("long") for m in layout.masks())))
        )
        .selectExpr("xxhash64(place, mask, chunk & mask) AS group", "node")
    )
