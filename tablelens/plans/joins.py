"""Skew-aware joins that broadcast small tables or salt hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DatetimeType,
    IntegralType,
    NumericType,
    StringType,
)

from tablelens.functions.names import named, unique_column_name
from tablelens.plans.limits import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
    task_rows,
)
from tablelens.plans.staging import materialize

# Maximum number of items that Spark's frequent-items sketch can track.
_SKETCH_SIZE = 1_000_000

_HASHABLE_TYPES = (NumericType, StringType, BinaryType, DatetimeType)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``lookup``, which has few rows per key.

    A lookup within the broadcast threshold is broadcast. Otherwise both sides are shuffled, and
    each hot key in ``rows`` is salted in proportion to its row count; only the lookup rows for
    those keys are replicated. Detecting hot keys takes one pass over the key columns, and the
    result is cached for later joins of the same rows on the same keys. A stream cannot be scanned
    in advance, so pass ``typical_rows`` with a similar key distribution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with how={how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    key_hash = _join_key_hash(rows, lookup, join_keys)
    key_source = rows if typical_rows is None else typical_rows
    if key_hash is None or key_source.isStreaming or fits_broadcast(key_source):
        return rows.join(lookup, join_keys, how)
    salt_counts = _get_hot_key_salt_counts(
        _KeyCountRequest.of(key_source.select(key_hash.alias("key_hash")))
    )
    if not salt_counts:
        return rows.join(lookup, join_keys, how)

    salt_count_map = create_map(
        *(lit(n).cast("long") for pair in salt_counts.items() for n in pair)
    )
    n_salts = coalesce(try_element_at(salt_count_map, key_hash), lit(1))
    # Hashing column values spreads a key concentrated in one partition; the partition ID spreads
    # duplicate rows. Neither depends on row order, so salts are deterministic across task retries.
    hashable_cols = [
        named(col.name)
        for col in rows.schema
        if isinstance(col.dataType, _HASHABLE_TYPES)
    ]
    salt_col = unique_column_name("_salt", rows, lookup)
    salted = rows.withColumn(
        salt_col, pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, salt_col], how).drop(salt_col)


def _join_key_hash(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> Column | None:
    """Build a hash that is equal on both sides for matching keys, or None for unsupported types."""
    normalized_keys = []
    for key in join_keys:
        left_type, right_type = (
            df.select(named(key)).schema[0].dataType for df in (rows, lookup)
        )
        if left_type == right_type and "collate" not in left_type.simpleString():
            normalized_keys.append(named(key))
        elif isinstance(left_type, IntegralType) and isinstance(
            right_type, IntegralType
        ):
            normalized_keys.append(named(key).cast("long"))
        elif isinstance(left_type, NumericType) and isinstance(right_type, NumericType):
            normalized_keys.append(named(key).cast("double").cast("float"))
        else:
            return None
    return xxhash64(*normalized_keys)


@dataclass(frozen=True)
class _KeyCountRequest:
    """Cache key for hot key detection, compared by plan hash, input size and partitioning limits."""

    hashes: DataFrame = field(compare=False)
    plan: int
    n_bytes: int
    n_partitions: int
    task_rows: int

    @classmethod
    def of(cls, hashes: DataFrame) -> _KeyCountRequest:
        limits = get_shuffle_partitions(hashes.sparkSession), task_rows(
            hashes.sparkSession
        )
        return cls(hashes, hashes.semanticHash(), estimate_size_bytes(hashes), *limits)


@lru_cache(maxsize=16)
def _get_hot_key_salt_counts(census: _KeyCountRequest) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A hot key has more rows than the average partition, so there are fewer hot keys than partitions.
    Salt counts do not affect the join result, so a stale cache entry only affects load balancing.
    """
    n_keys = min(census.n_partitions, _SKETCH_SIZE // 16)
    n_rows, top_keys = census.hashes.selectExpr(
        "count(*)", f"approx_top_k(key_hash, {n_keys}, {max(n_keys * 16, 1024)})"
    ).first()
    rows_per_task = max(census.task_rows, n_rows / census.n_partitions)
    return {
        key: math.ceil(count / rows_per_task)
        for key, count in top_keys
        if count > rows_per_task
    }


def join_group_stats(
    rows: DataFrame, stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its group's ``stats``, dropping rows with no matching group.

    Spark estimates an aggregate to be as large as its input, so statistics that appear too large to
    broadcast are materialized to get their actual size. Without grouping columns, the whole table
    is one group and ``stats`` has a single row.
    """
    if group_cols:
        return join_lookup(
            rows, stats if fits_broadcast(stats) else materialize(stats), group_cols
        )
    with_stats = rows.withColumn(
        "_figures", stats.select(struct(*stats.columns)).scalar()
    )
    return with_stats.filter("_figures IS NOT NULL").select(*rows.columns, "_figures.*")
