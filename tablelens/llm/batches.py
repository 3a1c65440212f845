"""Pass texts to Python workers in Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    This does not affect results. Spark's default holds several 64 MB off-heap buffers per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def to_valid_utf8(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8: null becomes empty and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Map each text to a value with a batch function created once per task by ``make_batch_fn``."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_batch_fn = cache(make_batch_fn)
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield get_batch_fn()(chunk)
        get_batch_fn.cache_clear()
        release_memory()

    return arrow_udf(map_batches, result_type)(to_valid_utf8(text))


def release_memory() -> None:
    """Release freed memory to the OS, since Spark keeps Python workers alive between stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive, similarly sized slices of about ``target_bytes``, keeping texts whole."""
    _, offsets = get_byte_buffers(texts)
    target_offsets = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / target_bytes), 1), endpoint=False
    )
    bounds = sorted({*np.searchsorted(offsets, target_offsets).tolist(), len(texts)})
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null ``texts`` and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
