"""NumPy routines that run inside Spark tasks on inputs of bounded size.

Each avoids distributed passes over data that a single task can process quickly.
The module is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trim_histograms(
    batches: Iterable[pa.RecordBatch], whis: float
) -> Iterator[pa.RecordBatch]:
    """Trim each row's ``histogram`` of ascending ``(value, n)`` pairs until no outliers remain.

    The histograms in a batch are concatenated into flat arrays to vectorize each iteration.
    """
    for batch in batches:
        histograms = batch.column("histogram")
        values = histograms.flatten().field("value").to_numpy()
        counts = histograms.flatten().field("n").to_numpy().copy()
        lengths = histograms.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        n_amounts = np.add.reduceat(counts, offsets)
        n_rounds = np.zeros(len(offsets), dtype=np.int32)
        while True:
            group_sizes = np.add.reduceat(counts, offsets)
            cumulative_counts = np.cumsum(counts)
            rank_floor, remainder = np.divmod(np.outer([1, 3], group_sizes - 1), 4)
            rank = np.cumsum(group_sizes) - group_sizes + rank_floor
            lower = values[np.searchsorted(cumulative_counts, rank, side="right")]
            upper = values[
                np.searchsorted(cumulative_counts, rank + (remainder > 0), side="right")
            ]
            q1, q3 = np.repeat(
                lower + (upper - lower) * (remainder / 4), lengths, axis=1
            )
            fence_margin = (q3 - q1) * whis
            is_outlier = (counts > 0) & (
                (values < q1 - fence_margin) | (values > q3 + fence_margin)
            )
            if not is_outlier.any():
                break
            n_rounds += np.logical_or.reduceat(is_outlier, offsets)
            counts[is_outlier] = 0
        yield pa.record_batch(
            {
                "group": batch.column("group"),
                "n_amounts": n_amounts,
                "n_kept": group_sizes,
                "n_rounds": n_rounds,
                "mean_kept": np.add.reduceat(values * counts, offsets) / group_sizes,
                "min_kept": np.minimum.reduceat(
                    np.where(counts > 0, values, np.inf), offsets
                ),
                "max_kept": np.maximum.reduceat(
                    np.where(counts > 0, values, -np.inf), offsets
                ),
            }
        )


def least_linked(
    batches: Iterable[pa.RecordBatch], n_edges: int
) -> Iterator[pa.RecordBatch]:
    """Find connected components per chunk of ``n_edges`` edges, labelled by minimum node ID."""
    for edges in _chunk_batches(batches, n_edges):
        nodes, endpoints = np.unique(
            [edges["node"], edges["parent"]], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        labels = np.arange(len(nodes))
        while (labels[endpoints[0]] != labels[endpoints[1]]).any():
            np.minimum.at(
                labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
            )
            while (labels[labels] != labels).any():
                labels = labels[labels]
        yield pa.record_batch({"node": nodes, "label": nodes[labels]})


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= chunk_size:
            yield table[:chunk_size]
            table = table[chunk_size:]
        buffered = table.to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def starts_of_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag nonzero values that differ from the previous value, across all batches in a task."""
    previous = np.zeros(1, np.int64)
    for batch in batches:
        values = np.append(previous, batch.to_numpy())
        previous = values[-1:]
        yield pa.array((values[1:] != values[:-1]) & (values[1:] != 0))
