"""Array utilities shared by the executor-side helpers."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray]


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows in the sorted columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted, non-empty array, or -1 if it is missing."""
    indices = np.searchsorted(sorted_array[:-1], values)
    return np.where(sorted_array[indices] == values, indices, -1)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Columns]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches, and add a ``group`` index column.

    Only one batch and one incomplete group are buffered at a time.
    """

    def to_columns(chunks: list[pa.RecordBatch]) -> Columns:
        table = pa.Table.from_batches(chunks)
        columns = {name: table[name].to_numpy() for name in table.column_names}
        columns["group"] = (
            np.cumsum(flag_run_starts(*(columns[key] for key in keys))) - 1
        )
        return columns

    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(
            flag_run_starts(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start or (
            buffer and any(buffer[0][key][0] != batch[key][0] for key in keys)
        ):
            yield to_columns([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield to_columns(buffer)


def smallest_connected(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex from 0 to ``num_vertices - 1`` with the smallest vertex in its connected component."""
    label = np.arange(num_vertices)
    while (labels_differ := label[src] != label[dst]).any():
        src = label[src[labels_differ]]
        dst = label[dst[labels_differ]]
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_label := label[label], label):
            label = compressed_label
    return label


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute connected components of a bounded set of ``(src, dst)`` rows as ``(id, component, component_size)``."""
    if chunks := list(batches):
        table = pa.Table.from_batches(chunks)
        endpoints = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
        ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
        label = smallest_connected(len(ids), *np.split(endpoint_indices, 2))
        sizes = np.bincount(label)
        yield pa.record_batch(
            {"id": ids, "component": ids[label], "component_size": sizes[label]}
        )
