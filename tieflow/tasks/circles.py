"""Circle detection by weighted label propagation, for ego networks whose neighbour pairs fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns, flag_run_starts


def vote(rows: Columns, rounds: int) -> Iterator[pa.RecordBatch]:
    """Propagate labels over each ``ego``'s ``(src, dst, units)`` into ``(ego, id, label)``. The smaller label wins ties."""
    ids, endpoints = np.unique(
        np.concatenate([rows["src"], rows["dst"]]), return_inverse=True
    )
    _, first_endpoint, tail = np.unique(
        np.tile(rows["group"], 2) * len(ids) + endpoints,
        return_index=True,
        return_inverse=True,
    )
    num_members = len(first_endpoint)
    weights = np.tile(rows["units"], 2)
    label = np.arange(num_members)
    self_loop_weights = np.zeros(num_members, weights.dtype)
    np.maximum.at(self_loop_weights, tail, weights)
    head = np.concatenate([np.roll(tail, len(tail) // 2), label])
    tail = np.concatenate([tail, label])
    weights = np.concatenate([weights, self_loop_weights])
    for _ in range(rounds):
        candidates, candidate_index = np.unique(
            tail * num_members + label[head], return_inverse=True
        )
        member, candidate_label = np.divmod(candidates, num_members)
        sort_order = np.lexsort((-np.bincount(candidate_index, weights), member))
        label = candidate_label[sort_order][flag_run_starts(member)]
    member_ids = ids[endpoints[first_endpoint]]
    yield pa.record_batch(
        {
            "ego": np.tile(rows["ego"], 2)[first_endpoint],
            "id": member_ids,
            "label": member_ids[label],
        }
    )
