"""In-task deduplication for threshold joins, so that their cost does not grow with the number of duplicate vectors.

Duplicates have tied scores, so no bound can prune them. However, ties are broken by the smaller id, so only a few stored
duplicates can ever be returned, and duplicate anchors that query the same score window get the same result.
"""

from collections.abc import Callable, Iterable

import numpy as np

from tieflow.llm.arrays import as_binary, concat_ranges
from tieflow.llm.threshold_join import Triples, Vectors, ScoreWindows
from tieflow.tasks.arrays import flag_run_starts

FillFunction = Callable[[Vectors, Vectors, ScoreWindows], Iterable[Triples]]


def fill_deduplicated(
    anchors: Vectors, stored: Vectors, windows: ScoreWindows, k: int, fill: FillFunction
) -> Triples:
    """Run ``fill`` on deduplicated inputs and map its top ``k`` matches back to every original window."""
    stored = stored.take(_select_candidate_rows(stored, k))
    # Self-matches are excluded, so an anchor that is also in ``stored`` may get different results from its duplicates.
    self_match_key = np.where(
        np.isin(anchors.ids, stored.ids), np.arange(len(anchors.ids)), -1
    )
    query_keys = _kinds(
        _kinds(anchors.values, anchors.labels)[windows.anchor],
        self_match_key[windows.anchor],
        *windows[1:]
    )
    _, unique_rows = np.unique(query_keys, return_index=True)

    matches = [
        (unique_rows[:0],) * 3,
        *fill(
            anchors, stored, ScoreWindows(*(field[unique_rows] for field in windows))
        ),
    ]
    match_keys, vec_id, score = map(np.concatenate, zip(*matches, strict=True))
    counts = np.bincount(match_keys, minlength=len(unique_rows))
    match_rows = np.argsort(match_keys, kind="stable")[
        concat_ranges((np.cumsum(counts) - counts)[query_keys], counts[query_keys])
    ]
    return (
        np.repeat(np.arange(len(query_keys)), counts[query_keys]),
        vec_id[match_rows],
        score[match_rows],
    )


def _select_candidate_rows(stored: Vectors, k: int) -> np.ndarray:
    """Select enough rows per (vector, label) group to retain its first ``k`` even if any one id is excluded."""
    group_ids = _kinds(stored.values, stored.labels)
    rows = np.lexsort((stored.ids, group_ids))
    rows = rows[_positions_in_runs(group_ids[rows], stored.ids[rows]) < k]
    return rows[_positions_in_runs(group_ids[rows]) < 2 * k]


def _kinds(*columns: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of the given columns, assigning codes in order of first occurrence."""
    row_bytes = np.ascontiguousarray(np.column_stack(columns)).view(np.uint8)
    rows = as_binary(
        row_bytes.ravel(), np.arange(len(row_bytes) + 1) * row_bytes.shape[1]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    indices = np.arange(len(columns[0]))
    return indices - np.maximum.accumulate(indices * flag_run_starts(*columns))
