"""Run-length encoded columns for one vocabulary page, and chi-square sums computed without decoding them."""

from typing import NamedTuple, Self

import numpy as np

from tieflow.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from tieflow.tasks.arrays import flag_run_starts


class RunLengthColumns(NamedTuple):
    """Equal-length columns. Column ``c`` consists of runs ``bounds[c]:bounds[c + 1]``, each with an end and a value."""

    bounds: np.ndarray
    ends: np.ndarray
    values: np.ndarray

    @classmethod
    def encode(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> Self:
        """Encode a sparse COO matrix with unique coordinates, without materialising its implicit zeros."""
        n_rows, n_cols = shape
        indices = columns * n_rows + rows
        order = np.argsort(indices)
        indices = np.append(indices[order], n_rows * n_cols)
        values = np.append(values[order], 0)

        # In column-major order, a run can only start at an entry, just after one, or at the start of a column.
        starts = np.sort(
            np.concatenate(
                [indices[:-1], indices[:-1] + 1, np.arange(n_cols) * n_rows]
            ),
            kind="stable",
        )
        starts = starts[starts < n_rows * n_cols]
        next_entry = np.searchsorted(indices, starts)
        run_values = np.where(indices[next_entry] == starts, values[next_entry], 0)
        is_run_start = flag_run_starts(run_values, starts // n_rows)
        starts, run_columns = starts[is_run_start], starts[is_run_start] // n_rows
        ends = np.append(starts[1:], n_rows * n_cols) - run_columns * n_rows
        return cls(
            np.searchsorted(run_columns, np.arange(n_cols + 1)),
            ends,
            run_values[is_run_start],
        )

    def between(self, start: int, stop: int) -> Self:
        """Return the columns in the range ``[start, stop)``."""
        runs = slice(self.bounds[start], self.bounds[stop])
        return type(self)(
            self.bounds[start : stop + 1] - runs.start,
            self.ends[runs],
            self.values[runs],
        )


def compute_chi_squares(
    p_column: RunLengthColumns, q_columns: RunLengthColumns
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``(p - q)**2 // q`` and ``(p - q)**2 // p`` over the rows, for one column p and each of several columns q.

    Both values are constant between consecutive run ends of either column, so each such interval needs only one term.
    """
    n_rows = p_column.ends.max(initial=0)
    n_pairs = len(q_columns.bounds) - 1
    p_ends = (p_column.ends + n_rows * np.arange(n_pairs)[:, None]).ravel()
    q_ends = q_columns.ends + n_rows * segment_ids(q_columns.bounds)
    merged_ends = np.sort(np.concatenate([p_ends, q_ends]), kind="stable")
    p = np.tile(p_column.values, n_pairs)[np.searchsorted(p_ends, merged_ends)]
    q = q_columns.values[np.searchsorted(q_ends, merged_ends)]
    sq_diffs = (p - q) ** 2
    lengths = np.diff(merged_ends, prepend=0)
    pair_offsets = lengths_to_offsets(np.diff(q_columns.bounds) + len(p_column.ends))
    return segment_sums(sq_diffs // q * lengths, pair_offsets), segment_sums(
        sq_diffs // p * lengths, pair_offsets
    )
