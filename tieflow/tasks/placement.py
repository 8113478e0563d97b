"""Least-squares embedding of points from their hop distances to landmarks.

Each point's coordinates are a height followed by a position. Each row gives the hop distance ``dist`` from ``src`` to
the landmark ``dst``. A point's rows must be contiguous and ordered by landmark.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tieflow.tasks.arrays import Columns, flag_run_starts

_FRAME_STEPS = 500
_POINT_STEPS = 30


def place_frames(rows: Columns, coordinates: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Embed each group's landmarks from their pairwise distances, yielding ``(id, *coordinates)``."""
    row_starts, point_index = _index_points(rows)
    group_start = np.searchsorted(rows["group"][row_starts], rows["group"][row_starts])
    landmark_index = (
        group_start[point_index] + np.arange(len(point_index)) - row_starts[point_index]
    )
    index_in_group = np.arange(len(row_starts)) - group_start
    points = np.random.default_rng(0).uniform(
        0, 0.1, (index_in_group.max() + 1, len(coordinates))
    )[index_in_group]
    for _ in range(_FRAME_STEPS):
        points, _ = _gradient_step(
            points,
            row_starts,
            point_index,
            points[landmark_index],
            rows["dist"],
            rate=0.25,
        )
    yield pa.record_batch(
        {"id": rows["src"][row_starts], **dict(zip(coordinates, points.T, strict=True))}
    )


def place_points(rows: Columns, coordinates: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Embed each ``src`` using the landmark coordinates in its rows, yielding ``(id, anchor, fit_error, *coordinates)``."""
    row_starts, point_index = _index_points(rows)
    landmarks = np.column_stack([rows[name] for name in coordinates])
    points = np.add.reduceat(landmarks, row_starts) / np.bincount(point_index)[:, None]
    for _ in range(_POINT_STEPS):
        points, rmse = _gradient_step(
            points, row_starts, point_index, landmarks, rows["dist"], rate=0.5
        )
    output = {
        "id": rows["src"][row_starts],
        "anchor": rows["dst"][row_starts],
        "fit_error": rmse,
    }
    yield pa.record_batch(output | dict(zip(coordinates, points.T, strict=True)))


def _index_points(rows: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each point and the point index of each row."""
    is_run_start = flag_run_starts(rows["src"])
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _gradient_step(
    points: np.ndarray,
    row_starts: np.ndarray,
    point_index: np.ndarray,
    landmarks: np.ndarray,
    hops: np.ndarray,
    rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Take one gradient descent step, returning the updated points and each point's RMSE before the step."""
    row_points = points.take(point_index, axis=0)
    offset = row_points[:, 1:] - landmarks[:, 1:]
    distance = np.sqrt(np.einsum("rd,rd->r", offset, offset) + 1e-9)
    residual = (distance + row_points[:, 0] + landmarks[:, 0] - hops) * (hops > 0)
    landmark_counts = np.maximum(np.bincount(point_index, hops > 0), 1)
    gradient = np.add.reduceat(
        np.column_stack([residual, (residual / distance)[:, None] * offset]), row_starts
    )
    updated_points = points - rate * gradient / landmark_counts[:, None]
    updated_points[:, 0] = np.maximum(updated_points[:, 0], 0)
    return updated_points, np.sqrt(
        np.add.reduceat(residual**2, row_starts) / landmark_counts
    )
