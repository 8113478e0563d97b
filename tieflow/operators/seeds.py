"""Assignment of roots to batches and waves (groups of batches run together) for join-based searches."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieflow.operators.network import Network
from tieflow.operators.roots import Roots, numbered_roots
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import WAVE_WORK
from tieflow.plans.scratch import CheckpointFn

# Roots per batch when each needs value columns; every extra root increases row width and generated code size.
VALUE_LANES = 16

# Roots per batch when each needs only one bit.
BIT_LANES = 64


class Weights(NamedTuple):
    """Tables of ``(id, weight)``. Root-to-target traffic is the product of both weights; root weights default to 1."""

    targets: Checkpoint
    roots: Checkpoint | None = None


@dataclass(frozen=True)
class Seeds:
    """Roots assigned to lanes: ``(root, batch, lane)``. Roots in different components may share a batch and lane.

    Searches from these roots checkpoint their state with ``save``.
    """

    table: Checkpoint
    width: int
    save: CheckpointFn = checkpoint

    def batches(self) -> range:
        """Return the range of batch ids spanned by the roots."""
        return range(
            *self.table.df.selectExpr(
                "nvl(min(batch), 0)", "nvl(max(batch), 0) + 1"
            ).first()
        )

    def with_root(self, df: DataFrame) -> DataFrame:
        """Add ``root`` by joining on ``(batch, lane)``, which must uniquely identify a root."""
        return skew_join(df, self.table, ["batch", "lane"])


def seed_waves(
    network: Network, roots: Roots, width: int = VALUE_LANES, reach: float = math.inf
) -> Iterator[Seeds]:
    """Assign each root a unique ``(batch, lane)`` and yield at least one wave. Waves bound the shuffle size per level.

    ``reach`` is the mean number of edges a search visits, if known to be less than the total edge count.
    """
    assignments = assign_lanes(numbered_roots(network, roots), width)
    width = max(1, min(width, assignments.rows))
    wave_size = batches_per_wave(network, width, reach)
    for first_batch in range(0, max(1, math.ceil(assignments.rows / width)), wave_size):
        wave_filter = f"batch >= {first_batch} AND batch < {first_batch + wave_size}"
        yield Seeds(
            assignments.where(
                wave_filter, rows=min(assignments.rows, wave_size * width)
            ),
            width,
        )


def assign_lanes(roots: Checkpoint, width: int) -> Checkpoint:
    """Convert each root's 1-based ``rank_no`` into a ``batch`` and a ``lane``."""
    assignment_exprs = (
        f"(rank_no - 1) DIV {width} AS batch",
        f"int((rank_no - 1) % {width}) AS lane",
    )
    return roots.select("* EXCEPT (rank_no)", *assignment_exprs)


def batches_per_wave(network: Network, width: int, reach: float = math.inf) -> int:
    """Return the maximum number of root batches to search at once."""
    return max(
        1,
        int(
            WAVE_WORK.of(network.spark)
            // max(1, min(network.edges.rows, reach) * width)
        ),
    )
