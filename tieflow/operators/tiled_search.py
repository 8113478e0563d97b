"""Breadth-first search over the tiles of a large network, with one shuffle of packed values per level.

A join-based search sends one row per arc for every level its vertex appears in. Here a value is sent between two tiles
once per vertex and root, without ids. The backward pass sends pulls only along shortest paths. Each tile then has the
state of both endpoints of its links, so flows can be computed without a join.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.level_search import MAX_UNSCALED_COUNT, LevelSearch
from tieflow.operators.network import Network
from tieflow.operators.search_state import SearchDetail, Search
from tieflow.operators.seeds import Seeds, Weights
from tieflow.plans.checkpoints import Checkpoint
from tieflow.plans.steps import planned_once
from tieflow.plans.tiles import replicate_per_batch, is_arrow_compatible, to_ddl_schema
from tieflow.tasks import tile_search as in_task
from tieflow.tasks.tile_search import HEARD, PATHS, PULLS, REPLIES, SEEN


class TiledSearch(Search):
    """A search with tile-local state. Raises ``OverflowError`` if a path count approaches the limit of a double."""

    def __init__(
        self,
        network: Network,
        seeds: Seeds,
        detail: SearchDetail,
        max_hops: int | None,
        demand: str,
        weights: Checkpoint | None,
        shortcut: Callable[[int], DataFrame | None] | None,
    ):
        super().__init__(network, seeds, detail, demand)
        self._tiles, self.depth = network.tiles, 0
        self._kept: list[DataFrame] = []
        self._batches = seeds.batches()
        needs_paths = detail >= SearchDetail.PATHS
        needs_flows = detail >= SearchDetail.FLOWS
        with planned_once(network.spark, always=True):
            roots = self._tiles.handed(
                seeds.table.df.selectExpr("root AS id", "batch AS _batch", "lane")
            )
            levels = [
                self._step(
                    partial(in_task.start, counts=needs_paths),
                    [self._tiles.delivered(roots)],
                )
            ]
            while self.depth != max_hops:
                messages = [
                    self._tiles.delivered(levels[-1].df),
                    _filter_channels(levels[-1].df, SEEN),
                ]
                level = self._step(
                    partial(in_task.advance, counts=needs_paths, returns=needs_flows),
                    messages,
                )
                if level.totals["largest"] is None:
                    break
                if level.totals["largest"] > MAX_UNSCALED_COUNT:
                    raise OverflowError(
                        "a number of shortest paths nears the range of a double"
                    )
                levels.append(level)
                self.depth += 1
                if shortcut and (pairs := shortcut(self.depth)) is not None:
                    self.adopt(pairs)
                    return
            self._kept = (
                self._backward(levels, weights)
                if needs_flows
                else [level.df for level in levels]
            )
        self._state = self._states()

    def pairs_with(self, vertices: Checkpoint) -> DataFrame:
        """Compute ``Search.pairs_with`` by routing the vertex attributes to the tiles."""
        if not self._kept or not is_arrow_compatible(vertices.df, "id"):
            return super().pairs_with(vertices)
        columns = [(name, dtype) for name, dtype in vertices.df.dtypes if name != "id"]
        return self._pairs_of(
            self._states(columns, [self._handed(vertices)]), *dict(columns)
        )

    def dag(self) -> DataFrame:
        """Return the links in each root's shortest-path DAG, as ``Search.dag`` does."""
        if not self._kept or self.detail < SearchDetail.FLOWS:
            return super().dag()
        schema = "lane INT, src BIGINT, dst BIGINT, copies BIGINT, parent BIGINT, child BIGINT, dist INT, flow DOUBLE"
        return self._read(in_task.dag, schema, (PATHS, PULLS, HEARD, REPLIES))

    def flows(self, times_distance: bool = False) -> DataFrame:
        """Sum the flows as ``Search.flows`` does. Links that a batch does not reach have a row of zeros."""
        if not self._kept:
            return super().flows(times_distance)
        flow_fields = "forth DOUBLE, forth_users BIGINT, back DOUBLE, back_users BIGINT"
        schema = f"src BIGINT, dst BIGINT, copies BIGINT, {flow_fields}"
        task_fn = partial(in_task.flows, times_distance=times_distance)
        return self._read(task_fn, schema, (PATHS, PULLS, HEARD, REPLIES)).where(
            "src <> dst"
        )

    def _backward(
        self, levels: list[Checkpoint], weights: Checkpoint | None
    ) -> list[DataFrame]:
        """Run the backward pass from the deepest level, appending the pulls to each level's messages."""
        distances = self.network.spark.range(len(levels)).selectExpr("int(id) AS dist")
        demands = dict(distances.selectExpr("dist", f"double{self._demand}").collect())
        tile_weights = (
            []
            if weights is None
            else [self._step(in_task.weigh, [self._handed(weights)]).df]
        )
        level_dfs = [level.df for level in levels]
        replies = []
        for dist in reversed(range(len(levels))):
            messages = [
                _filter_channels(level_dfs[dist], PATHS, HEARD),
                *tile_weights,
                *replies,
            ]
            pulls = self._step(
                partial(in_task.retreat, demand=demands[dist]), messages
            ).df
            level_dfs[dist], replies = level_dfs[dist].union(pulls), [
                self._tiles.delivered(pulls)
            ]
        return level_dfs

    def _states(
        self,
        columns: Sequence[tuple[str, str]] = (),
        vertices: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return the search state rows, with the given ``columns`` of the ``vertices`` routed to the tiles."""
        measures = [("paths", PATHS)] * (self.detail >= SearchDetail.PATHS)
        measures += [("pull", PULLS)] * (self.detail >= SearchDetail.FLOWS)
        measure_fields = (
            (column, "DOUBLE")
            for name, _ in measures
            for column in self._each(name + "{0}")
        )
        schema = to_ddl_schema(
            [
                ("id", "BIGINT"),
                ("dist", "INT"),
                ("lanes", "BIGINT"),
                *measure_fields,
                *columns,
            ]
        )
        task_fn = partial(
            in_task.named_states if vertices else in_task.states, measures=measures
        )
        return self._read(task_fn, schema, (PATHS, PULLS), vertices)

    def _handed(self, vertices: Checkpoint) -> DataFrame:
        return replicate_per_batch(
            self._tiles.delivered(self._tiles.handed(vertices.df)), self._batches
        )

    def _step(self, task_fn: Callable, messages: Sequence[DataFrame]) -> Checkpoint:
        output = self._tiles.step(
            partial(task_fn, width=self.seeds.width), messages, self._batches
        )
        return self.seeds.save(output, in_place=True, largest="max(figure)")

    def _read(
        self,
        task_fn: Callable,
        schema: str,
        channels: Sequence[int],
        extra_messages: Sequence[DataFrame] = (),
    ) -> DataFrame:
        messages = [
            *(_filter_channels(level, *channels) for level in self._kept),
            *extra_messages,
        ]
        task_fn = partial(task_fn, levels=len(self._kept), width=self.seeds.width)
        output = self._tiles.read(
            task_fn, f"_batch BIGINT, {schema}", messages, self._batches
        )
        return output.withColumnRenamed("_batch", "batch")


def search_levels(
    network: Network,
    seeds: Seeds,
    detail: SearchDetail,
    max_hops: int | None = None,
    demand: str = "1",
    weights: Checkpoint | None = None,
    shortcut: Callable[[int], DataFrame | None] | None = None,
) -> LevelSearch | TiledSearch:
    """Run a BFS like ``LevelSearch`` from roots that reach much of the network. ``weights`` apply to the targets.

    Large networks use ``TiledSearch``, falling back to ``LevelSearch`` if the path counts need rescaling.
    """
    if (
        network.is_large
        and seeds.table.rows
        and "open_copies" not in network.links.columns
    ):
        with suppress(OverflowError):
            return TiledSearch(
                network, seeds, detail, max_hops, demand, weights, shortcut
            )
    return LevelSearch(
        network,
        seeds,
        detail,
        max_hops,
        None,
        demand,
        weights and Weights(weights),
        shortcut,
    )


def _filter_channels(messages: DataFrame, *channels: int) -> DataFrame:
    return messages.where(F.col("channel").isin(*channels))
