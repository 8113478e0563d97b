"""State of a join-based search, and the results derived from it.

Roots are processed in batches. Each state row represents one batch, vertex and distance, with a ``lanes`` bitmask of
the roots it covers and value columns for each root (multi-source BFS, Then et al., 2014).

In addition to its shortest-path count ``paths``, a vertex has a *pull*, the traffic carried by each path into it:
``1 / paths`` for itself plus the pull of its children. An arc's flow is its parent's paths times its child's pull.

Path counts can overflow a double, although only their ratios matter for traffic. In that case each count is stored as
a mantissa in ``paths`` and a base-2 exponent in ``scale``, and the stored pull is multiplied by ``2 ** scale``.
"""

from enum import IntEnum
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.seeds import Seeds
from tieflow.plans.checkpoints import Checkpoint
from tieflow.plans.joins import skew_join

STATE_KEYS = ("batch", "id", "dist", "lanes")

# Maps each link direction to its (near, far) endpoints relative to the root.
_ENDPOINTS_BY_DIRECTION = {"forth": ("src", "dst"), "back": ("dst", "src")}


class SearchDetail(IntEnum):
    """Level of detail a search computes. Each level includes the previous ones; ``FLOWS`` omits only root credits.

    A ``PATHS`` search fails if a path count overflows a double. ``MAGNITUDES`` and above support counts of any size.
    """

    DISTANCES = 1
    PATHS = 2
    MAGNITUDES = 3
    FLOWS = 4
    CREDITS = 5


class Search:
    """Search state for one wave of seeds in an undirected, unweighted network.

    ``demand`` is the traffic that a root sends to a vertex, as a SQL expression over ``dist``. If the edges have an
    ``open_copies`` column, credits count only shortest paths consisting entirely of open edges.
    """

    _state: DataFrame

    def __init__(
        self, network: Network, seeds: Seeds, detail: SearchDetail, demand: str = "1"
    ):
        network.require_plain()
        self.network = network
        self.seeds = seeds
        self.detail = detail
        self._demand = f"({demand})"
        self._open = "open_" if "open_copies" in network.links.columns else ""
        self._is_scaled = False

    def adopt(self, pairs: DataFrame) -> Self:
        """Load the state from one row per root and vertex: ``(batch, lane, id, dist, paths, credit[, scale])``.

        Input with a ``lanes`` column is already unscaled state and is used as is.
        """
        self._is_scaled = self.detail >= SearchDetail.PATHS and "scale" in pairs.columns
        if "lanes" in pairs.columns:
            self._state = pairs
            return self
        exprs = self._each("IF(lane = {0}, paths, 0D) AS paths{0}") * (
            self.detail >= SearchDetail.PATHS
        )
        exprs += self._each("IF(lane = {0}, scale, 0L) AS scale{0}") * self._is_scaled
        exprs += self._each("IF(lane = {0}, credit / paths, 0D) AS pull{0}") * (
            self.detail >= SearchDetail.FLOWS
        )
        self._state = pairs.withColumn(
            "lanes", F.expr("shiftleft(1L, lane)")
        ).selectExpr(*STATE_KEYS, "lane", *exprs)
        return self

    def arrivals(self) -> DataFrame:
        """Count the roots in a batch that reach a vertex at each distance: ``(batch, id, dist, roots)``.

        If flows were computed, ``passing`` is the traffic from those roots that passes through the vertex.
        """
        sum_exprs = ["bit_count(lanes) AS roots"]
        if self.detail >= SearchDetail.FLOWS:
            passing_terms = self._each(
                "IF(paths{0} > 0, paths{0} * (pull{0} - {demand} / paths{0}), 0D)"
            )
            sum_exprs.append(f"{' + '.join(passing_terms)} AS passing")
        return self._state.selectExpr("batch", "id", "dist", *sum_exprs)

    def pairs(self) -> DataFrame:
        """Return each root's reached vertices: ``(batch, lane, id, dist)``, plus ``paths`` and ``credit`` if computed.

        ``paths`` is infinite if it overflows a double. For ``MAGNITUDES`` and above, it is also returned as a
        ``mantissa`` in [1, 2) and a base-2 ``exponent``.
        """
        return self._pairs_of(self._state)

    def pairs_with(self, vertices: Checkpoint) -> DataFrame:
        """Inner-join the ``pairs`` to a table with one row per ``id``."""
        return self.pairs().join(vertices.hinted(), "id")

    def _pairs_of(self, state: DataFrame, *extra_cols: str) -> DataFrame:
        array_cols, metric_exprs = {"scale"} if self._is_scaled else set(), []
        scale = "scale[lane]" if self._is_scaled else "0"
        if self.detail >= SearchDetail.PATHS:
            array_cols.add("paths")
            metric_exprs.append(f"paths[lane] * pow(2, {scale}) AS paths")
        if self.detail >= SearchDetail.MAGNITUDES:
            shift = binary_exponent_expr("paths[lane]")
            metric_exprs += [
                f"paths[lane] / pow(2, {shift}) AS mantissa",
                f"{scale} + {shift} AS exponent",
            ]
        if self.detail == SearchDetail.CREDITS:
            array_cols |= {f"{self._open}paths", "pull"}
            # This form gives a credit of exactly 1 to a vertex with no pass-through traffic.
            passing_expr = "paths[lane] * (pull[lane] - 1 / paths[lane])"
            metric_exprs.append(
                f"{self._open}paths[lane] / paths[lane] * (1 + {passing_expr}) AS credit"
            )
        array_exprs = (self._array(name + "{0}", name) for name in sorted(array_cols))
        reached = self._per_lane(state.selectExpr("*", *array_exprs)).where(
            "getbit(lanes, lane) = 1"
        )
        return reached.selectExpr(
            "batch", "lane", "id", "dist", *metric_exprs, *extra_cols
        )

    def dag(self) -> DataFrame:
        """Return the links in each root's shortest-path DAG, with the ``flow`` per copy if flows were computed.

        The columns are ``(batch, lane, src, dst, copies, parent, child, dist)``; ``dist`` is the child's distance.
        """
        flow_exprs = []
        if self.detail >= SearchDetail.FLOWS:
            forward, backward = (
                self._flow.format("lane", near=near, far=far)
                for near, far in _ENDPOINTS_BY_DIRECTION.values()
            )
            flow_exprs = [f"IF(downward, {forward}, {backward}) AS flow"]
        triplets = self.network.links_with(self._by_vertex, also_on=["batch"])
        dag_edges = self._per_lane(triplets).where("src_dist[lane] <> dst_dist[lane]")
        return dag_edges.selectExpr(
            "*", "src_dist[lane] < dst_dist[lane] AS downward"
        ).selectExpr(
            "batch",
            "lane",
            "src",
            "dst",
            "copies",
            "IF(downward, src, dst) AS parent",
            "IF(downward, dst, src) AS child",
            "greatest(src_dist[lane], dst_dist[lane]) AS dist",
            *flow_exprs,
        )

    def flows(self, times_distance: bool = False) -> DataFrame:
        """Sum the flow on one copy of each link over the roots of a batch: ``(batch, src, dst, copies, forth, back)``.

        ``forth`` is the flow from ``src`` to ``dst``. ``forth_users`` and ``back_users`` count the roots contributing
        to each sum. With ``times_distance``, each root's flow is weighted by its distance to the link's midpoint.
        """
        flow_template = self._flow + " * ({far}_dist[{0}] - 0.5D)" * times_distance
        sum_exprs = []
        for direction, (near, far) in _ENDPOINTS_BY_DIRECTION.items():
            for name, template in (
                (direction, flow_template),
                (f"{direction}_users", "1L"),
            ):
                terms = self._each(
                    "IF({near}_dist[{0}] < {far}_dist[{0}], " + template + ", 0)",
                    near=near,
                    far=far,
                )
                sum_exprs.append(f"{' + '.join(terms)} AS {name}")
        triplets = self.network.links_with(self._by_vertex, also_on=["batch"])
        return triplets.selectExpr("batch", "src", "dst", "copies", *sum_exprs)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Look up ``dist`` and ``paths`` by ``batch``, ``lane`` and ``id``, dropping rows for unreached vertices."""
        joined = skew_join(
            df, self._by_vertex.select("batch", "id", "dist", "paths"), ["batch", "id"]
        )
        return joined.selectExpr(
            *df.columns, "dist[lane] AS dist", "paths[lane] AS paths"
        ).where("dist IS NOT NULL")

    @property
    def _flow(self) -> str:
        """SQL template for one root's flow on a link, using the arrays of its ``near`` and ``far`` endpoints."""
        rescaling = (
            " * pow(2, {near}_scale[{0}] - {far}_scale[{0}])" if self._is_scaled else ""
        )
        return "{near}_paths[{0}] * {far}_pull[{0}]" + rescaling

    @cached_property
    def _by_vertex(self) -> Checkpoint:
        """The state aggregated to one row per batch and vertex, with each metric as an array indexed by lane."""
        array_exprs = [
            self._array("max(IF(getbit(lanes, {0}) = 1, dist, NULL))", "dist")
        ]
        for name in ("paths", "scale", "pull"):
            if f"{name}0" in self._state.columns:
                array_exprs.append(self._array(f"sum({name}{{0}})", name))
        return self.seeds.save(
            self._state.groupBy("batch", "id").agg(*map(F.expr, array_exprs))
        )

    def _each(self, template: str, **format_args: str) -> list[str]:
        """Render a SQL template once per lane, substituting the lane index for ``{0}``."""
        return [
            template.format(lane, demand=self._demand, **format_args)
            for lane in range(self.seeds.width)
        ]

    def _array(self, template: str, alias: str) -> str:
        return f"array({', '.join(self._each(template))}) AS {alias}"

    def _per_lane(self, df: DataFrame) -> DataFrame:
        if "lane" in df.columns:
            return df
        return df.selectExpr(
            "*", f"explode(sequence(0, {self.seeds.width - 1})) AS lane"
        )


def binary_exponent_expr(value_expr: str) -> str:
    """Return SQL for the exact ``floor(log2(x))`` of a positive value. A rounded logarithm may be one too high."""
    rounded_log = f"bigint(rint(log2({value_expr})))"
    return f"({rounded_log} - IF({value_expr} < pow(2, {rounded_log}), 1, 0))"
