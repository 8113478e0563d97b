"""Run many searches across connected components, choosing an execution strategy for each component.

Paths never cross components, so a component within the size limit is shuffled once and searched inside tasks, avoiding
a Spark step per level. If it has many searches, they are distributed over several slices, with its edges replicated to
each. A component above the limit is never loaded into a single task and uses the join-based search instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import COMPONENT_EDGES, TASK_WORK
from tieflow.tasks.arrays import Columns, rebatch_by_group

InTaskSearch = Callable[[Columns], Iterator[pa.RecordBatch]]
JoinSearch = Callable[[Network, DataFrame], DataFrame]

# Minimum work (roots times edges) that justifies a separate task.
_MIN_TASK_WORK = 100_000

# A single task finishes this much work faster than Spark can compute the components and their sizes.
_LABELLING_WORK = 2_000_000


def search_per_component(
    network: Network,
    searches: DataFrame,
    schema: str,
    in_task: InTaskSearch,
    by_joins: JoinSearch,
    then: Callable[[DataFrame], DataFrame] | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Run distinct ``searches``, each a ``root`` and an optional ``target`` in its component, and union the results.

    ``in_task`` is a function from ``tieflow.tasks`` whose output matches ``schema``; ``then`` optionally transforms it.
    ``by_joins`` takes the subgraph of large components and their searches, and returns the final columns. Searches
    that visit only part of their component may give the number of edges visited in a ``work`` column. ``extra_cols``
    lists additional numeric columns of ``searches`` to pass to ``in_task``; these are 0 on edge rows.
    """
    spark = network.spark
    src_components = network.components.select("id AS src", "component")
    rows = skew_join(
        _union_links_and_searches(network, searches, extra_cols),
        src_components,
        ["src"],
    )
    if not network.components.is_small:
        rows = checkpoint(rows).df

    fits_in_task = f"edges <= {COMPONENT_EDGES.of(spark)}"
    component_stats = checkpoint(
        rows.groupBy("component")
        .agg(
            F.expr("count_if(is_edge) AS edges"),
            F.expr("count_if(NOT is_edge) AS searches"),
            F.expr("sum(visits) AS visits"),
        )
        .where("searches > 0")
        .withColumn(
            "work", F.expr("least((edges + 1D) * searches, edges + 1 + visits)")
        )
        .selectExpr("component", "searches", f"{fits_in_task} AS fits", "work"),
        work="coalesce(sum(IF(fits, work, 0)), 0)",
        too_large="count_if(NOT fits)",
    )
    with_stats = skew_join(rows, component_stats, ["component"])

    task_work = work_per_task(spark, component_stats.totals["work"])
    slice_ids_expr = (
        "IF(is_edge, sequence(0L, slices - 1), array(pmod(xxhash64(src, dst), slices)))"
    )
    sliced = (
        with_stats.where("fits")
        .withColumn("slices", F.expr(f"least(searches, ceil(work / {task_work}))"))
        .selectExpr(*rows.columns, f"explode({slice_ids_expr}) AS slice")
        .drop("visits")
    )
    num_tasks = math.ceil(component_stats.totals["work"] / task_work)
    results = map_whole_groups(
        sliced, ["component", "slice"], num_tasks, in_task, schema
    )
    results = then(results) if then else results
    if not component_stats.totals["too_large"]:
        return results

    subgraph = Network(
        with_stats.where("is_edge AND NOT fits").select(*network.links.columns),
        network.is_directed,
    )
    remaining = with_stats.where("NOT is_edge AND NOT fits").selectExpr(
        "src AS root", "dst AS target", "visits AS work"
    )
    return results.unionByName(by_joins(subgraph, remaining).select(*results.columns))


def search_giant_in_place(
    network: Network,
    searches: DataFrame,
    schema: str,
    in_task: InTaskSearch,
    by_joins: JoinSearch,
    then: Callable[[DataFrame], DataFrame] | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Run searches like ``search_per_component``, but search any giant component directly in the original network.

    This avoids labelling, copying and tiling its links again. ``by_joins`` must handle components with no searches.
    """
    if network.fringe is None:
        return search_per_component(
            network, searches, schema, in_task, by_joins, then, extra_cols
        )
    fringe_roots = network.fringe.components.select("id AS root", "true AS in_fringe")
    flagged = checkpoint(
        skew_join(searches, fringe_roots, ["root"], "left"),
        in_giant="count_if(in_fringe IS NULL)",
    )
    in_fringe, in_giant = (
        flagged.df.where(f"in_fringe IS {flag}").drop("in_fringe")
        for flag in ("TRUE", "NULL")
    )
    results = search_per_component(
        network.fringe, in_fringe, schema, in_task, by_joins, then, extra_cols
    )
    if not flagged.totals["in_giant"]:
        return results
    return results.unionByName(by_joins(network, in_giant).select(*results.columns))


def is_tiny(network: Network) -> bool:
    """Return whether searching from every vertex is faster than computing connected components first."""
    num_edges = network.edges.rows
    spark = network.spark
    return num_edges <= COMPONENT_EDGES.of(spark) and 2 * num_edges**2 <= min(
        _LABELLING_WORK, TASK_WORK.of(spark)
    )


def search_as_single_group(
    network: Network, searches: DataFrame, schema: str, in_task: InTaskSearch
) -> DataFrame:
    """Run all searches in a tiny network as one group. ``in_task`` must handle vertices unreachable from a root."""
    rows = (
        _union_links_and_searches(network, searches)
        .drop("visits")
        .withColumn("component", F.lit(0))
    )
    return map_whole_groups(rows, ["component"], 1, in_task, schema)


def work_per_task(spark: SparkSession, total_work: float) -> int:
    """Return a task size that spreads the work evenly across cores, clamped to the per-task work limits."""
    work_per_core = math.ceil(total_work / spark.sparkContext.defaultParallelism)
    return min(max(work_per_core, _MIN_TASK_WORK), TASK_WORK.of(spark))


def map_whole_groups(
    df: DataFrame, keys: list[str], tasks: int, in_task: InTaskSearch, schema: str
) -> DataFrame:
    """Repartition by ``keys`` and apply ``in_task`` to batches of complete groups, each sorted by ``src`` and ``dst``.

    Groups must be bounded in size. Batching avoids the per-group overhead of ``applyInArrow``, which would dominate
    with millions of tiny groups.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in rebatch_by_group(batches, keys):
            yield from in_task(groups)

    return (
        df.repartition(max(1, tasks), *keys)
        .sortWithinPartitions(*keys, "src", "dst")
        .mapInArrow(process_partition, schema)
    )


def _union_links_and_searches(
    network: Network, searches: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union the links, flagged ``is_edge``, with the searches, mapping each root to ``src`` and target to ``dst``."""
    target_col = "target" if "target" in searches.columns else "root"
    work_expr = "work" if "work" in searches.columns else "NULL"
    defaults = (
        f"0 AS {name}" for name in network.links.columns if name not in ("src", "dst")
    )
    search_rows = searches.selectExpr(
        "root AS src",
        f"{target_col} AS dst",
        f"double({work_expr}) AS visits",
        *extra_cols,
        *defaults,
    )
    links = network.links.selectExpr("*", "double(NULL) AS visits", "true AS is_edge")
    links = links.withColumns(dict.fromkeys(extra_cols, F.lit(0)))
    return links.unionByName(search_rows.withColumn("is_edge", F.lit(False)))
