"""Strongly connected components (SCCs) and reachability in directed networks.

Weakly connected components within the size limit are traversed in a single task. Larger ones are split using joins:
sources and sinks are trimmed, then minimum labels are propagated forward and backward. If a vertex's two labels match,
they identify its SCC. An edge whose endpoints differ in either label belongs to no SCC and is dropped. The first
iteration propagates only from each component's pivot, its best-connected vertex, which finds a giant SCC with two
frontiers. Every hop scans all links, so the final, small frontiers are left to tasks that read only the links with an
endpoint outside that SCC.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import derive_vertices
from tieflow.operators.messages import propagate_min_labels
from tieflow.operators.network import Network
from tieflow.operators.per_component import map_whole_groups, search_per_component
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join, join_endpoints
from tieflow.plans.limits import COMPONENT_EDGES
from tieflow.tasks import traversals

_MEMBER_SCHEMA = "id BIGINT, member BIGINT"

_PIVOT_LABEL = f"{-(2**63)}L"


def strong_components(network: Network) -> Checkpoint:
    """Group the vertices that reach each other: ``(id, component, component_size)``, named by the smallest id."""
    if not network.is_directed:
        raise ValueError("strong components need a directed network")
    max_edges = COMPONENT_EDGES.of(network.spark)
    assignments, remaining = [], network
    while True:
        vertices = checkpoint(
            remaining.with_component(derive_vertices(remaining.links)).drop(
                "component_size"
            )
        ).df
        sizes = vertices.groupBy("component").agg(F.expr("sum(out_edges) AS count"))
        components = checkpoint(sizes, too_large=f"count_if(count > {max_edges})")
        sized_links = skew_join(
            remaining.with_link_component(remaining.links), components, ["component"]
        )
        small_links = sized_links.where(f"count <= {max_edges}")
        num_tasks = math.ceil(remaining.edges.rows / max_edges)
        assignments.append(
            map_whole_groups(
                small_links,
                ["component"],
                num_tasks,
                traversals.strong_components,
                _MEMBER_SCHEMA,
            )
        )
        if not components.totals["too_large"]:
            break
        candidates, large_links = _trim_sources_and_sinks(
            remaining.links,
            skew_join(vertices, components, ["component"]).where(
                f"count > {max_edges}"
            ),
        )
        initial_labels = _init_labels(
            candidates.df, seed=len(assignments), pivots_only=remaining is network
        )
        # Above this count, most vertices are labelled in both directions and so belong to a pivot's SCC.
        label_threshold = 1.5 * candidates.rows if remaining is network else math.inf
        labels = _propagate_labels_bidirectionally(
            remaining, large_links, initial_labels, label_threshold
        )
        assignments.append(
            labels.df.where("upstream = downstream").select("id", "member")
        )
        if labels.totals["labels"] > label_threshold:
            non_core_links = _links_outside_core(
                large_links, labels.where("upstream = downstream")
            )
            reached = checkpoint(_core_reachability(non_core_links)).select(
                "id", "onward", f"{_PIVOT_LABEL} AS label"
            )
            labels = _by_vertex(remaining, reached.df, initial_labels)
            assignments.append(
                labels.df.where("upstream = downstream").select("id", "member")
            )
            large_links = non_core_links.where(
                "src_in_core IS NULL AND dst_in_core IS NULL"
            ).select("src", "dst")
        labelled = join_endpoints(
            large_links, labels.select("id", "upstream", "downstream"), "left"
        )
        same_label_links = labelled.where(
            "src_upstream <=> dst_upstream AND src_downstream <=> dst_downstream"
        )
        remaining = Network.directed(
            same_label_links.where("(src_upstream = src_downstream) IS NOT TRUE")
        )

    membership = network.vertices.join(union_all(assignments), "id", "left")
    membership = checkpoint(
        membership.selectExpr("id", "coalesce(member, id) AS member")
    ).df
    sccs = membership.groupBy("member").agg(
        F.expr("min(id) AS component"), F.expr("count(1) AS component_size")
    )
    return checkpoint(
        skew_join(membership, checkpoint(sccs), ["member"]).drop("member")
    )


def bow_tie(network: Network) -> DataFrame:
    """Return ``strong_components`` with each vertex's bow-tie ``zone`` (Broder et al., 2000).

    The ``core`` is the largest SCC, with ties broken by the smallest component id. Other vertices are ``in`` if they
    can reach the core, ``out`` if they are reachable from it, and ``other`` if neither.
    """
    sccs = strong_components(network)
    core_id = sccs.df.selectExpr(
        "min(struct(-component_size AS rank, component)).component"
    ).first()[0]
    is_core = F.col("component") == F.lit(core_id)
    non_core_links = _links_outside_core(
        network.links, checkpoint(sccs.df.where(is_core).select("id"))
    )
    zones = _core_reachability(non_core_links).selectExpr(
        "id", "IF(onward, 'out', 'in') AS zone"
    )
    zone = F.when(is_core, "core").otherwise(F.coalesce("zone", F.lit("other")))
    return sccs.df.join(zones, "id", "left").withColumn("zone", zone)


def reachable(network: Network, roots: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex reachable from any ``root`` in a directed network, including the roots."""

    def search_with_joins(subnetwork: Network, sources: DataFrame) -> DataFrame:
        return propagate_min_labels(
            subnetwork.arcs, sources.selectExpr("root AS id", "0L AS label"), ["id"]
        ).select("id")

    sources = checkpoint(roots.select("root").distinct()).select("root", "1 AS work").df
    return search_per_component(
        network, sources, "id BIGINT", traversals.reachable, search_with_joins
    ).distinct()


def _links_outside_core(links: DataFrame, core: Checkpoint) -> DataFrame:
    """Return links with an endpoint outside ``core``, flagging core endpoints as ``src_in_core`` or ``dst_in_core``."""
    flagged = join_endpoints(
        links.select("src", "dst"), core.select("id", "true AS in_core"), "left"
    )
    return checkpoint(flagged.where("(src_in_core AND dst_in_core) IS NULL")).df


def _core_reachability(non_core_links: DataFrame) -> DataFrame:
    """Return ``(id, onward)`` for non-core vertices reachable from a core (true) or able to reach it (false)."""
    # Removing the core splits the network into small components. Edges to or from the core become self-loops.
    periphery = Network.directed(
        non_core_links.selectExpr(
            "IF(src_in_core, dst, src) AS src", "IF(dst_in_core, src, dst) AS dst"
        )
    )
    reversed_periphery = periphery.with_edge_columns(
        periphery.links.selectExpr("dst AS src", "src AS dst", "copies")
    )
    downstream = reachable(
        periphery, non_core_links.where("src_in_core").selectExpr("dst AS root")
    )
    upstream = reachable(
        reversed_periphery,
        non_core_links.where("dst_in_core").selectExpr("src AS root"),
    )
    return downstream.withColumn("onward", F.lit(True)).union(
        upstream.withColumn("onward", F.lit(False))
    )


def _trim_sources_and_sinks(
    links: DataFrame, vertices: DataFrame
) -> tuple[Checkpoint, DataFrame]:
    """Drop sources and sinks, which cannot be on a cycle. Return the remaining vertices and the links between them."""
    candidates = checkpoint(
        vertices.where("in_edges > 0 AND out_edges > 0").drop("count")
    )
    return (
        candidates,
        checkpoint(
            join_endpoints(links, candidates.select("id")).select("src", "dst")
        ).df,
    )


def _init_labels(vertices: DataFrame, seed: int, pivots_only: bool) -> Checkpoint:
    """Return the initial vertex labels as ``(id, component, label)``.

    Labels are distinct hashes, and each component's pivot gets the minimum. ``pivots_only`` labels only the pivots.
    """
    pivot_expr = F.expr(
        "max(struct(least(in_edges, out_edges), xxhash64(id), id)).id AS pivot"
    )
    pivots = checkpoint(vertices.groupBy("component").agg(pivot_expr))
    if pivots_only:
        return pivots.select("pivot AS id", "component", f"{_PIVOT_LABEL} AS label")
    label = f"IF(id = pivot, {_PIVOT_LABEL}, xxhash64(id, {seed})) AS label"
    return checkpoint(
        skew_join(vertices, pivots, ["component"]).selectExpr("id", "component", label)
    )


def _propagate_labels_bidirectionally(
    network: Network,
    links: DataFrame,
    initial_labels: Checkpoint,
    label_threshold: float,
) -> Checkpoint:
    """Propagate ``initial_labels`` forward and backward along the links, then aggregate them with ``_by_vertex``."""
    arcs = links.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (onward, id, nbr)"
    )
    sources = initial_labels.df.selectExpr(
        "explode(array(true, false)) AS onward", "id", "label"
    )
    return _by_vertex(
        network,
        propagate_min_labels(arcs, sources, ["onward", "id"], enough=label_threshold),
        initial_labels,
    )


def _by_vertex(
    network: Network, propagated_labels: DataFrame, initial_labels: Checkpoint
) -> Checkpoint:
    """Return each vertex's minimum ``upstream`` and ``downstream`` labels, with the former's origin as ``member``.

    The ``labels`` total counts the labels in both directions.
    """
    min_labels = propagated_labels.groupBy("id").agg(
        F.expr("min(IF(onward, label, NULL)) AS upstream"),
        F.expr("min(IF(onward, NULL, label)) AS downstream"),
    )
    label_origins = initial_labels.select(
        "component", "label AS upstream", "id AS member"
    )
    joined = skew_join(
        network.with_component(min_labels),
        label_origins,
        ["component", "upstream"],
        "left",
    )
    return checkpoint(
        joined.select(*min_labels.columns, "member"),
        labels="count(upstream) + count(downstream)",
    )
