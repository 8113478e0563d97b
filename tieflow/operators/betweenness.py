"""Exact edge betweenness.

An edge's betweenness is the sum, over connected vertex pairs, of the fraction of their shortest paths that use it.
Pairs are unordered unless the network is directed, weighted networks use minimum-cost paths, and scores are not
normalised.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieflow.functions.dates import utc_period_start
from tieflow.operators.block_scores import score_blocks
from tieflow.operators.blocks import split_into_blocks
from tieflow.operators.edges import canonical_edges
from tieflow.operators.flows import flows_by_joins, flows_with_copies, sum_flows
from tieflow.operators.many_graphs import to_disjoint_union
from tieflow.operators.network import Network
from tieflow.operators.per_component import (
    is_tiny,
    search_as_single_group,
    search_per_component,
)
from tieflow.operators.roots import Roots, select_roots
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.limits import HOT_KEY_ROWS
from tieflow.tasks import searches


def edge_betweenness(network: Network, max_hops: int | None = None) -> DataFrame:
    """Return ``(src, dst, betweenness)`` for every link. For parallel edges, the score is per copy.

    If ``max_hops`` is set, only vertex pairs within that distance contribute.
    """
    scores = edge_scores(network, max_hops=max_hops)
    if network.is_weighted:
        return with_scores(network.links.select("src", "dst", "length"), scores)
    return scores.df


def edge_betweenness_from_roots(network: Network, roots: Roots) -> DataFrame:
    """Score every link using only paths from a few roots. Scores are unscaled, so disjoint root sets are additive."""
    scores = edge_scores_by_joins(network, roots)
    all_links_scored = network.is_large and scores.rows == network.links.count()
    return (
        scores.df
        if all_links_scored
        else with_scores(network.links.select("src", "dst"), scores)
    )


def edge_betweenness_per_row(pairs: DataFrame, roots: Roots = None) -> DataFrame:
    """Score each row of an edge table as a separate edge, keeping other columns and canonicalising to ``src <= dst``.

    Duplicate pairs are parallel edges that split their flow, and self-loops score 0.
    """
    network = Network.multigraph(pairs)
    if roots is not None and network.is_large and len(pairs.columns) == 2:
        return _expand_scores_per_copy(network, pairs, roots)
    scores = (
        edge_scores(network) if roots is None else edge_scores_by_joins(network, roots)
    )
    return with_scores(canonical_edges(pairs), scores)


def edge_betweenness_per_graph(pairs: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Score each row of many graphs in one run, as ``(*graph_key, src, dst, betweenness)``. Keys must not be null."""
    edges, _ = to_disjoint_union(canonical_edges(pairs), graph_key)
    return edge_betweenness_per_row(edges).selectExpr(
        *graph_key, "src_id AS src", "dst_id AS dst", "betweenness"
    )


def betweenness_history(pairs: DataFrame, created_at: str, period: str) -> DataFrame:
    """Score a cumulative snapshot of the simple graph at the end of every UTC period in which a row was created.

    The output columns are ``(period_start, src, dst, betweenness, previous_betweenness)``.
    """
    dated_edges = canonical_edges(pairs).select(
        "src", "dst", utc_period_start(created_at, period).alias("period_start")
    )
    dated_edges = dated_edges.where("src <> dst AND period_start IS NOT NULL")
    # Safe to collect: the number of periods is bounded by the date range, regardless of the row count.
    periods = F.lit(
        sorted(dated_edges.agg(F.collect_set("period_start")).first()[0])
    ).cast("array<date>")
    snapshots = (
        dated_edges.groupBy("src", "dst")
        .agg(F.expr("min(period_start) AS since"))
        .withColumn("period_start", F.explode(periods))
        .where("period_start >= since")
    )
    previous_score = F.lag("betweenness").over(
        Window.partitionBy("src", "dst").orderBy("period_start")
    )
    return edge_betweenness_per_graph(snapshots, ["period_start"]).withColumn(
        "previous_betweenness", previous_score
    )


def edge_scores(
    network: Network, roots: Roots = None, max_hops: int | None = None
) -> Checkpoint:
    """Compute edge scores from many roots (all vertices by default). Links that score 0 may be omitted.

    All-pairs scores of an undirected network are computed per block; all other cases are computed per component.
    """
    if max_hops is not None and (
        max_hops < 1 or network.is_weighted or network.is_directed
    ):
        raise ValueError(
            "max_hops must be at least 1, and needs an undirected, unweighted network"
        )
    compute_flows = partial(
        searches.loads, directed=network.is_directed, max_hops=max_hops
    )
    schema = "src BIGINT, dst BIGINT, flow DOUBLE"
    if is_tiny(network):
        flows = search_as_single_group(
            network, select_roots(network.vertices, roots), schema, compute_flows
        )
    elif roots is None and max_hops is None and not network.is_directed:
        return score_blocks(split_into_blocks(network))
    else:
        flows = search_per_component(
            network,
            _with_work_estimate(
                network, select_roots(network.components.df, roots), max_hops
            ),
            schema,
            in_task=compute_flows,
            by_joins=lambda large_network, large_roots: flows_by_joins(
                large_network, large_roots, max_hops
            ).df,
        )
    return _flows_to_scores(network, checkpoint(sum_flows(flows)))


def edge_scores_by_joins(network: Network, roots: Roots) -> Checkpoint:
    """Compute edge scores from a few roots, skipping component detection. Links that score 0 may be omitted."""
    return _flows_to_scores(network, flows_by_joins(network, roots))


def with_scores(edges: DataFrame, scores: Checkpoint) -> DataFrame:
    """Left-join ``betweenness`` onto the edges, filling missing scores with 0."""
    return skew_join(edges, scores, ["src", "dst"], "left").fillna(0.0, "betweenness")


def _expand_scores_per_copy(
    network: Network, pairs: DataFrame, roots: Roots
) -> DataFrame:
    """Explode each score into one row per parallel edge, avoiding a join when the input has no extra columns.

    Falls back to the join if any link has no score, or has too many copies to explode in one task.
    """
    flows = flows_with_copies(network, roots)
    link_count, max_copies = network.edges.df.selectExpr(
        "count_if(src <> dst)", "max(copies)"
    ).first()
    if flows.rows != link_count or max_copies > HOT_KEY_ROWS.of(network.spark):
        return with_scores(canonical_edges(pairs), _flows_to_scores(network, flows))
    edges = flows.df.unionByName(
        network.edges.df.where("src = dst").selectExpr("*", "0D AS flow")
    )
    return edges.selectExpr(
        "src", "dst", "explode(array_repeat(flow / 2, int(copies))) AS betweenness"
    )


def _with_work_estimate(
    network: Network, roots: DataFrame, max_hops: int | None
) -> DataFrame:
    """Estimate the edges visited by hop-limited searches. The sum of ``degree ** h`` bounds the count of h-hop walks."""
    if max_hops is None:
        return roots
    work_estimates = network.degrees.select(
        "id AS root", f"{max_hops} * pow(degree, {max_hops}) AS work"
    )
    return roots.join(work_estimates.hinted(), "root")


def _flows_to_scores(network: Network, flows: Checkpoint) -> Checkpoint:
    """Convert flows to betweenness, halving undirected flows because each pair is counted from both endpoints."""
    return flows.select(
        "src",
        "dst",
        "flow AS betweenness" if network.is_directed else "flow / 2 AS betweenness",
    )
