"""Bottleneck analysis using exact betweenness: which edges to monitor, remove or keep, and where to place monitors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.operators.betweenness import edge_betweenness, edge_scores
from tieflow.operators.components import minimum_spanning_forest, connected_components
from tieflow.operators.many_graphs import components_per_graph
from tieflow.operators.network import Network
from tieflow.operators.paths import aggregate_all_pairs
from tieflow.operators.ties import filter_top_ties, with_tie_level
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join, join_endpoints
from tieflow.plans.limits import TASK_ROWS
from tieflow.plans.ordering import top_n_per_group, with_rank


def top_bottlenecks(network: Network, count: int) -> DataFrame:
    """Return the top ``count`` edges per component: ``(component, rank_no, src, dst, betweenness, pair_share)``.

    ``pair_share`` is the betweenness divided by the component's number of pairs, so it is comparable across components.
    """
    scores = network.with_link_component(_scores_with_tie_level(network))
    return top_n_per_group(
        scores, ["component"], _score_desc_order(), count
    ).selectExpr(
        "component",
        "rank_no",
        "src",
        "dst",
        "betweenness",
        "betweenness / (component_size * (component_size - 1D) / 2) AS pair_share",
    )


def max_betweenness_edges(network: Network) -> DataFrame:
    """Return the edges tied for the highest score in their component: ``(component, src, dst, betweenness)``."""
    scores = network.with_link_component(edge_betweenness(network)).drop(
        "component_size"
    )
    return filter_top_ties(checkpoint(scores), ["component"], "betweenness")


def cut_rounds(network: Network, rounds: int) -> DataFrame:
    """Remove each component's top-scoring edges and rescore, ``rounds`` times: ``(src, dst, round_no, betweenness)``."""
    cuts: list[Checkpoint] = []
    for round_no in range(1, rounds + 1):
        if cuts:
            # With tied scores a cut can hold a large share of the links, so keep it off the driver for large graphs.
            cut = (
                cuts[-1].kept_spread()
                if network.edges.rows > TASK_ROWS.of(network.spark)
                else cuts[-1]
            )
            remaining_links = network.links.join(
                cut.hinted(), ["src", "dst"], "left_anti"
            )
            network = Network(remaining_links, network.is_directed)
        top_edges = max_betweenness_edges(network).selectExpr(
            "src", "dst", f"{round_no} AS round_no", "betweenness"
        )
        cuts.append(checkpoint(top_edges))
    return union_all(cut.df for cut in cuts)


def attack_curve(network: Network, percentages: Sequence[int]) -> DataFrame:
    """Measure connectivity after removing each given percentage of the edges, highest score first, without rescoring.

    The columns are ``(removed_pct, removed_edges, components, largest_component, connected_pairs)``. Connected
    components are computed in full only for the largest percentage; the other cases merge those components by adding
    their remaining edges back.
    """
    ranked = checkpoint(
        with_rank(checkpoint(_scores_with_tie_level(network)), [], _score_desc_order())
    )
    removed_counts = {
        percentage: ranked.rows * percentage // 100 for percentage in percentages
    }
    max_removed = max(removed_counts.values())
    cases = ", ".join(
        f"({pct} AS removed_pct, {num_edges}L AS removed_edges)"
        for pct, num_edges in removed_counts.items()
    )
    explode_cases = f"inline(array({cases}))"
    case_keys = ["removed_pct", "removed_edges"]

    remaining_edges = ranked.df.where(f"rank_no > {max_removed}").select("src", "dst")
    base_components = connected_components(
        checkpoint(remaining_edges.union(network.components.df.select("id", "id")))
    )
    base_sizes = base_components.where("id = component").select("id", "component_size")
    restored_edges = (
        join_endpoints(ranked.df.where(f"rank_no <= {max_removed}"), base_components)
        .selectExpr(
            explode_cases, "src_component AS src", "dst_component AS dst", "rank_no"
        )
        .where("rank_no > removed_edges AND src <> dst")
        .drop("rank_no")
        .union(base_sizes.df.selectExpr(explode_cases, "id", "id"))
    )
    merged_components = components_per_graph(restored_edges, case_keys).join(
        base_sizes.hinted(), "id"
    )
    sizes = (
        merged_components.groupBy(*case_keys, "part")
        .agg(F.expr("sum(component_size) AS size"))
        .drop("part")
    )
    empty_graph_defaults = network.spark.sql(f"SELECT {explode_cases}, 0L AS size")
    return (
        sizes.union(empty_graph_defaults)
        .groupBy(*case_keys)
        .agg(
            F.expr("count_if(size > 0) AS components"),
            F.expr("max(size) AS largest_component"),
            F.expr("sum(size * (size - 1) DIV 2) AS connected_pairs"),
        )
    )


def backbone(network: Network) -> DataFrame:
    """Return the maximum spanning forest by betweenness: ``(src, dst, component, betweenness)``."""
    edge = "struct(-tie_level AS cost, src, dst, betweenness) AS edge"
    forest = network.with_link_component(
        minimum_spanning_forest(
            _scores_with_tie_level(network).selectExpr("src", "dst", edge)
        )
    )
    return forest.select("src", "dst", "component", "betweenness")


def place_monitors(network: Network, count: int) -> DataFrame:
    """Greedily select the vertices that add the most coverage per component: ``(component, pick_no, id, coverage)``.

    Coverage sums, over unordered pairs, the fraction of their shortest paths that contain a selected vertex. A vertex's
    marginal gain is its credit over the paths that avoid earlier selections, so each selection costs one all-pairs pass.
    """
    monitors = None
    for pick_no in range(1, count + 1):
        unmonitored = (
            network if monitors is None else _block_vertices(network, monitors)
        )
        credits = aggregate_all_pairs(
            unmonitored, "id", {"credit": "credit"}, credits=True
        )
        gains = network.with_component(
            credits.selectExpr("id", "(credit - 1) / 2 AS gain")
        )
        if monitors is None:
            gains = gains.withColumn("covered", F.lit(0.0))
        else:
            previous_coverage = monitors.where(f"pick_no = {pick_no - 1}").select(
                "component", "coverage AS covered"
            )
            gains = skew_join(
                gains.join(monitors.hinted(), "id", "left_anti"),
                previous_coverage,
                ["component"],
            )
        coverage_expr = "least(covered + gain, component_size * (component_size - 1D) / 2) AS coverage"
        best_vertices = (
            filter_top_ties(
                checkpoint(gains.selectExpr("component", "id", coverage_expr)),
                ["component"],
                "coverage",
            )
            .groupBy("component")
            .agg(
                F.lit(pick_no).alias("pick_no"),
                F.expr("min(id) AS id"),
                F.expr("min_by(coverage, id) AS coverage"),
            )
        )
        monitors = checkpoint(
            best_vertices
            if monitors is None
            else monitors.df.unionByName(best_vertices)
        )
    return monitors.df


def _block_vertices(network: Network, vertices: Checkpoint) -> Network:
    """Mark the edges incident to ``vertices`` as closed: they still determine shortest paths, but carry no credit."""
    flagged_links = join_endpoints(
        network.links, vertices.select("id", "true AS closed"), "left"
    )
    open_copies = "IF(src_closed OR dst_closed, 0L, copies) AS open_copies"
    return network.with_edge_columns(
        flagged_links.selectExpr("src", "dst", "copies", open_copies)
    )


def _scores_with_tie_level(network: Network) -> DataFrame:
    network.require_plain()
    return with_tie_level(edge_scores(network), "betweenness")


def _score_desc_order() -> list[Column | str]:
    return [F.desc("tie_level"), "src", "dst"]
