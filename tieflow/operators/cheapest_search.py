"""Join-based shortest paths for weighted or directed networks of any size."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import canonical_edges
from tieflow.operators.network import Network
from tieflow.operators.seeds import Seeds, Weights
from tieflow.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    shuffle_partitions,
    union_all,
)
from tieflow.plans.joins import RepeatedJoin, skew_join
from tieflow.plans.limits import LEAST_TASK_ROWS
from tieflow.plans.steps import planned_once

_STATE_KEYS = ["batch", "id"]
_ZERO_LITERALS = {"cost": "0L", "hops": "0"}

# Rewriting the full state is not worthwhile when fewer than one in this many rows change.
_FEW_ROWS = 4


def shortest_path_costs(network: Network, seeds: Seeds) -> DataFrame:
    """Run Bellman-Ford to convergence and return ``(root, id, total_cost, hops)``.

    The state has two columns per root in a batch, as in ``search_state``. Step n finds the shortest paths of n edges,
    so the minimum hop count is the step in which a cost last improved. Only newly improved costs are propagated.

    Once few rows of a large state are still changing, it is checkpointed as a partitioned base state. Later steps join
    candidate costs against it without reshuffling it, and shuffle and checkpoint only the rows updated since.
    """
    lanes = range(seeds.width)
    min_offers = [
        F.expr(f"min(cost{lane} + {_edge_length_expr(network)}) AS offer{lane}")
        for lane in lanes
    ]
    improved = [
        f"coalesce(offer{lane} < cost{lane}, offer{lane} IS NOT NULL)" for lane in lanes
    ]
    cost_exprs = [f"least(cost{lane}, offer{lane}) AS cost{lane}" for lane in lanes]
    hop_exprs = [
        f"IF({improved[lane]}, step, hops{lane}) AS hops{lane}" for lane in lanes
    ]

    init_exprs = (
        f"IF(lane = {lane}, {zero}, NULL) AS {name}{lane}"
        for name, zero in _ZERO_LITERALS.items()
        for lane in lanes
    )
    state = senders = seeds.table.select(
        "batch", "root AS id", "0 AS step", "true AS sends", *init_exprs
    )
    base_state = state.where("false", rows=0)
    with network.adjacency() as adjacency:
        while senders.rows:
            if state.rows > max(
                LEAST_TASK_ROWS, senders.rows * _FEW_ROWS, base_state.rows / _FEW_ROWS
            ):
                base_state, state = _checkpoint_partitioned(
                    _merge_state_updates(state, base_state)
                ), state.where("false", rows=0)
            messages = adjacency.join(_mask_stale_costs(senders, lanes)).groupBy(
                "batch", F.expr("nbr AS id")
            )
            offers = _filter_improving_offers(
                messages.agg(F.expr("max(step) + 1 AS step"), *min_offers),
                base_state,
                lanes,
            )
            merged = offers.join(
                state.df.drop("step").hint(state.shuffle_strategy), _STATE_KEYS, "full"
            )
            updated = merged.selectExpr(
                "batch",
                "id",
                "step",
                f"{' OR '.join(improved)} AS sends",
                *cost_exprs,
                *hop_exprs,
            )
            state = checkpoint(updated, senders="count_if(sends)")
            senders = state.where("sends", rows=state.totals["senders"])

    stack_args = ", ".join(f"{lane}, cost{lane}, hops{lane}" for lane in lanes)
    final_state = _merge_state_updates(state, base_state)
    unpivoted = final_state.selectExpr(
        "batch", "id", f"stack({seeds.width}, {stack_args}) AS (lane, total_cost, hops)"
    )
    return seeds.with_root(unpivoted.where("total_cost IS NOT NULL")).select(
        "root", "id", "total_cost", "hops"
    )


def weighted_edge_flows(
    network: Network, seeds: Seeds, weights: Weights | None = None
) -> DataFrame:
    """Return ``(src, dst, flow)`` per root and edge. A root sends one unit to each vertex, scaled by any ``weights``."""
    costs = checkpoint(shortest_path_costs(network, seeds).drop("hops"))
    with_src_cost = skew_join(network.arcs, costs, ["id"])
    with_costs = skew_join(
        with_src_cost,
        costs.select("root", "id AS nbr", "total_cost AS nbr_cost"),
        ["root", "nbr"],
    )
    shortest_path_arcs = with_costs.where(
        f"total_cost + {_edge_length_expr(network)} = nbr_cost"
    )
    dag = checkpoint(shortest_path_arcs.select("root", "id", "nbr", "copies")).df

    path_counts = _sum_over_walks(
        dag, seeds.table.select("root", "root AS id", "1D AS value")
    )
    reversed_dag = dag.selectExpr("root", "nbr AS id", "id AS nbr", "copies")
    flow_per_path = path_counts.select("root", "id", "1 / value AS value")
    if weights is not None:
        root_weights = (
            weights.roots or seeds.table.select("root id", "1D weight")
        ).select("id root", "weight root_weight")
        weighted = skew_join(
            skew_join(flow_per_path.df, weights.targets, ["id"]), root_weights, ["root"]
        )
        flow_per_path = checkpoint(
            weighted.selectExpr("root", "id", "value * weight * root_weight AS value")
        )
    backward_sums = _sum_over_walks(reversed_dag, flow_per_path)

    with_counts = skew_join(dag, path_counts, ["root", "id"])
    with_sums = skew_join(
        with_counts,
        backward_sums.select("root", "id AS nbr", "value AS pull"),
        ["root", "nbr"],
    )
    flows = with_sums.selectExpr("id AS src", "nbr AS dst", "value * pull AS flow")
    return flows if network.is_directed else canonical_edges(flows)


def _edge_length_expr(network: Network) -> str:
    return "length" if network.is_weighted else "1"


def _mask_stale_costs(senders: Checkpoint, lanes: range) -> Checkpoint:
    """Null out costs that improved in an earlier step, since they were already sent to the neighbours."""
    masked_costs = {
        f"cost{lane}": F.expr(f"IF(hops{lane} = step, cost{lane}, NULL)")
        for lane in lanes
    }
    return replace(senders, df=senders.df.withColumns(masked_costs))


def _checkpoint_partitioned(state: DataFrame) -> Checkpoint:
    """Checkpoint the state co-partitioned with the offers, so later joins do not reshuffle it."""
    spark = state.sparkSession
    with planned_once(spark, always=True):
        return checkpoint(
            state.repartition(shuffle_partitions(spark), *_STATE_KEYS), in_place=True
        )


def _filter_improving_offers(
    offers: DataFrame, base_state: Checkpoint, lanes: range
) -> DataFrame:
    """Null out offers (candidate costs) that do not improve on the base state, and drop rows with none left."""
    if not base_state.rows:
        return offers
    joined = offers.join(
        base_state.df.drop("step").hint(base_state.shuffle_strategy),
        _STATE_KEYS,
        "left",
    )
    improving = (
        f"IF(offer{lane} >= cost{lane}, NULL, offer{lane}) AS offer{lane}"
        for lane in lanes
    )
    return joined.selectExpr(*_STATE_KEYS, "step", *improving).dropna(
        "all", subset=[f"offer{lane}" for lane in lanes]
    )


def _merge_state_updates(updates: Checkpoint, base_state: Checkpoint) -> DataFrame:
    """Upsert ``updates`` into the base state. Unchanged lanes are null in ``updates`` and keep their base values."""
    if not base_state.rows:
        return updates.df
    value_columns = [name for name in updates.df.columns if name not in _STATE_KEYS]
    new_values = updates.select(
        *_STATE_KEYS, *(f"{name} AS new_{name}" for name in value_columns)
    )
    joined = base_state.df.join(new_values.kept_spread().hinted(), _STATE_KEYS, "full")
    return joined.selectExpr(
        *_STATE_KEYS,
        *(f"coalesce(new_{name}, {name}) AS {name}" for name in value_columns),
    )


def _sum_over_walks(dag: DataFrame, start: Checkpoint) -> Checkpoint:
    """Propagate the start values through the DAG and sum them per ``(root, id)``, counting each once per walk."""
    frontiers = [start]
    with RepeatedJoin(dag, ["root", "id"]) as arcs:
        while frontiers[-1].rows:
            messages = arcs.join(frontiers[-1]).groupBy(
                "root", F.col("nbr").alias("id")
            )
            frontiers.append(
                checkpoint(messages.agg(F.expr("sum(value * copies) AS value")))
            )
    return checkpoint(
        union_all(frontier.df for frontier in frontiers)
        .groupBy("root", "id")
        .agg(F.expr("sum(value) AS value"))
    )
