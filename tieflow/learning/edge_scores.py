"""Predict edge betweenness from local features, so new components can be scored without a shortest-path search."""

from pyspark.sql import Column, DataFrame

from tieflow.learning.models import fit_value
from tieflow.operators.betweenness import edge_scores, with_scores
from tieflow.operators.degrees import two_step_walks
from tieflow.operators.network import Network
from tieflow.operators.triangles import tie_overlap
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import join_endpoints

_LOCAL_FEATURES = (
    "ln(least(src_degree, dst_degree))",
    "ln(greatest(src_degree, dst_degree))",
    "ln(least(src_degree, dst_degree) - common_neighbors)",
    "ln(greatest(src_degree, dst_degree) - common_neighbors)",
    "ln(1 + common_neighbors)",
    "overlap",
    "is_local_bridge",
    "least(src_degree, dst_degree) = 1",
    "ln(least(src_walks, dst_walks))",
    "ln(greatest(src_walks, dst_walks))",
)

# The same local structure has higher betweenness in a larger component, so each feature gets a size interaction term.
FEATURES = (
    "ln(component_size)",
    *_LOCAL_FEATURES,
    *(f"ln(component_size) * double({feature})" for feature in _LOCAL_FEATURES),
)


def predict_edge_betweenness(network: Network, held_out: Column) -> DataFrame:
    """Fit a regression on log betweenness and score every edge: ``(src, dst, held_out, betweenness, predicted_log)``.

    ``held_out`` is a predicate on ``component``; matching components are excluded from training. Edges are weighted so
    that small components contribute about as much as large ones.
    """
    edge_features = join_endpoints(
        network.with_link_component(tie_overlap(network)),
        checkpoint(two_step_walks(network)),
    )
    edges = checkpoint(
        with_scores(edge_features, edge_scores(network)).withColumn(
            "held_out", held_out
        )
    ).df
    prediction = fit_value(
        edges.where("NOT held_out"),
        FEATURES,
        "ln(betweenness)",
        weight="1 / component_size",
    )
    return edges.select(
        "src", "dst", "held_out", "betweenness", prediction.alias("predicted_log")
    )
