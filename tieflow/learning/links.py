"""Link prediction for friend-of-friend pairs."""

from pyspark.sql import Column, DataFrame

from tieflow.learning.models import fit_probability
from tieflow.operators.edges import canonical_edges
from tieflow.operators.network import Network
from tieflow.operators.two_hops import open_pairs
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import join_endpoints

FEATURES = (
    "ln(common_neighbors)",
    "ln(resource_allocation)",
    "ln(least(src_degree, dst_degree))",
    "ln(greatest(src_degree, dst_degree))",
    "common_neighbors / (src_degree + dst_degree - common_neighbors)",
)


def predict_new_links(
    network: Network, added_edges: DataFrame, held_out: Column
) -> DataFrame:
    """Score all pairs two hops apart: ``(src, dst, common_neighbors, was_added, held_out, score)``.

    ``added_edges`` lists the pairs that were linked later. ``held_out`` is a predicate on ``src`` and ``dst``; matching
    pairs are excluded from training.
    """
    positives = (
        canonical_edges(added_edges)
        .selectExpr("src", "dst", "true AS was_added")
        .distinct()
    )
    pair_features = join_endpoints(checkpoint(open_pairs(network)).df, network.degrees)
    labelled = pair_features.join(positives, ["src", "dst"], "left").fillna(
        False, "was_added"
    )
    pairs = checkpoint(labelled.withColumn("held_out", held_out)).df
    score = fit_probability(pairs.where("NOT held_out"), FEATURES, "was_added")
    return pairs.select(
        "src", "dst", "common_neighbors", "was_added", "held_out", score.alias("score")
    )
