"""Low-dimensional embeddings for estimating the hop distance between any two vertices without a graph traversal.

Each vertex has a position and a height, and the estimate is the distance between the positions plus both heights (Dabek
et al., 2004). The height models the hops to the network core, which most paths in a social graph pass through.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.paths import hop_distances
from tieflow.operators.per_component import map_whole_groups
from tieflow.operators.roots import Roots
from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.joins import skew_join, join_endpoints
from tieflow.plans.ordering import top_n_per_group
from tieflow.tasks.placement import place_frames, place_points


def distance_embedding(
    network: Network, roots: Roots, dimensions: int = 3, frame_roots: int = 64
) -> DataFrame:
    """Embed each vertex based on its distances to all roots: ``(id, anchor, height, position, fit_error)``.

    Up to ``frame_roots`` roots per component, chosen by hash, are embedded jointly to define its coordinate frame. The
    remaining roots are fitted against those, then each vertex independently against all roots. ``anchor`` is the
    smallest root that reaches the vertex, and embeddings are comparable only if they share an anchor. For vertices that
    no root reaches, every column except ``id`` is null.
    """
    coordinates = ["height", *(f"x{axis}" for axis in range(dimensions))]
    distances = checkpoint(
        hop_distances(network, roots).selectExpr("id AS src", "root AS dst", "dist")
    ).df
    embedded = _embed_from_landmarks(
        distances, _embed_roots(distances, coordinates, frame_roots), coordinates
    )
    vectors = embedded.select(
        "id",
        "anchor",
        "height",
        F.array(*coordinates[1:]).alias("position"),
        "fit_error",
    )
    return network.vertices.join(vectors, "id", "left")


def estimate_distances(pairs: DataFrame, embedding: DataFrame) -> DataFrame:
    """Add ``estimate``, the estimated hop distance from ``src`` to ``dst``; it is null unless they share an anchor."""
    l2_distance = "sqrt(aggregate(zip_with(src_position, dst_position, (a, b) -> pow(a - b, 2)), 0D, (total, x) -> total + x))"
    estimate_expr = (
        f"IF(src = dst, 0D, greatest({l2_distance} + src_height + dst_height, 1D))"
    )
    embedded_pairs = join_endpoints(
        pairs, checkpoint(embedding.drop("fit_error")), "left"
    )
    return embedded_pairs.selectExpr(
        *pairs.columns,
        f"IF(src_anchor = dst_anchor, {estimate_expr}, NULL) AS estimate",
    )


def _embed_roots(
    distances: DataFrame, coordinates: Sequence[str], frame_roots: int
) -> Checkpoint:
    """Compute the embedding of every root, as ``(id, *coordinates)``."""
    roots = checkpoint(distances.where("dist = 0").select("src"))
    root_distances = checkpoint(distances.join(roots.hinted(), "src")).df
    root_anchors = root_distances.groupBy(F.expr("src AS id")).agg(
        F.expr("min(dst) AS anchor")
    )
    frames = checkpoint(
        top_n_per_group(root_anchors, ["anchor"], [F.xxhash64("id")], frame_roots).drop(
            "rank_no"
        )
    )
    frame_distances = join_endpoints(root_distances, frames, also_on=["anchor"])
    landmarks = checkpoint(
        _embed_by_group(
            frame_distances, "anchor", place_frames, "id BIGINT", coordinates
        )
    )
    if landmarks.rows == roots.rows:
        return landmarks
    remaining = root_distances.join(
        frames.select("id AS src").hinted(), "src", "left_anti"
    )
    return checkpoint(
        landmarks.df.unionByName(
            _embed_from_landmarks(remaining, landmarks, coordinates).select(
                "id", *coordinates
            )
        )
    )


def _embed_from_landmarks(
    distances: DataFrame, landmarks: Checkpoint, coordinates: Sequence[str]
) -> DataFrame:
    joined = skew_join(distances, landmarks.select("id AS dst", *coordinates), ["dst"])
    return _embed_by_group(
        joined,
        "src",
        place_points,
        "id BIGINT, anchor BIGINT, fit_error DOUBLE",
        coordinates,
    )


def _embed_by_group(
    df: DataFrame, key: str, embed_fn: Callable, fields: str, coordinates: Sequence[str]
) -> DataFrame:
    schema = ", ".join([fields, *(f"{name} DOUBLE" for name in coordinates)])
    num_partitions = shuffle_partitions(df.sparkSession)
    return map_whole_groups(
        df, [key], num_partitions, partial(embed_fn, coordinates=coordinates), schema
    )
