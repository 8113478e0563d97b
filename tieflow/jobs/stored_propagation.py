"""Incrementally maintain a propagation's converged state as its graph grows, at a cost proportional to the change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.operators.messages import PropagationRules, run_rounds
from tieflow.operators.property_graph import PropertyGraph
from tieflow.plans.checkpoints import checkpoint, measure
from tieflow.plans.joins import join_endpoints
from tieflow.plans.layers import LayeredTable
from tieflow.sources.store import Store, Table


class StoredPropagation:
    """A stored graph on which ``rules`` have converged. ``vertices`` and ``edges`` are DDL schemas.

    The rules must converge to the same state regardless of message order, for example by sending only messages that
    improve a minimum or maximum. The state then equals that of a single ``propagate`` over the whole graph.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: PropagationRules,
        vertices: str,
        edges: str,
    ):
        self._rules = rules
        self.store = Store(
            spark, path, vertices=Table(vertices, key=["id"]), edges=Table(edges)
        )

    def read(self) -> PropertyGraph:
        """Read a snapshot of the graph as of the latest commit. Later commits do not affect the result."""
        with self.store.pinned():
            return PropertyGraph(self.store.read("vertices"), self.store.read("edges"))

    def extend(self, addition: PropertyGraph) -> DataFrame:
        """Add vertices and edges, run to convergence, and return the vertices that are new or received a message.

        Existing vertices are not reinitialised. Only new edges send messages in the first round, and stored vertices
        are read in place. Only the new edges and the returned rows are committed, atomically, so an interrupted run
        changes nothing. Edges are not deduplicated. Both endpoints of every edge must be stored or among the added
        vertices, as they are in the result of ``build_graph``.
        """
        stored, rules = self.read(), self._rules
        edges = checkpoint(addition.edges.to(stored.edges.schema))
        state = LayeredTable(
            measure(stored.vertices.withColumn("round_no", F.lit(-1))),
            ["id"],
            is_settled=True,
        )

        incoming = checkpoint(addition.vertices)
        new_vertices = incoming.df.join(
            state.look_up(incoming).select("id").hinted(), "id", "left_anti"
        )
        state.write(rules.started(new_vertices).to(state.layers[0].df.schema))

        endpoint_ids = checkpoint(
            edges.df.selectExpr("explode(array(src, dst)) AS id").distinct()
        )
        endpoints = checkpoint(state.look_up(endpoint_ids).df)
        active = state.write(
            rules.delivered(
                join_endpoints(edges.df, endpoints.select("*", "true AS is_active")),
                endpoints,
                1,
            )
        )
        run_rounds(rules, stored.edges.union(edges.df), state, active, rounds_done=1)

        changed = checkpoint(state.since("round_no >= 0").drop("round_no")).df
        self.store.commit(vertices=changed, edges=edges.df)
        return changed
