"""A resumable exact betweenness job that skips already processed roots on restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.betweenness import edge_scores, with_scores
from tieflow.operators.network import Network
from tieflow.plans.checkpoints import checkpoint
from tieflow.sources.store import Store, Table


class ResumableScoring:
    """Scores a network in batches of roots. Each batch saves its roots and its partial scores in one commit."""

    def __init__(self, network: Network, path: str):
        self._network = network
        self.store = Store(
            network.spark,
            path,
            finished_roots=Table("root BIGINT, graph_digest BIGINT"),
            partial_scores=Table("src BIGINT, dst BIGINT, betweenness DOUBLE"),
            scores=Table("src BIGINT, dst BIGINT, betweenness DOUBLE"),
        )

    def run(self, batches: int, stop_after: int | None = None) -> DataFrame | None:
        """Process pending roots, hash-partitioned into ``batches``. Return the final scores, or None if roots remain.

        ``stop_after`` limits the number of batches in this run, for example to fit a maintenance window.
        """
        digest = self._require_same_graph()
        if self.store.has("scores"):
            return self.store.read("scores")

        roots = self._network.components.df.selectExpr(
            "id AS root", f"pmod(xxhash64(id), {batches}) AS batch"
        )
        pending_roots = checkpoint(
            roots.join(self.store.read("finished_roots"), "root", "left_anti")
        )
        for num_completed, (batch_id,) in enumerate(
            sorted(pending_roots.df.select("batch").distinct().take(batches))
        ):
            if num_completed == stop_after:
                return None
            batch_roots = pending_roots.df.where(f"batch = {batch_id}")
            self.store.commit(
                finished_roots=batch_roots.withColumn("graph_digest", F.lit(digest)),
                partial_scores=edge_scores(self._network, batch_roots).df,
            )

        totals = (
            self.store.read("partial_scores")
            .groupBy("src", "dst")
            .agg(F.expr("sum(betweenness) AS betweenness"))
        )
        self.store.commit(scores=with_scores(self._network.links, checkpoint(totals)))
        return self.store.read("scores")

    def _require_same_graph(self) -> int:
        """Return the network's digest, raising ``ValueError`` if the saved progress belongs to a different graph."""
        digest = self._network.links.selectExpr(
            "coalesce(bit_xor(xxhash64(*)), 0)"
        ).first()[0]
        saved_row = self.store.read("finished_roots").first()
        if saved_row is not None and saved_row.graph_digest != digest:
            raise ValueError(f"{self.store.path} holds a run on a different graph")
        return digest
