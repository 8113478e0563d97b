"""A persisted score table, updated incrementally as new root lists arrive."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieflow.operators.network import Network
from tieflow.operators.paths import edge_credits
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.joins import skew_join
from tieflow.sources.store import Store, Table, Whole

_SUM_COLUMNS = ("roots_using", "betweenness")

# Maximum number of root lists per shuffle. Row width and generated code size grow with each list.
_LISTS_PER_BATCH = 8

# A list that updates more than 1/N of the edges triggers a full table rewrite, which avoids merge-on-read.
_WIDE_LIST_THRESHOLD = 4


class RootScores:
    """Maintains cumulative edge scores and tracks which roots have been processed."""

    def __init__(self, network: Network, path: str):
        self._network = network
        self.store = Store(
            network.spark,
            path,
            scores=Table(
                "src BIGINT, dst BIGINT, roots_using BIGINT, betweenness DOUBLE",
                key=("src", "dst"),
            ),
            counted_roots=Table("root BIGINT, list_name STRING"),
        )

    def scores(self) -> DataFrame:
        """Return ``(src, dst, roots_using, betweenness)`` for edges on a shortest path from any processed root."""
        return self.store.read("scores")

    def merge(self, root_lists: DataFrame) -> None:
        """Add scores for the unprocessed roots in ``(root, list_name)`` rows, with one commit per list.

        Lists passed in the same call share one graph traversal. A list with no new roots is a no-op.
        """
        unprocessed_roots = root_lists.groupBy("root").agg(
            F.expr("min(list_name) AS list_name")
        )
        unprocessed_roots = unprocessed_roots.join(
            self.store.read("counted_roots"), "root", "left_anti"
        )
        roots = checkpoint(
            self._network.vertices.selectExpr("id AS root").join(
                unprocessed_roots, "root"
            )
        )
        if not roots.rows:
            return
        score_deltas = skew_join(
            edge_credits(self._network, roots.df), roots, ["root"]
        ).selectExpr(
            "list_name",
            "least(parent, child) AS src",
            "greatest(parent, child) AS dst",
            "1L AS roots_using",
            "flow / 2 AS betweenness",
        )
        list_names = roots.df.select("list_name").distinct().toLocalIterator()
        list_filters = (F.col("list_name").eqNullSafe(name) for (name,) in list_names)
        batch = list(islice(list_filters, _LISTS_PER_BATCH))
        if len(batch) == _LISTS_PER_BATCH:
            grouped_deltas = score_deltas.groupBy("list_name", "src", "dst")
            score_deltas = checkpoint(
                grouped_deltas.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
            ).df
        while batch:
            self._commit_each(batch, score_deltas, roots.df)
            batch = list(islice(list_filters, _LISTS_PER_BATCH))

    def _commit_each(
        self, list_filters: Sequence[Column], score_deltas: DataFrame, roots: DataFrame
    ) -> None:
        """Aggregate stored totals and per-list deltas by edge in a single shuffle, then commit each list in order."""
        list_index = F.coalesce(
            *(
                F.when(list_filter, index)
                for index, list_filter in enumerate(list_filters, 1)
            )
        )
        batch_deltas = (
            score_deltas.withColumn("turn", list_index)
            .where("turn IS NOT NULL")
            .drop("list_name")
        )
        by_edge = batch_deltas.unionByName(
            self.scores().withColumn("turn", F.lit(0))
        ).groupBy("src", "dst")
        indices = range(len(list_filters) + 1)
        sums = checkpoint(
            by_edge.agg(
                *(
                    F.expr(f"sum(IF(turn = {n}, {name}, 0)) AS {name}{n}")
                    for name in _SUM_COLUMNS
                    for n in indices
                )
            ),
            **{f"edges{n}": f"count_if(roots_using{n} > 0)" for n in indices},
        )
        for index, list_filter in enumerate(list_filters, 1):
            cumulative_exprs = [
                " + ".join(f"{name}{n}" for n in range(index + 1)) + f" AS {name}"
                for name in _SUM_COLUMNS
            ]
            if sums.totals[f"edges{index}"] * _WIDE_LIST_THRESHOLD > sums.rows:
                scores = Whole(
                    sums.df.selectExpr("src", "dst", *cumulative_exprs).where(
                        "roots_using > 0"
                    )
                )
            else:
                scores = sums.df.where(f"roots_using{index} > 0").selectExpr(
                    "src", "dst", *cumulative_exprs
                )
            self.store.commit(scores=scores, counted_roots=roots.where(list_filter))
