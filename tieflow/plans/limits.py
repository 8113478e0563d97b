"""Size thresholds for choosing an execution plan. They affect only how a result is computed, never the result itself.

Each ``Limit`` is a regular Spark session setting, for example ``--conf spark.tieflow.broadcastBytes=16777216``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Read the limit from the session configuration."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Minimum row count that justifies the overhead of a separate task.
LEAST_TASK_ROWS = 40_000

# Maximum measured size, in bytes, of a broadcast table.
BROADCAST_BYTES = Limit("spark.tieflow.broadcastBytes", 64 << 20)

# Maximum measured input size, in bytes, for which temporary results use plain checkpoints instead of Parquet files.
SCRATCH_BYTES = Limit("spark.tieflow.scratchBytes", 64 << 20)

# Row count above which a join key is considered hot and is salted or joined separately.
HOT_KEY_ROWS = Limit("spark.tieflow.hotKeyRows", 100_000)

# Maximum rows per task for ranking or component labelling, and the approximate maximum pairs generated per task.
TASK_ROWS = Limit("spark.tieflow.taskRows", 1_000_000)

# Maximum edge count of a component searched within tasks. Larger components use a join-based search.
COMPONENT_EDGES = Limit("spark.tieflow.componentEdges", 250_000)

# Edges per tile. Larger graphs are partitioned into tiles for iterations that would otherwise shuffle one row per arc.
TILE_EDGES = Limit("spark.tieflow.tileEdges", 500_000)

# Minimum edge count at which a block is searched from only one vertex per twin class.
TWIN_EDGES = Limit("spark.tieflow.twinEdges", 50_000)

# Maximum search cost (roots * edges) per task.
TASK_WORK = Limit("spark.tieflow.taskWork", 50_000_000)

# Maximum search cost (roots * edges) per wave of a join-based search.
WAVE_WORK = Limit("spark.tieflow.waveWork", 10_000_000_000)

# Maximum uncompressed size, in bytes, of the state joined to the edges for one wave of pivots.
WAVE_BYTES = Limit("spark.tieflow.waveBytes", 16 << 30)

# Degree above which a vertex is a hub. Also the group size above which pair generation is paged.
HUB_DEGREE = Limit("spark.tieflow.hubDegree", 500)

# Minimum rows in a search level, per value column, that justify scanning for unvisited vertices.
WIDE_LEVEL_ROWS = Limit("spark.tieflow.wideLevelRows", 20_000)

# Number of levels after which an unfinished search falls back to a plan whose step count is not tied to the depth.
DEEP_LEVELS = Limit("spark.tieflow.deepLevels", 20)

# Target rows per bucket when creating a stored table.
ROWS_PER_BUCKET = Limit("spark.tieflow.bucketRows", 1_000_000)
