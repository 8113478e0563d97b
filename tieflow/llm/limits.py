"""Size limits that control how the corpus operators partition their work. None of them drops rows or skips cases."""

from tieflow.plans.limits import Limit

# Memory budget, in measured bytes, for the copies of a sharded index or model across all Python workers on one
# executor. The default matches Spark's minimum executor memory overhead.
MODEL_BYTES = Limit("spark.tieflow.llm.modelBytes", 384 << 20)

# Number of duplicated lines per shard of a line index.
SHARD_LINES = Limit("spark.tieflow.llm.shardLines", 65_536)

# Number of fingerprints per page of a bucket. A task compares at most two pages.
PAGE_FINGERPRINTS = Limit("spark.tieflow.llm.pageFingerprints", 1_024)

# Size in bytes of each block of stored vectors and each block of query vectors compared in one task.
BLOCK_BYTES = Limit("spark.tieflow.llm.blockBytes", 8 << 20)

# Number of a language's sources per audit block. A task compares at most two blocks.
TILE_SOURCES = Limit("spark.tieflow.llm.tileSources", 128)
