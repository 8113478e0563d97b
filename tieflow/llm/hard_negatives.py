"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Both positives and negatives are the top-k rows within a score window, found with threshold joins. Vectors are
hash-partitioned into shards of bounded size, regardless of labels and duplicates. For the first shard, thresholds are
lowered until the windows are full. The remaining shards are searched in progressively larger waves, each using the
k-th best scores so far as thresholds, so pruning tightens as the table grows and a wave returns few rows per window.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tieflow.llm.arrays import lengths_to_offsets, segment_ids, iter_runs
from tieflow.llm.frames import select_exact_columns
from tieflow.llm.leaders import INT64_MAX, as_matrix
from tieflow.llm.limits import BLOCK_BYTES
from tieflow.llm.threshold_join import Triples, Vectors, ScoreWindows, fill_windows
from tieflow.llm.vector_copies import fill_deduplicated
from tieflow.llm.vectors import select_finite_vectors
from tieflow.plans.checkpoints import Checkpoint, checkpoint, shuffle_partitions
from tieflow.plans.ordering import top_n_per_group

# Successive join thresholds for the first shard, as fractions of the score window measured from the top.
_DEPTHS = (1 / 8, 1 / 2, 3 / 4, 1)

# Each wave multiplies the total number of searched shards by this factor.
_WAVE_GROWTH = 16

# Minimum rows per shard when a table is split further than its size requires, to give every core a shard.
_MIN_SHARD_ROWS = 2_048


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Mine hard negatives from ``(vec_id, embedding, label)`` rows for each row that satisfies ``is_anchor``.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``. Each component x is
    quantised to ``floor(scale * x)``, and a score is the exact inner product with the anchor. An anchor's
    ``positives`` are its top-scoring rows with the same label and a different id. Each positive is paired with up to
    ``negatives`` top-scoring rows that have a different label and a score within ``percent_range`` of the positive's.
    A positive that scores below 0 has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Zero and empty vectors
    are included, and shorter vectors are zero-padded. Ties are broken by ascending ``vec_id``. Duplicate rows count as
    separate candidates and separate anchors. Other columns are ignored, and empty input gives an empty result. Raises
    ``OverflowError`` instead of wrapping around if a positive's score does not fit in 64 bits.
    """
    low, high = percent_range
    if min(positives, negatives) < 1 or not 0 <= low <= high:
        raise ValueError(
            "mining needs at least one positive and negative, and a range of percentages from 0 up"
        )
    labelled = select_exact_columns(vectors, "vec_id", "embedding", "label").where(
        "label IS NOT NULL"
    )
    valid_vectors = select_finite_vectors(
        labelled.withColumn("is_anchor", is_anchor), "label", "is_anchor"
    )
    search = _WindowSearch.prepare(
        valid_vectors.withColumn("label", F.col("label").cast("string")), scale
    )

    positive_windows = search.anchors.df.selectExpr(
        "anchor_no", "0 AS window_no", "0L AS low", f"{INT64_MAX}L AS high"
    )
    top_pos = search.fill(positive_windows, positives, same_label=True)
    if top_pos.totals["highest"] == INT64_MAX:
        raise OverflowError("the score of a positive does not fit in 64 bits")
    pairs = top_pos.select(
        "anchor_no",
        "rank_no AS window_no",
        "vec_id AS positive_id",
        "score AS positive_score",
    )

    def bound_sql(percent: int, rounding_offset: int) -> str:
        return f"least(positive_score * {percent}BD + {rounding_offset}, {100 * (INT64_MAX - 1)}BD) DIV 100"

    windows = pairs.df.selectExpr(
        "anchor_no",
        "window_no",
        f"{bound_sql(low, 99)} low",
        f"{bound_sql(high, 0)} high",
    )
    top_neg = search.fill(windows, negatives, same_label=False).df.join(
        pairs.hinted(), ["anchor_no", "window_no"]
    )
    return top_neg.selectExpr(
        "anchor_id",
        "positive_id",
        "rank_no AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score negative_score",
    )


@dataclass(frozen=True)
class _WindowSearch:
    """Top-k search over checkpointed vectors, with candidates hashed into ``shards`` and anchors into ``blocks``."""

    stored: Checkpoint
    anchors: Checkpoint
    shards: int
    blocks: int
    scale: int

    @classmethod
    def prepare(cls, df: DataFrame, scale: int) -> "_WindowSearch":
        spark = df.sparkSession
        with_row_ids = df.withColumn("row_no", F.monotonically_increasing_id())
        stored = checkpoint(with_row_ids, width="greatest(max(size(embedding)), 1)")
        columns = ("vec_id", "label", "embedding")
        anchors = checkpoint(
            stored.df.where("is_anchor")
            .select("row_no", *columns)
            .toDF("anchor_no", *columns)
        )
        rows_per_block = max(1, BLOCK_BYTES.of(spark) // (8 * stored.totals["width"]))
        shards_for_parallelism = min(
            spark.sparkContext.defaultParallelism + 1, stored.rows // _MIN_SHARD_ROWS
        )
        num_shards = max(
            math.ceil(stored.rows / rows_per_block), shards_for_parallelism, 1
        )
        return cls(
            stored,
            anchors,
            num_shards,
            math.ceil(anchors.rows / rows_per_block) or 1,
            scale,
        )

    def fill(self, windows: DataFrame, k: int, same_label: bool) -> Checkpoint:
        """Return the top ``k`` rows per ``(anchor_no, window_no, low, high)``, as ``(vec_id, score, rank_no)``."""
        keys = ["anchor_no", "window_no"]

        def select_top_k(matches: DataFrame) -> Checkpoint:
            return checkpoint(
                top_n_per_group(matches, keys, [F.desc("score"), "vec_id"], k),
                highest="max(score)",
            )

        top_k = select_top_k(self._join(windows, range(1), k, same_label, _DEPTHS))
        next_shard = 1
        while next_shard < self.shards:
            wave = range(next_shard, min(next_shard * _WAVE_GROWTH, self.shards))
            thresholds = top_k.where(f"rank_no = {k}").select(*keys, "score")
            narrowed = windows.join(thresholds.hinted(), keys, "left").withColumn(
                "low", F.greatest("low", "score")
            )
            matches = self._join(narrowed, wave, k, same_label, depths=[1])
            top_k = select_top_k(matches.unionByName(top_k.compacted().drop("rank_no")))
            next_shard = wave.stop
        return top_k

    def _join(
        self,
        windows: DataFrame,
        wave: range,
        k: int,
        same_label: bool,
        depths: Sequence[float],
    ) -> DataFrame:
        """Join every anchor block with every shard in ``wave``, using one tile per (block, shard) pair."""
        width = self.stored.totals["width"]
        scale = self.scale
        num_tiles = len(wave) * self.blocks
        num_tasks = min(
            num_tiles,
            max(shuffle_partitions(self.stored.spark), len(wave), self.blocks),
        )

        def group_by_tile(
            df: DataFrame, start_expr: str, count: int, stride: int
        ) -> GroupedData:
            tile_ids = F.expr(
                f"explode(sequence({start_expr}, {start_expr} + {(count - 1) * stride}L, {stride}L))"
            )
            tiled = df.withColumn("tile", tile_ids).withColumn(
                "task", F.expr(f"int(tile % {num_tasks})")
            )
            return tiled.repartitionById(num_tasks, "task").groupBy("task", "tile")

        def search_tile(probes: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(probes, shard, width, scale, k, same_label, depths)

        per_anchor = windows.groupBy("anchor_no").agg(
            F.expr("collect_list(struct(window_no, low, high)) AS windows")
        )
        probes = per_anchor.join(self.anchors.hinted(), "anchor_no")
        shard_offset_expr = f"pmod(xxhash64(row_no), {self.shards}) - {wave.start}"
        shards = self.stored.df.selectExpr(
            "vec_id", "label", "embedding", f"{shard_offset_expr} AS place"
        )
        probe_tiles = group_by_tile(
            probes,
            f"pmod(xxhash64(anchor_no), {self.blocks}) * {len(wave)}",
            len(wave),
            1,
        )
        shard_tiles = group_by_tile(
            shards.where(f"place >= 0 AND place < {len(wave)}"),
            "place",
            self.blocks,
            len(wave),
        )
        schema = "anchor_no BIGINT, anchor_id BIGINT, window_no INT, vec_id BIGINT, score BIGINT"
        return probe_tiles.cogroup(shard_tiles).applyInArrow(search_tile, schema)


def _search_shard(
    probes: pa.Table,
    shard: pa.Table,
    width: int,
    scale: int,
    k: int,
    same_label: bool,
    depths: Sequence[float],
) -> pa.Table:
    """Search one shard for the top matches in each score window of an anchor block."""
    window_lists = probes["windows"].combine_chunks()
    window_no, low, high = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )
    windows = ScoreWindows(
        segment_ids(lengths_to_offsets(window_lists.value_lengths().to_numpy())),
        low,
        high,
    )

    window_idx = vec_id = score = low[:0]
    if len(probes) and len(shard):
        fill = partial(
            _fill_windows_by_label if same_label else fill_windows,
            k=k,
            same_label=same_label,
            depths=depths,
        )
        window_idx, vec_id, score = fill_deduplicated(
            *_prepare_vectors(probes, shard, width, scale), windows, k, fill
        )
    matched_anchors = probes.select(["anchor_no", "vec_id"]).take(
        windows.anchor[window_idx]
    )
    column_names = ["anchor_no", "anchor_id", "window_no", "vec_id", "score"]
    return pa.table(
        [*matched_anchors.columns, window_no[window_idx], vec_id, score], column_names
    )


def _prepare_vectors(
    probes: pa.Table, shard: pa.Table, width: int, scale: int
) -> tuple[Vectors, Vectors]:
    """Quantise both sides, dictionary-encode their labels and sort dimensions by descending sum of squares."""
    ids, labels, vectors = (
        pa.chunked_array([*probes[name].chunks, *shard[name].chunks])
        for name in ("vec_id", "label", "embedding")
    )
    values = np.floor(scale * as_matrix(vectors, width))
    values = values.take(np.argsort(-(values**2).sum(axis=0)), axis=1)
    combined = Vectors.measure(
        ids.to_numpy(),
        labels.combine_chunks().dictionary_encode().indices.to_numpy(),
        values,
    )
    if not np.isfinite(combined.norms).all():
        raise OverflowError("the length of a vector exceeds the range of a double")
    return combined.take(np.arange(len(probes))), combined.take(
        np.arange(len(probes), len(values))
    )


def _fill_windows_by_label(
    anchors: Vectors,
    stored: Vectors,
    windows: ScoreWindows,
    k: int,
    same_label: bool,
    depths: Sequence[float],
) -> Iterator[Triples]:
    """Run one threshold join per label, comparing anchors only with rows that share their label."""
    row_order = np.argsort(stored.labels)
    window_order = np.argsort(anchors.labels[windows.anchor], kind="stable")
    row_runs = dict(iter_runs(stored.labels[row_order]))
    for label, run in iter_runs(anchors.labels[windows.anchor[window_order]]):
        if label in row_runs:
            group = ScoreWindows(*(field[window_order[run]] for field in windows))
            for i, *rest in fill_windows(
                anchors,
                stored.take(row_order[row_runs[label]]),
                group,
                k,
                same_label,
                depths,
            ):
                yield window_order[run][i], *rest
