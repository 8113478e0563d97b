"""Mix sources to target weights by hash-threshold sampling, using only built-in DataFrame functions.

Every document gets a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as its target
allows, and documents whose hash is below a threshold get one extra copy. The threshold comes from a histogram of word
counts by hash bucket. Only the boundary bucket is refined, so documents are never sorted and text is never shuffled.
Because the hashes are deterministic, samples are nested: the mix for a larger budget contains that for any smaller one.

A long document at the threshold can leave a small source far from its target. An optional correction closes that gap
with the documents nearest the threshold that fit into it, found using the same histograms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieflow.llm.frames import select_exact_columns, protect_passthrough_columns
from tieflow.llm.text import WORD_PATTERN
from tieflow.plans.checkpoints import Checkpoint, checkpoint, union_all
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import with_rank, with_running_total

_DRAW_BITS, _BUCKET_BITS = 60, 10

# Non-null join key that sorts sources in code point order, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"
_COPIES_EXPR = "epochs + IF(draw < threshold, 1, 0)"

# Columns that uniquely identify a threshold search.
_SEARCH_KEYS = ["source_key", "budget_no"]
_TRIAL_KEYS = [*_SEARCH_KEYS, "start"]


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, ordered by name."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("source_no") - 1) % len(weights)).cast("int"),
    )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Assign weights by source name."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


@dataclass(frozen=True)
class MixPlan:
    """The number of copies of each document at each of the planned ``budgets``."""

    sizes: Checkpoint
    cuts: Checkpoint
    corrections: Checkpoint | None
    budgets: tuple[float, ...]
    seed: int

    def ledger(self, budget: float = 1.0) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every input row."""
        copies_df = self._with_copies(self.sizes.df, budget)
        sampled_words = F.expr("copies * size AS taken")
        return copies_df.select(
            "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return each planned document unchanged, once for each of its copies in the mix."""
        df, restore = protect_passthrough_columns(docs, "doc_id", "source", "text")
        copies_df = self._with_copies(_with_sampling_keys(df, self.seed), budget)
        return restore(
            copies_df.withColumn(
                "copy", F.expr("explode(array_repeat(0, int(copies)))")
            )
        )

    def _with_copies(self, keyed_df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        budget_filter = f"budget_no = {self.budgets.index(budget)}"
        joined_df = skew_join(keyed_df, self.cuts.where(budget_filter), ["source_key"])
        if self.corrections is None:
            return joined_df.withColumn("copies", F.expr(_COPIES_EXPR))
        corrected_df = skew_join(
            joined_df,
            self.corrections.where(budget_filter),
            [*_SEARCH_KEYS, "draw"],
            "left",
        )
        return corrected_df.withColumn(
            "copies", F.expr(f"{_COPIES_EXPR} + coalesce(extra, 0)")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    tolerance: float | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix for each of the ``budgets``, given as multiples of the corpus word count.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the 1-based rank in code point
    order. A source's target is its weighted share of the budget, capped at ``max_epochs`` times its size; the excess is
    redistributed to the others. Documents are never split, so a source misses its target by at most half a document.

    If the relative error exceeds ``tolerance``, shorter documents gain or lose a copy, subject to ``max_epochs``, until
    the error is within tolerance or no document fits the gap. These few documents need not be nested across budgets.

    A null source is a separate source that sorts last, and a null or negative weight is 0. A null or empty text has
    size 0. Rows with the same ``doc_id`` and text, including nulls, share a hash and are sampled together. The result
    does not depend on partitioning. Other columns are ignored, and empty input produces an empty mix.
    """
    if not budgets or min(*budgets, tolerance or 0) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs budgets and a tolerance of 0 or more, and at least one epoch"
        )
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    keyed_df = _with_sampling_keys(
        select_exact_columns(docs, "doc_id", "source", "text"), seed
    )
    sizes = checkpoint(
        keyed_df.select("doc_id", "source", "source_key", "draw", word_count)
    )
    targets = checkpoint(
        _allocate_budgets(sizes, weight, budgets, max_epochs)
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("wanted", F.expr("target - epochs * source_size"))
    )
    exceeds_tolerance = (
        "false" if tolerance is None else f"abs(gap) > {float(tolerance)}D * target"
    )
    thresholds = checkpoint(
        targets.df.join(
            _find_thresholds(sizes, targets, _SEARCH_KEYS), _SEARCH_KEYS, "left"
        ).fillna(0, ["threshold", "gap"]),
        loose=f"count_if({exceeds_tolerance})",
    )
    corrections = (
        _compute_corrections(sizes, thresholds, exceeds_tolerance, max_epochs)
        if thresholds.totals["loose"]
        else None
    )
    return MixPlan(sizes, thresholds, corrections, tuple(budgets), seed)


def _with_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    sampling_hash = F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - _DRAW_BITS})"
    )
    return df.withColumns({"source_key": F.expr(_SOURCE_KEY), "draw": sampling_hash})


def _allocate_budgets(
    sizes: Checkpoint, weight: Column, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget by water-filling, returning ``(source_key, source_size, budget_no, target)``."""
    source_sizes = checkpoint(
        sizes.df.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = checkpoint(
        with_rank(source_sizes, [], ["source_key"], "source_no")
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_epochs),
        words="coalesce(sum(source_size), 0)",
    )

    # Sources reach their caps in order of cap / weight. For each source, assume all earlier ones are capped and divide
    # the remaining budget by the remaining weight. The maximum of these candidates is the true water level.
    order = [F.expr("cap / weight"), F.col("source_no")]
    cumulative_caps = checkpoint(
        with_running_total(
            sources.where("weight > 0"), [], order, F.col("cap"), "caps_so_far"
        )
    )
    remaining_weights = with_running_total(
        cumulative_caps,
        [],
        [key.desc() for key in order],
        F.col("weight"),
        "weight_left",
    )
    word_budgets = [
        F.lit(float(budget) * sources.totals["words"]) for budget in budgets
    ]
    levels = remaining_weights.select(
        *(
            F.max((total - F.expr("caps_so_far - cap")) / F.col("weight_left"))
            for total in word_budgets
        )
    )
    targets = [
        F.least(F.col("cap"), F.col("weight") * (level or 0.0))
        for level in levels.first()
    ]
    return sources.df.select(
        "source_key",
        "source_size",
        F.posexplode(F.array(*targets)).alias("budget_no", "target"),
    )


def _find_thresholds(
    sizes: Checkpoint, targets: Checkpoint, group_keys: Sequence[str]
) -> DataFrame:
    """Find each group's hash ``threshold`` that samples closest to ``wanted`` words, and the residual ``gap``.

    ``sizes`` must contain at least the first of the ``group_keys``. Groups that need no words or all words are omitted.
    """
    join_keys = [*(name for name in group_keys if name in sizes.df.columns), "bucket"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unresolved = targets.where("wanted > 0").select(
        *group_keys, "0L AS bucket", "wanted"
    )
    boundaries = []
    for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        bucketed = sizes.df.where("size > 0").withColumn(
            "bucket", F.shiftright("draw", shift)
        )
        boundary = checkpoint(
            skew_join(bucketed, unresolved, join_keys)
            .groupBy(
                *group_keys,
                "wanted",
                F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.expr("sum(size) AS words"),
                F.expr("min(draw) AS low"),
                F.expr("max(draw) AS high"),
            )
            .withColumn(
                "wanted",
                F.col("wanted")
                - F.coalesce(F.sum("words").over(preceding_window), F.lit(0)),
            )
            .where("wanted >= 0 AND wanted < words"),
            unsettled="count_if(low < high)",
        )
        boundaries.append(boundary.df.where("low = high"))
        if not boundary.totals["unsettled"]:
            break
        unresolved = boundary.where("low < high", boundary.totals["unsettled"]).select(
            *group_keys, "bucket", "wanted"
        )
    include_boundary = "IF(2 * wanted >= words, 1, 0)"
    return union_all(boundaries).selectExpr(
        *group_keys,
        f"low + {include_boundary} AS threshold",
        f"wanted - words * {include_boundary} AS gap",
    )


def _compute_corrections(
    sizes: Checkpoint, thresholds: Checkpoint, exceeds_tolerance: str, max_epochs: int
) -> Checkpoint:
    """Compute the ``extra`` copies per hash, possibly negative, that close the gaps of out-of-tolerance sources.

    Two trials ``start`` on either side of the document at the threshold. The one that ends closer to the target is kept.
    """
    trials = (
        skew_join(
            sizes.df.where("size > 0"),
            thresholds.where(exceeds_tolerance, thresholds.totals["loose"]),
            ["source_key"],
        )
        .groupBy(*_SEARCH_KEYS, "target", "epochs", "threshold", "gap", "draw")
        .agg(F.expr("sum(size) AS size"), F.expr("true AS has_moved"))
        .withColumn(
            "start",
            F.expr("explode(array(threshold, threshold + bigint(signum(gap))))"),
        )
        .withColumns(
            {
                "planned": F.expr(_COPIES_EXPR),
                "copies": F.expr("epochs + IF(draw < start, 1, 0)"),
            }
        )
        .drop("epochs", "threshold", "gap")
    )
    agg_exprs = (
        F.expr("target - sum(copies * size) AS gap"),
        F.expr("any(has_moved) AS goes_on"),
    )
    is_active = f"goes_on AND {exceeds_tolerance}"
    while True:
        gaps = checkpoint(
            trials.groupBy(*_TRIAL_KEYS, "target").agg(*agg_exprs),
            open=f"count_if({is_active})",
        )
        if not gaps.totals["open"]:
            break
        trials = _reduce_gaps(
            trials,
            gaps.where(is_active, gaps.totals["open"]).select(*_TRIAL_KEYS, "gap"),
            max_epochs,
        )
    best_trials = checkpoint(
        gaps.df.groupBy(*_SEARCH_KEYS).agg(
            F.expr("min(struct(abs(gap), start)).start AS start")
        )
    )
    changed = skew_join(trials.where("copies <> planned"), best_trials, _TRIAL_KEYS)
    return checkpoint(
        changed.selectExpr(*_SEARCH_KEYS, "draw", "copies - planned AS extra")
    )


def _reduce_gaps(trials: DataFrame, gaps: Checkpoint, max_epochs: int) -> DataFrame:
    """Add or remove one copy per hash until each gap is at least halved or all eligible hashes have been adjusted.

    Hashes are visited from ``start``, ascending to add copies and descending to remove them, wrapping around into the
    adjacent epoch.
    """
    is_eligible = (
        f"size <= abs(gap) AND copies + signum(gap) BETWEEN 0 AND {max_epochs}"
    )
    hash_space = f"{2**_DRAW_BITS}L"
    distance = F.expr(
        f"IF({is_eligible}, pmod(IF(gap > 0, draw - start, start - 1 - draw), {hash_space}), {hash_space})"
    )
    prioritised = checkpoint(
        skew_join(trials, gaps, _TRIAL_KEYS, "left").withColumn("turn", distance)
    )
    candidates = prioritised.where(f"turn < {hash_space}").select(
        *_TRIAL_KEYS, "turn AS draw", "size"
    )
    thresholds = checkpoint(
        _find_thresholds(
            candidates, gaps.select(*_TRIAL_KEYS, "abs(gap) AS wanted"), _TRIAL_KEYS
        ).drop("gap")
    )
    return (
        skew_join(prioritised.df, thresholds, _TRIAL_KEYS, "left")
        .withColumn("has_moved", F.expr(f"turn < coalesce(threshold, {hash_space})"))
        .withColumn("copies", F.expr("copies + IF(has_moved, int(signum(gap)), 0)"))
        .select(*trials.columns)
    )
