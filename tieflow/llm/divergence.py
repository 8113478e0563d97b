"""Measure term distribution divergence between the sources of each language, using exact integer arithmetic.

Most terms are rare and share their per-source counts with many other terms. Each vocabulary partition is therefore
sorted by those counts and split into pages, and each source's column in a page is run-length encoded. Two sources
are compared by intersecting their runs, so the cost scales with the number of runs rather than terms.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieflow.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    from_binary,
    segment_ids,
    iter_runs,
    segment_sums,
)
from tieflow.llm.frames import Batches, map_slices, select_exact_columns
from tieflow.llm.limits import TILE_SOURCES
from tieflow.llm.run_lengths import RunLengthColumns, compute_chi_squares
from tieflow.llm.text import Words, extract_texts
from tieflow.plans.checkpoints import Checkpoint, checkpoint
from tieflow.plans.joins import skew_join
from tieflow.plans.ordering import top_n_per_large_group, with_rank
from tieflow.tasks.arrays import flag_run_starts

# Fixed-point scale for probabilities. Their squares, summed over any vocabulary, fit in 64 bits.
SCALE = 10**9

_SLICES_PER_AGGREGATION = 8

# Byte normalization table: lowercases ASCII letters and maps all other ASCII characters to a space.
_TERM_BYTES = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(128)],
    np.uint8,
)
_TERM_BYTES = np.append(_TERM_BYTES, np.arange(128, 256, dtype=np.uint8))

_TERM_COUNT_SCHEMA = (
    "lang STRING, source_no INT, term STRING, count BIGINT, docs BIGINT"
)
_PAGE_SCHEMA = (
    "lang STRING, page STRING, source_no INT, ends ARRAY<INT>, counts ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class SourceAudit:
    """Term statistics used to compare sources.

    ``vocabulary`` has one row per language and retained term, with the per-source counts in ``profile``. ``groups``
    numbers the sources of each language from 0. In a group or language with N occurrences of the language's V retained
    terms, a term that occurs c times has the smoothed probability ``1 + SCALE * (c + 1) // (N + V)``.
    """

    vocabulary: Checkpoint
    groups: Checkpoint

    def pair_divergences(self) -> DataFrame:
        """Compute pairwise chi-square divergences within each language as ``(lang, source, item, value, rank)``.

        ``value`` sums ``(p - q)**2 // q`` over all retained terms, where p comes from ``source`` and q from the other
        source, ``item``. It is 0 if the language has no retained terms. Rows are ranked by descending ``value``, with
        ties broken by ascending ``item``.
        """
        block_size = TILE_SOURCES.of(self.groups.spark)
        probs = F.expr(
            f"transform(counts, count -> int({_probability('count', 'mass')})) AS shares"
        )
        tiles = (
            skew_join(self.run_columns(), self.groups, ["lang", "source_no"])
            .select("lang", "page", "source_no", "ends", probs, "sources")
            .withColumn("block", F.expr(f"source_no DIV {block_size}"))
            .withColumn(
                "partner",
                F.expr(f"explode(sequence(0, (sources - 1) DIV {block_size}))"),
            )
            .groupBy(
                "lang",
                "page",
                F.least("block", "partner"),
                F.greatest("block", "partner"),
            )
        )
        divergences = (
            tiles.applyInArrow(
                _compare_tile, "lang STRING, source_no INT, item_no INT, value BIGINT"
            )
            .groupBy("lang", "source_no", "item_no")
            .agg(F.sum("value").alias("value"))
        )
        rank = F.row_number().over(
            Window.partitionBy("lang", "source_no").orderBy(F.desc("value"), "item_no")
        )
        items = self.groups.select("lang", "source_no AS item_no", "source AS item")
        return self._named(
            divergences.withColumn("rank", rank).join(
                items.hinted(), ["lang", "item_no"]
            )
        )

    def distinctive_terms(self, top_terms: int = 200) -> DataFrame:
        """Return each source's ``top_terms`` most overrepresented terms as ``(lang, source, item, value, rank)``.

        A term qualifies if it occurs in the source with a probability p above the language-wide probability q.
        ``value`` is ``(p - q)**2 // q``. Ties are broken by term, in UTF-8 byte order.
        """
        term_counts = self.vocabulary.compacted().selectExpr(
            "lang", "term AS item", "total", "inline(profile)"
        )
        overrepresented = (
            skew_join(term_counts, self.groups, ["lang", "source_no"])
            .withColumns(
                {
                    "p": F.expr(_probability("count", "mass")),
                    "q": F.expr(_probability("total", "lang_mass")),
                }
            )
            .where("p > q")
            .selectExpr("lang", "source_no", "item", "(p - q) * (p - q) DIV q AS value")
        )
        ranked = top_n_per_large_group(
            overrepresented, ["lang", "source_no"], [F.desc("value"), "item"], top_terms
        )
        return self._named(ranked.withColumnRenamed("rank_no", "rank"))

    def report(self, top_terms: int = 200) -> DataFrame:
        """Union the pairwise divergences and distinctive terms, with ``part`` set to ``pair`` or ``term``."""
        pairs = self.pair_divergences().withColumn("part", F.lit("pair"))
        terms = self.distinctive_terms(top_terms).withColumn("part", F.lit("term"))
        return pairs.unionByName(terms).select(
            "lang", "source", "part", "item", "value", "rank"
        )

    def run_columns(self) -> DataFrame:
        """Run-length encode each source's counts per page as ``(lang, page, source_no, ends, counts)``.

        Each page is keyed by its first term. An empty page is added so that every language has at least one.
        """
        sort_cols = ["lang", "profile", "term"]
        source_counts = self.groups.where("source_no = 0").select("lang", "sources")
        terms = skew_join(
            self.vocabulary.compacted().select(*sort_cols), source_counts, ["lang"]
        )
        pages = terms.sortWithinPartitions(*sort_cols).mapInArrow(
            _encode_pages, _PAGE_SCHEMA
        )
        return pages.union(
            self.groups.compacted().selectExpr(
                "lang", "''", "source_no", "array()", "array()"
            )
        )

    def _named(self, df: DataFrame) -> DataFrame:
        sources = self.groups.select("lang", "source_no", "source")
        return df.join(sources.hinted(), ["lang", "source_no"]).select(
            "lang", "source", "item", "value", "rank"
        )


def audit_sources(docs: DataFrame, min_docs: int = 3) -> SourceAudit:
    """Count terms by ``lang`` and ``source``, keeping those found in at least ``min_docs`` rows of a language.

    Texts are tokenized in full. A term is a run of ASCII letters (lowercased) and non-ASCII characters. A null text,
    language or source is treated as an empty string, and groups without terms are still audited. Duplicate rows are
    counted separately. Other columns are ignored, and empty input gives empty results. Counts are pre-aggregated
    map-side, so a frequent term is shuffled only once per source for every few megabytes of text.
    """
    cols = ("lang", "source", "text")
    df = select_exact_columns(docs, *cols).selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in cols)
    )
    ranked_sources = with_rank(
        checkpoint(df.select("lang", "source").distinct()), ["lang"], ["source"]
    )
    groups = checkpoint(
        ranked_sources.selectExpr("lang", "source", "int(rank_no - 1) AS source_no")
    )

    partial_counts = map_slices(
        skew_join(df, groups, ["lang", "source"]).drop("source"),
        _aggregate_term_counts,
        _TERM_COUNT_SCHEMA,
    )
    vocabulary = checkpoint(
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "source_no")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("docs", F.sum("docs").over(Window.partitionBy("term", "lang")))
        .where(F.col("docs") >= min_docs)
        .groupBy("term", "lang")
        .agg(
            F.sum("count").alias("total"),
            F.expr("sort_array(collect_list(struct(source_no, count))) AS profile"),
        )
    )
    return SourceAudit(vocabulary, _with_smoothed_totals(groups, vocabulary))


def _probability(count: str, total: str) -> str:
    """Build the SQL for a smoothed probability, falling back to decimals if the product would overflow 64 bits."""
    fits_int64 = f"{count} < {2**63 // SCALE - 1}L"
    return f"1 + IF({fits_int64}, {SCALE}L * ({count} + 1) DIV {total}, {SCALE}BD * ({count} + 1) DIV {total})"


def _with_smoothed_totals(groups: Checkpoint, vocabulary: Checkpoint) -> Checkpoint:
    """Add N + V per group (``mass``) and per language (``lang_mass``), and each language's count of ``sources``."""
    term_counts = vocabulary.df.selectExpr(
        "lang", "posexplode(profile) AS (place, use)"
    )
    source_totals = checkpoint(
        term_counts.selectExpr(
            "lang",
            "use.source_no",
            "string(NULL) AS source",
            "use.count",
            "place = 0 AS is_new_term",
        )
        .union(
            groups.compacted().selectExpr("lang", "source_no", "source", "0L", "false")
        )
        .groupBy("lang", "source_no", "source")
        .agg(F.sum("count").alias("count"), F.count_if("is_new_term").alias("terms"))
        .groupBy("lang", "source_no")
        .agg(
            F.max("source").alias("source"),
            F.sum("count").alias("count"),
            F.sum("terms").alias("terms"),
        )
    )
    lang_totals = source_totals.df.groupBy("lang").agg(
        F.expr("count(1) AS sources"),
        F.expr("sum(terms) AS kept"),
        F.expr("sum(count + terms) AS lang_mass"),
    )
    joined = skew_join(source_totals.compacted(), checkpoint(lang_totals), ["lang"])
    return checkpoint(
        joined.selectExpr(
            "lang",
            "source",
            "source_no",
            "sources",
            "count + kept AS mass",
            "lang_mass",
        )
    )


def _aggregate_term_counts(slices: Batches) -> Batches:
    keys = ["lang", "source_no", "term"]
    aggregations = [("count", "sum"), ("docs", "sum")]
    while partial_counts := [
        _count_terms(batch) for batch in islice(slices, _SLICES_PER_AGGREGATION)
    ]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by(keys, use_threads=False)
            .aggregate(aggregations)
        )
        yield from totals.rename_columns(
            {"count_sum": "count", "docs_sum": "docs"}
        ).to_batches(1 << 16)


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the term frequency and document frequency for each group and term in a slice."""
    docs = docs.sort_by([("lang", "ascending"), ("source_no", "ascending")])
    group_ids = np.cumsum(
        flag_run_starts(
            docs["lang"].dictionary_encode().indices.to_numpy(),
            docs["source_no"].to_numpy(),
        )
    )
    text_bytes, text_offsets = from_binary(extract_texts(docs))
    words = Words(as_binary(_TERM_BYTES[text_bytes], text_offsets).view(pa.string()))
    terms = as_binary(words.data, words.offsets).view(pa.string()).dictionary_encode()

    packed_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32 | segment_ids(words.bounds)
    )
    term_ids = packed_keys >> 32
    doc_ids = packed_keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(flag_run_starts(term_ids, group_ids[doc_ids]))
    run_offsets = np.append(run_starts, len(packed_keys))
    return pa.record_batch(
        {
            "lang": docs["lang"].take(doc_ids[run_starts]),
            "source_no": docs["source_no"].take(doc_ids[run_starts]),
            "term": pc.ascii_rtrim(terms.dictionary, " ").take(term_ids[run_starts]),
            "count": np.diff(run_offsets),
            "docs": segment_sums(flag_run_starts(packed_keys), run_offsets),
        }
    )


def _encode_pages(batches: Batches) -> Batches:
    """Encode one page per language in each batch of the sorted vocabulary."""
    for batch in batches:
        for _, lang_slice in iter_runs(
            batch["lang"].dictionary_encode().indices.to_numpy()
        ):
            page, num_sources = (
                batch[lang_slice],
                batch["sources"][lang_slice.start].as_py(),
            )
            source_no, count = (
                field.to_numpy().astype(np.int64)
                for field in page["profile"].flatten().flatten()
            )
            term_no = segment_ids(
                lengths_to_offsets(page["profile"].value_lengths().to_numpy())
            )
            encoded = RunLengthColumns.encode(
                term_no, source_no, count, (len(page), num_sources)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(page["lang"][0], num_sources),
                    "page": pa.repeat(page["term"][0], num_sources),
                    "source_no": np.arange(num_sources, dtype=np.int32),
                    "ends": pa.ListArray.from_arrays(
                        encoded.bounds, encoded.ends.astype(np.int32)
                    ),
                    "counts": pa.ListArray.from_arrays(encoded.bounds, encoded.values),
                }
            )


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one page's partial divergences for all source pairs within a block or across two blocks."""
    tile = tile.sort_by("source_no")
    sources = tile["source_no"].to_numpy()
    blocks = tile["block"].to_numpy()
    ends, probs = (
        pc.list_flatten(tile[name]).to_numpy().astype(np.int64)
        for name in ("ends", "shares")
    )
    columns = RunLengthColumns(
        lengths_to_offsets(pc.list_value_length(tile["ends"]).to_numpy()), ends, probs
    )
    first_block_size = np.count_nonzero(blocks == blocks[0])

    results = [(sources[:0], sources[:0], ends[:0])]
    for i in range(first_block_size):
        start = i + 1 if first_block_size == len(tile) else first_block_size
        forward, reverse = compute_chi_squares(
            columns.between(i, i + 1), columns.between(start, len(tile))
        )
        repeated_source = np.full_like(sources[start:], sources[i])
        results += [
            (repeated_source, sources[start:], forward),
            (sources[start:], repeated_source, reverse),
        ]
    source_no, item_no, value = map(np.concatenate, zip(*results, strict=True))
    langs = pa.repeat(tile["lang"][0], len(value))
    return pa.table(
        {"lang": langs, "source_no": source_no, "item_no": item_no, "value": value}
    )
