"""Predefined queries that run the corpus operators on a directory with ``documents`` and ``embeddings`` tables.

Each takes a SparkSession and the data directory. Large outputs, such as texts and token ids, are returned as checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.llm.approximate_search import approximate_neighbours
from tieflow.llm.divergence import audit_sources
from tieflow.llm.exact_search import exact_top_k
from tieflow.llm.language import identify_languages, fit_language_profiles
from tieflow.llm.line_dedup import drop_repeated_lines, index_lines
from tieflow.llm.mixing import cycling_weights, plan_mix
from tieflow.llm.ngram_model import fit_smoothing, score_documents, train_ngram_model
from tieflow.llm.packing import pack_sequences, explode_pieces
from tieflow.llm.quality import score_quality, train_quality_model
from tieflow.llm.simhash import near_duplicate_groups
from tieflow.llm.token_store import read_documents, write_token_store
from tieflow.plans.checkpoints import new_shared_path
from tieflow.sources.tables import read_table


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each document piece."""
    pieces = explode_pieces(
        pack_sequences(
            _read_documents(spark, data_dir), default_tokenizer_path(), capacity=1024
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store, then read them back and checksum their token ids."""
    store_path = new_shared_path(spark, "tokens")
    write_token_store(
        _read_documents(spark, data_dir), store_path, default_tokenizer_path()
    )
    return read_documents(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles fitted on an 80% training split."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(5), "lang", "text"
    )
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), profiles).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of four-word shingles, with a maximum Hamming distance of 4."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a weakly supervised quality classifier and flag whether to keep it."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, train_quality_model(docs)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the corpus word budget across sources with cycling weights 1, 2, 3, capped at three epochs."""
    mix_df = plan_mix(
        _read_documents(spark, data_dir),
        cycling_weights(1, 2, 3),
        max_epochs=3,
        tolerance=0.01,
    ).ledger()
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), k=20
    ).matches


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each only in the first document that contains it."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    deduped_df = drop_repeated_lines(docs, index_lines(docs, min_chars=10))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches by integer inner product for every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model fitted on a 90% training split, and with a unigram baseline."""
    docs = _read_documents(spark, data_dir).select("doc_id", _is_held_out(10), "text")
    train_df = docs.where("NOT held_out")
    model = train_ngram_model(train_df, order=2)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model, fit_smoothing(train_df, model))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise term divergence between same-language sources, and each one's 200 most overrepresented terms."""
    return audit_sources(_read_documents(spark, data_dir), min_docs=3).report(
        top_terms=200
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the first fold as held out. A null id gives null, so it is also excluded from training."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} = 0 AS held_out")


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped FROM keyed)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, total::HUGEINT AS total, coalesce(count, 0)::HUGEINT AS count
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS count FROM uses GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT *, 1 + 1000000000 * (count + 1) // sum(count + 1) OVER own AS p,
        1 + 1000000000 * (total + 1) // sum(total + 1) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""
