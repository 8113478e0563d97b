"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back by the next stage, so a
failure loses at most one stage of work. All stages but the last preserve their input columns, and empty input produces
empty output. Each stage's operator defines how nulls, empty or long texts, ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieflow.llm.language import filter_known_languages, fit_language_profiles
from tieflow.llm.line_dedup import index_lines, without_repeated_lines
from tieflow.llm.mixing import cycling_weights, plan_mix
from tieflow.llm.packing import pack_sequences, explode_pieces
from tieflow.llm.queries import default_tokenizer_path
from tieflow.llm.simhash import drop_near_duplicates
from tieflow.plans.checkpoints import new_shared_path
from tieflow.session import session_builder
from tieflow.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's labeled languages."""
    return filter_known_languages(docs, fit_language_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the lowest ``doc_id`` containing it. Keep all rows and update ``n_chars``."""
    deduped_df = without_repeated_lines(docs, index_lines(docs, min_chars=10))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole rows, for up to three epochs, to source weights 1, 2, 3, 1, etc. The null source sorts last."""
    return plan_mix(docs, cycling_weights(1, 2, 3), max_epochs=3, tolerance=0.01).apply(
        docs
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, one row per piece. ``doc_no`` distinguishes duplicate rows."""
    pieces = explode_pieces(
        pack_sequences(docs, default_tokenizer_path(), capacity=1024)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_no",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing their outputs to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a documents table into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
