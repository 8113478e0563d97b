"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["sk", "ald", "hei", "m", "thor", "vik", "ing", "ø"],
    "south": ["la", "mi", "ño", "sa", "que", "do", "ri", "ta"],
    "east": ["ко", "ва", "ни", "ст", "ра", "ль", "ми", "до"],
}

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Two  WORDS\n"),
    (6, "no\u00a0break\u2003space, É and é, 日本語 😀 \x00 <|endoftext|>"),
    (7, "the same row twice, word for word"),
    (7, "the same row twice, word for word"),
    (8, "one id for this text"),
    (8, "and the same id for another text"),
    (None, "a text that has no id at all"),
    (None, "the same row twice, word for word"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
    (9, " ".join(f"long{number % 977}" for number in range(30_000))),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_fields: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra fields given as DDL strings."""
    return spark.createDataFrame(
        list(rows), ", ".join(["doc_id BIGINT", "text STRING", *extra_fields])
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting, all set to the literal ``clutter``."""
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in (*names, "odd.name"))
    )


def generate_text(language: str, n_words: int, seed: object) -> str:
    """Generate sentences in a synthetic language with a few frequent short words and many rare long ones."""
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
