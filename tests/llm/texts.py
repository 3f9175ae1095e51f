"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "_place",
        "_part",
        "_metadata",
        "words",
        "word",
        "hash",
        "start",
        "fingerprint",
        "cuts",
    ),
    *(
        "score",
        "toxic",
        "seed",
        "run",
        "file",
        "range",
        "label",
        "pool",
        "ids",
        "first",
        "odd.name",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords ",
    "ÉCOLE İstanbul K straße ΣΑΣ 東京。大阪！ 🙂🙂 é",
    "no break em\u0085next\x1cfile \x00 nul ▁ lower",
    "it's 12,345.67!  <|endoftext|> </s> <0x41> a  b \n\n c .,",
)


def generate_text(seed: object, n_sentences: int, n_words: int = 12) -> str:
    """Generate deterministic sentences of nonsense words, distinct for each seed."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]

    def generate_sentence() -> str:
        words = (
            "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
        )
        return " ".join(words).capitalize() + "."

    return " ".join(generate_sentence() for _ in range(n_sentences))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, null IDs, and duplicate rows, IDs and texts."""
    plain_text = generate_text("plain", 8)
    extra_rows = [
        (50, generate_text("long", 6000)),
        (None, generate_text("no id", 8)),
        (None, None),
        (60, plain_text),
        (60, plain_text),
        (61, plain_text),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (60, generate_text("shared id", 8)),
        (-5, generate_text("negative", 8)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.lit(None).cast("long").alias("n_chars"),
    )


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
