"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "po"],
    "bb": ["sch", "ei", "ung", "tz", "ber", "ü", "sa"],
    "cc": ["да", "ни", "ост", "ку", "ра", "жи", "ло"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS\n",
    "123 456 !!",
    "ÉCOLE école é\x1c\x85 İß ΟΔΟΣ \U0001f30d 日本語 \x00",
    "#*$ %&| <>\n\n#*$ %&| <>\n \n \n#*$ %&| <>\r",
    "a b c d e f a b c d e g a b c d",
    "It's <|endoftext|> or <|ENDOFTEXT|>, etc., end..",
    "again " * 30_000,
]

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMN_NAMES = [
    "row",
    "result",
    "document",
    "draw",
    "rate",
    "lines",
    "_salt",
    "_place",
    "a.b",
]


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(tokens).capitalize() + "."


def junk(seed: int, words: int = 60) -> str:
    tokens = prose(seed, words).split()
    return ["!! ".join(tokens).upper(), "### ".join(tokens), " | ".join(tokens)][
        seed % 3
    ]


def documents(
    spark: SparkSession, texts: list | dict, lang: str | None = "aa"
) -> DataFrame:
    """Build a document DataFrame from an id-to-text dict, or a list with ids assigned from 0."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    records = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return make_df(spark, records, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMN_NAMES))


def assert_clashing_columns_preserved(records: list[dict]) -> None:
    assert records and all(
        record[name] == name for record in records for name in CLASHING_COLUMN_NAMES
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()
