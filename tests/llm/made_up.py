"""Synthetic text and document generators for the tests. All generated words are meaningless."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.sources.tables import create_small_table

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()

# Column names that the operators also use, included to test for name collisions.
CLASHING_NAMES = "text_hash keep score label node digest lang_pred position length id row place copies kept".split()


def words(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_sentence(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables)).capitalize() + "."


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with synthetic words."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        (tokens[i],) = words(rng, 1)
    return " ".join(tokens)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that operators must ignore and preserve."""
    extra_columns = {
        name: F.lit(f"extra {name}") for name in [*CLASHING_NAMES, "a.b `c`"]
    }
    return (
        create_small_table(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
