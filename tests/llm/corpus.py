"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "\x00",
    "a",
    "É İ ΟΔΟΣ ǅ ß",
    "é 字 😀‍😀   ",
    "x" * 3000,
]
_FUNCTION_WORDS = "the of and to a in is that it for was on with".split()
_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zo gha lin ter".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of pseudowords with an English-like proportion of function words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names, lit("clutter")))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
