"""Small synthetic corpora and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "rank",
        "size",
        "salt",
        "digest",
        "content",
        "kept",
        "label",
        "score",
        "count",
        "offset",
    ),
    *(
        "component",
        "pivot",
        "shard",
        "taken",
        "target",
        "spans",
        "features",
        "host",
        "language",
        "fold",
    ),
)


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame from the texts, assigning sequential ids from 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "😀 é 梦\x00",
    "twice the same",
    "twice the same",
    LONG_TEXT,
]
