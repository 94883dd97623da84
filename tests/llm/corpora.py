"""Helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = "ba ke di fo gu han jer lim nop qua ré sut vü wex yol zam".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text with the given number of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")
