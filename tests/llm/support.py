"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareloom.llm.html_blocks import parse_page
from fareloom.llm.wrappers import Wrapper
from fareloom.session import create_local_df

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "row size key rank part tile score spans digest root host task seed start group offset target copies toxic wrapper"
).split()


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_random_text(seed: int, num_words: int) -> str:
    return " ".join(generate_random_words(random.Random(seed), num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with operators' temporary columns."""
    return with_conflicting_columns(create_local_df(spark, rows, schema)).repartition(3)


def build_wrapper(*html_pages: str) -> Wrapper:
    wrapper, *other_wrappers = (Wrapper.of([parse_page(html)]) for html in html_pages)
    for other_wrapper in other_wrappers:
        wrapper.generalise(other_wrapper)
    return wrapper
