"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCS_SCHEMA = "doc_id bigint, text string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key count size label bytes block site line lines cut score found window payload
    host path kept fingerprint text_key quality weight rest""".split()


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that are unlikely to collide with those from another seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=6))
        for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column per name in `CONFLICTING_COLUMNS`."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, schema, list(rows))
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )
