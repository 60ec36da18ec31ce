"""Helpers for reading corpus tables, materializing intermediate results and keying documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.folders import Location
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.session import configure, new_shared_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Ids may be null or duplicated, so the join key for results is the id plus a hash of the text.
TEXT_KEY = "xxhash64(coalesce(text, '')) AS text_key"
DOCUMENT_KEY = ("doc_id", "text_key")

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and cap Arrow batch bytes to keep long-text batches small."""
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "4m"))
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    location = Location(configure_for_text(spark), str(data_dir)) / f"{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(location.pattern)


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet to a new directory (on shared storage by default) and read it back."""
    spark = df.sparkSession
    location = Location(spark, path or new_shared_path(spark))
    df.write.parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.pattern)


def select_with_row_struct(docs: DataFrame, *expressions: str) -> DataFrame:
    """Select `expressions` plus the input row, nested in a `row` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *map(F.expr, expressions))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `DOCUMENT_KEY`, preserving all columns."""
    keys = broadcast_if_small(excluded.select(*DOCUMENT_KEY).distinct())
    return match(
        select_with_row_struct(docs, "doc_id", TEXT_KEY),
        keys,
        DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")


def utf8_bytes_expr(column: str) -> str:
    """Return SQL that casts a text column to binary, treating null as empty.

    Tasks decode the bytes themselves, so invalid UTF-8 does not fail them.
    """
    return f"binary(coalesce({column}, ''))"


def valid_text_expr(column: str) -> str:
    """Return SQL that replaces invalid UTF-8 in a text column, treating null as empty."""
    return f"make_valid_utf8(coalesce({column}, ''))"
