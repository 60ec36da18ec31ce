"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All but the last return the columns of `documents`. Every stage processes full texts of any length,
passes extra columns through regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.jobs import TRAINING_MIX
from wattledger.llm.language_id import fit_language_model, filter_by_language_confidence
from wattledger.llm.line_dedup import remove_boilerplate
from wattledger.llm.mixing import build_mixed_corpus
from wattledger.llm.near_dedup import drop_near_duplicates
from wattledger.llm.tables import configure_for_text, read_table, materialize_as_parquet
from wattledger.session import new_shared_path

log = logging.getLogger("wattledger")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop low-confidence documents.

    A text is dropped if it is null, has no letters, is equally likely in two languages, or matches
    none of them (e.g. another script or random letters). Rows with a null `lang` are excluded from
    training and get the predicted language. If there are no labels at all, a warning is logged and
    every text containing a letter is kept. Duplicate rows get the same result.
    """
    configure_for_text(spark)
    model = fit_language_model(docs)
    if not model.languages:
        log.warning(
            "No document has a language label, so none is judged by its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_confidence(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and drop documents left empty.

    Copies of the same article count as one source, so they reach the next stage intact.
    Null and blank texts are dropped. A null source is treated as its own source, and duplicate
    rows get the same result.
    """
    configure_for_text(spark)
    cleaned_df = remove_boilerplate(docs, reprints_count=False)
    non_blank_df = cleaned_df.filter(F.col("text").rlike(r"\S"))
    return non_blank_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Null IDs sort last, null and empty texts form one cluster, and duplicate rows are kept once.
    """
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per document and `epoch`.

    Texts with no words are dropped. A null source is treated as its own source, and duplicate
    rows are sampled together.
    """
    configure_for_text(spark)
    return build_mixed_corpus(docs, TRAINING_MIX)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_shared_path(spark)
    for stage_name, stage in STAGES:
        docs = materialize_as_parquet(
            stage(spark, docs, sf_dir), f"{staging_dir}/{stage_name}"
        )
    return docs
