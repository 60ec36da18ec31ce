"""Jobs that run each operator with its production settings on the full table in `data_dir`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattledger.folders import Location
from wattledger.functions.sql import with_columns_evaluated_once, is_in, literal
from wattledger.llm import secret_scan, url_filter
from wattledger.llm.decontamination import flag_contaminated
from wattledger.llm.exact_dedup import find_exact_duplicates
from wattledger.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    load_extractor,
    build_training_pages,
)
from wattledger.llm.language_id import fit_language_model, identify_languages
from wattledger.llm.lexical_search import SearchIndex
from wattledger.llm.line_dedup import remove_boilerplate
from wattledger.llm.mixing import MixConfig, plan_mix
from wattledger.llm.near_dedup import cluster_near_duplicates
from wattledger.llm.spelling import find_spelling_variants, extract_words
from wattledger.llm.tables import read_table
from wattledger.llm.token_files import TokenFiles, compute_ids_checksum
from wattledger.llm.warc_reader import read_packages, resolve_revisits
from wattledger.llm.warc_writer import write_packages
from wattledger.session import new_shared_path

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)

# Advertising, adult, gambling and spam sites, under each top-level domain they appear on.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"


def main_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract each page's main text with the model in `model_dir`, training it if missing."""
    pages = read_table(spark, data_dir, "pages")
    if model_dir and Location(spark, model_dir).exists():
        return extract_main_text(pages, load_extractor(spark, model_dir))
    return extract_main_text(
        pages, fit_extractor(build_training_pages(pages), model_dir)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, read them back and return each record's metadata."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), new_shared_path(spark)
    )
    records = read_packages(packages).selectExpr(
        "* EXCEPT (url, payload)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return resolve_revisits(records, "payload_bytes", "payload_digest").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, list_dir: str | None = None
) -> DataFrame:
    """Check each page's URL against `URL_RULES` and the blocklists in `list_dir`."""
    if list_dir:
        blocklist = spark.read.text(Location(spark, list_dir).pattern).selectExpr(
            "value AS key"
        )
    else:
        blocklist = spark.sql(f"SELECT explode({literal(BLOCKED_DOMAINS)}) AS key")
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), blocklist, URL_RULES
    )


def secret_spans(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rules' matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = f"filter(found, s -> {is_in('s.kind', kinds)})"
    docs = read_table(spark, data_dir, "documents")
    index = secret_scan.kept_index(docs, index_dir) if index_dir else None
    scanned = secret_scan.find_secrets(docs, index=index)
    return with_columns_evaluated_once(scanned, found="secrets").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT ({_IS_HELD_OUT})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and count the characters removed per document."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "source", "bigint(length(text)) AS n_before"
    )
    return remove_boilerplate(docs).selectExpr(
        "doc_id", "text", "coalesce(n_before - length(text), 0) AS removed_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to `TRAINING_MIX`."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    index = SearchIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"))


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent word it is a misspelling of."""
    return find_spelling_variants(
        extract_words(read_table(spark, data_dir, "documents"))
    )


def token_checksums(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to files, read them back and compute their checksum."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = TokenFiles.write(
        read_table(spark, data_dir, "documents"), tokenizer, END_ID, token_dir
    )
    return (
        files.documents()
        .withColumn("ids_crc32", compute_ids_checksum("ids"))
        .drop("ids")
    )
