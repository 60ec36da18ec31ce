"""Boilerplate removal: drop lines that appear on many different sites.

A line repeated within one site may be real content, but one shared by many sites says nothing
about the document. Distinct sites are counted per line with HyperLogLog sketches, whose size is
bounded however common the line is. Only lines with an estimate near the threshold are counted
exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns_evaluated_once, exprs, literal
from wattledger.llm.tables import (
    DOCUMENT_KEY,
    TEXT_KEY,
    select_with_row_struct,
    materialize_as_parquet,
)
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.session import checkpoint

# Estimates within this many standard errors of the threshold are verified with an exact count.
_ERROR_MARGIN_SIGMAS = 6

# A text is a reprint unless more than this share of its sampled shingles first appear in it.
_MIN_NOVELTY = 0.25
_SHINGLE_WORDS, _SAMPLE_SIZE = 5, 32

_SPLIT_LINES_EXPR = r"split(text, '\n')"
_TRIM_CHARS = literal(" \t\r")


def remove_boilerplate(
    docs: DataFrame,
    site_expr: str = "source",
    min_sites: int = 10,
    precision: int = 12,
    reprints_count: bool = True,
) -> DataFrame:
    """Remove every line found on `min_sites` or more sites from `docs` (doc_id, text, ...).

    `site_expr` is a SQL expression over `docs`, and null counts as a site of its own. Lines are
    split on line feeds and trimmed before comparison; blank lines are always kept. Only `text`
    changes: all rows and columns are returned, a null text stays null, and a text that is entirely
    boilerplate becomes empty. Null ids, duplicate rows and text length do not affect the behaviour,
    and empty input returns no rows.

    An article reprinted by many sites is as widespread as a navigation menu, so it would be removed
    from the corpus. If `reprints_count` is false, a text and its exact and near duplicates count as
    a single site, so they only lose lines that unrelated texts also share.
    """
    lines = materialize_as_parquet(hash_lines(docs, site_expr))
    lines_to_count = lines if reprints_count else _exclude_reprint_lines(lines, docs)
    boilerplate_hashes = broadcast_if_small(
        find_boilerplate_lines(lines_to_count, min_sites, precision)
    )
    boilerplate_lines = match(lines, boilerplate_hashes, ["line_hash"], "left_semi")
    removals = boilerplate_lines.groupBy(*DOCUMENT_KEY).agg(
        *exprs("collect_set(line_no) AS cut")
    )
    joined = match(
        select_with_row_struct(docs, "doc_id", TEXT_KEY),
        broadcast_if_small(removals),
        DOCUMENT_KEY,
        "left",
    )
    with_lines = with_columns_evaluated_once(
        joined, lines=r"IF(cut IS NULL, NULL, split(row.text, '\n'))"
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), cut), i -> lines[i])"
    )
    cleaned_text = F.expr(
        rf"IF(cut IS NULL, row.text, array_join({remaining_lines}, '\n'))"
    )
    return with_lines.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def hash_lines(docs: DataFrame, site_expr: str) -> DataFrame:
    """Return one narrow row per non-blank line: document key, line_no, line_hash and site."""
    return (
        with_columns_evaluated_once(
            docs.selectExpr("doc_id", "text", f"xxhash64({site_expr}) AS site"),
            key=f"struct({TEXT_KEY})",
        )
        .selectExpr(
            "doc_id",
            "key.text_key",
            "site",
            f"posexplode({_SPLIT_LINES_EXPR}) AS (line_no, line)",
        )
        .withColumn("line", F.expr(f"btrim(line, {_TRIM_CHARS})"))
        .filter("line != ''")
        .selectExpr(*DOCUMENT_KEY, "line_no", "xxhash64(line) AS line_hash", "site")
    )


def build_site_sketches(lines: DataFrame, precision: int) -> DataFrame:
    """Build an HLL `sketch` of sites per `line_hash`, merging partial sketches in the shuffle."""
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", precision).alias("sketch")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return each `line_hash` in the `hash_lines` output found on at least `min_sites` sites."""
    margin = max(1.0, min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**precision))
    candidates = checkpoint(
        build_site_sketches(lines, precision)
        .selectExpr("line_hash", "hll_sketch_estimate(sketch) AS estimate")
        .filter(f"estimate >= {min_sites - margin}")
    )
    is_certain = F.col("estimate") > min_sites + margin
    borderline = broadcast_if_small(candidates.filter(~is_certain).select("line_hash"))
    confirmed = (
        match(lines, borderline, ["line_hash"], "left_semi")
        .groupBy("line_hash")
        .agg(*exprs("count(DISTINCT site) AS n_sites"))
        .filter(f"n_sites >= {min_sites}")
    )
    return (
        candidates.filter(is_certain)
        .select("line_hash")
        .union(confirmed.select("line_hash"))
    )


def _exclude_reprint_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the `lines` of texts that are not reprints, attributing each text to a single site.

    Texts are ordered by hash, and each is represented by a bottom-k sample of its shingle hashes.
    """
    shingle_words = ", ".join(f"get(words, i + {n})" for n in range(_SHINGLE_WORDS))
    starts = f"sequence(0, greatest(size(words) - {_SHINGLE_WORDS}, 0))"
    shingles = f"sort_array(array_distinct(transform({starts}, i -> xxhash64({shingle_words}))))"
    words = r"split(replace(text, '\n', ' '), ' ')"
    texts = with_columns_evaluated_once(
        docs.select("text"), key=f"struct({TEXT_KEY})", words=words
    )
    originals = (
        with_columns_evaluated_once(
            texts, sample=f"slice({shingles}, 1, {_SAMPLE_SIZE})"
        )
        .selectExpr(
            "key.text_key", "size(sample) AS n_sampled", "explode(sample) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            *exprs(
                "min(text_key) AS text_key", "min_by(n_sampled, text_key) AS n_sampled"
            )
        )
        .groupBy("text_key", "n_sampled")
        .count()
        .filter(f"count > {_MIN_NOVELTY} * n_sampled")
    )
    canonical_sites = lines.groupBy("text_key").agg(*exprs("min(site) AS site"))
    original_sites = broadcast_if_small(
        canonical_sites.join(originals, "text_key", "left_semi")
    )
    return match(lines, original_sites, original_sites.columns, "left_semi")
