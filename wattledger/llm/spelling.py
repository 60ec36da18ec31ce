"""Map spelling variants to more frequent words at edit distance 1."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs, literal
from wattledger.llm.gram_index import SHORTEST_GRAM, GramOptions, find_near_pairs
from wattledger.llm.tables import valid_text_expr
from wattledger.operators.keyed import keep_first_per_key, match
from wattledger.session import checkpoint, checkpoint_with_metrics

MIN_WORD_LENGTH = 6

_LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"
# Spark sizes tasks by bytes, which greatly underestimates the compute cost per word.
_LETTERS_PER_TASK = 500_000


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return doc_id and `word` for each run of at least `min_length` Latin-1 letters in `docs`.

    Only A-Z is lowercased. Texts are never truncated, and null texts produce no rows.
    """
    matches_expr = f"regexp_extract_all(text, {literal(f'{_LETTER_PATTERN}{{{int(min_length)},}}+')}, 0)"
    lowercase_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return docs.selectExpr("doc_id", f"explode({matches_expr}) AS run").selectExpr(
        "doc_id",
        f"""CASE
            WHEN octet_length(run) = length(run) THEN lower(run)
            WHEN run RLIKE '[A-Z]' THEN {lowercase_expr}
            ELSE run
        END AS word""",
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 5,
    dominance: int = 5,
    options: GramOptions = GramOptions(),
) -> DataFrame:
    """Return one row per distinct `word`, with its preferred spelling if it has one.

    Only words with at least `min_length` code points and `min_count` rows are included. `n` is the
    word's row count, including duplicates, and `n_near` is the number of neighbours at edit
    distance 1 (one inserted, deleted or substituted code point). `form` is the most frequent
    neighbour, with ties broken by code point order, and `form_n` is its count. Both are null unless
    `form_n` is at least `dominance` times `n`. `root` is the word at the end of the `form` chain.

    There is no maximum word length. Null and empty words and other columns are ignored, and empty
    input returns no rows.
    """
    if min_length < SHORTEST_GRAM or dominance <= 1:
        raise ValueError(
            f"min_length must be at least {SHORTEST_GRAM}, and dominance above 1"
        )
    vocabulary = _build_vocabulary(occurrences, min_length, min_count)
    edges = checkpoint(
        find_near_pairs(vocabulary, options).selectExpr(
            "stack(2, one.id, other.word, other.n, other.id, one.word, one.n) AS (id, form, form_n)"
        )
    )
    degrees = edges.groupBy("id").agg(*exprs("count(*) AS n_near"))
    top_neighbours = keep_first_per_key(edges, ["id"], "form_n DESC, form").join(
        degrees, "id"
    )
    is_dominant = f"form_n >= {literal(dominance)} * n"
    forms = vocabulary.join(top_neighbours, "id", "left").selectExpr(
        "word",
        f"IF({is_dominant}, form, NULL) AS form",
        f"IF({is_dominant}, form, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_dominant}, form_n, NULL) AS form_n",
    )
    return _resolve_root_forms(checkpoint(forms))


def _build_vocabulary(
    occurrences: DataFrame, min_length: int, min_count: int
) -> DataFrame:
    word_counts, metrics = checkpoint_with_metrics(
        occurrences.groupBy(*exprs(f"{valid_text_expr('word')} AS word")).agg(
            *exprs("count(*) AS n")
        )
        # A single predicate prevents pushdown below the aggregate, which would recompute each word.
        .filter(f"IF(n >= {int(min_count)}, length(word), 0) >= {int(min_length)}"),
        n_letters="nvl(sum(length(word)), 1)",
    )
    repartitioned = word_counts.repartition(
        math.ceil(metrics["n_letters"] / _LETTERS_PER_TASK), "word"
    )
    return checkpoint(
        repartitioned.selectExpr("monotonically_increasing_id() AS id", "*")
    )


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping, doubling the distance per pass until convergence.

    Counts grow geometrically along a chain of forms, so there are no cycles and six passes suffice.
    """
    while True:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS onward"
        )
        joined, metrics = checkpoint_with_metrics(
            match(words, next_roots, ["root"], "left"), n_moved="count(onward)"
        )
        if not metrics["n_moved"]:
            return words
        words = joined.withColumn("root", *exprs("coalesce(onward, root)")).drop(
            "onward"
        )
