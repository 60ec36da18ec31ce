"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Each source gets a target word count and is repeated for as many full epochs as fit. The remainder
is filled by Efraimidis-Spirakis sampling: each document gets an exponentially distributed key
divided by its quality, and documents are selected in key order until the target is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns_evaluated_once, exprs, literal
from wattledger.llm.tables import select_with_row_struct, materialize_as_parquet
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.operators.ordered import PRECEDING_ROWS_FRAME, number_rows
from wattledger.session import checkpoint

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_PROSE_PATTERN = literal(r"[\p{L}\p{M}\s.,]+")

# Fraction of a text's characters that are letters, whitespace, full stops or commas.
NON_PROSE_RATIO = (
    f"1 - try_divide(length(regexp_replace(text, {_PROSE_PATTERN}, '')), length(text))"
)
MIN_QUALITY = 0.01

_NUM_COPIES = "IF(size = 0, 0, epochs + IF(key <= last_key, 1, 0))"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a data mix from the corpus.

    `weights` maps sources to weights, and unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. A total of `budget` times the corpus
    word count is split between the sources by weight. Each is capped at `max_epochs` times its own
    word count, and any shortfall is redistributed to the others. `quality` is a SQL expression over
    a document, replaced by `MIN_QUALITY` if lower or missing. Sampling keys depend only on `seed`
    and the document, so reruns are deterministic.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    quality: str = NON_PROSE_RATIO
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the contribution to the mix of each row of `docs` (doc_id, text, source).

    `size` is the document's word count, `source_size` and `target` refer to its source, and `taken`
    is `size` times `copies`. Documents are never split, so a source misses its target by at most
    half a document. Texts that are null or have no words are never selected. Null counts as a
    source of its own. Rows with the same id, text and source get the same sampling key and are
    selected together. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = materialize_as_parquet(_with_sampling_keys(docs, config).drop("row"))
    return match(
        keyed_docs, _compute_quotas(keyed_docs, config), ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * {_NUM_COPIES} AS taken",
        f"{_NUM_COPIES} AS copies",
        "source",
    )


def build_mixed_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix` selects it, adding a 0-based `epoch`.

    If `docs` already has that column, the first unused name of `epoch_1`, `epoch_2`, ... is used.
    Each row's sampling key is compared with its source's cutoff key, so no text is sorted.
    """
    keyed_docs = _with_sampling_keys(docs, config)
    quotas = _compute_quotas(
        materialize_as_parquet(keyed_docs.drop("row", "doc_id")), config
    )
    repeated = match(keyed_docs, quotas, ["source"]).selectExpr(
        "row", f"posexplode(array_repeat(0, int({_NUM_COPIES})))"
    )
    candidate_names = (f"epoch_{n}" if n else "epoch" for n in count())
    epoch_col = next(
        name for name in candidate_names if name not in map(str.lower, docs.columns)
    )
    return repeated.select("row.*", F.col("pos").alias(epoch_col))


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `weight` and `target` to `sources` (source, source_size).

    Uses water-filling: a target is the smaller of the source's cap and its weight times a shared
    level. The level is raised as sources reach their caps, until no more sources are capped.
    """
    weighted = checkpoint(_with_weights(sources, config.weights))
    cap = f"{literal(float(config.max_epochs))} * source_size"
    level, n_capped = 0.0, None
    while True:
        is_capped = f"{cap} < {literal(level)} * weight"
        totals = weighted.selectExpr(
            f"count_if({is_capped}) AS n_full",
            "sum(source_size) AS words",
            f"sum(IF({is_capped}, {cap}, 0)) AS given",
            f"sum(IF({is_capped}, 0, weight)) AS open_weight",
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        n_capped = totals.n_full
        level = max(
            level, (config.budget * totals.words - totals.given) / totals.open_weight
        )
    return weighted.selectExpr(
        "*", f"least({cap}, {literal(level)} * weight) AS target"
    )


def _with_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    random_bits = f"shiftrightunsigned(xxhash64({int(config.seed)}L, doc_id, text), 12)"
    measures = f"""struct(
        bigint(regexp_count(coalesce(text, ''), {_WORD_PATTERN})) AS size,
        greatest(nanvl(double({config.quality}), NULL), {literal(MIN_QUALITY)}) AS quality,
        ({random_bits} + 0.5D) / {1 << 52} AS uniform) AS measures"""
    rows = with_columns_evaluated_once(
        select_with_row_struct(docs, "doc_id", "source", measures), drawn="measures"
    )
    return rows.selectExpr(
        "row",
        "doc_id",
        "source",
        "drawn.size",
        "drawn.quality",
        "-ln(drawn.uniform) / drawn.quality AS key",
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            f"IF(source <=> {literal(name)}, {literal(float(weight))}, NULL)"
            for name, weight in weights.items()
        )
        return sources.selectExpr(
            "*", f"coalesce({', '.join([*weight_cases, '0D'])}) AS weight"
        )
    ranked = number_rows(sources, [], ["source IS NULL", "source"], "rank")
    weight = f"{literal(map(float, weights))}[int(rank % {len(weights)})] AS weight"
    return ranked.selectExpr(*sources.columns, weight)


def _compute_quotas(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and partial-epoch `last_key`."""
    sources = keyed_docs.groupBy("source").agg(
        *exprs(
            "sum(size) AS source_size",
            "count(*) AS n_docs",
            "avg(quality) AS mean_quality",
        )
    )
    allocations = (
        compute_source_targets(sources, config)
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
        .selectExpr("*", "target - epochs * source_size AS rest")
    )
    quotas = match(
        allocations, _find_cutoff_keys(keyed_docs, allocations), ["source"], "left"
    )
    return broadcast_if_small(
        quotas.select("source", "source_size", "target", "epochs", "last_key")
    )


def _find_cutoff_keys(keyed_docs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Find, per source, the sampling key at which the cumulative word count is closest to `rest`.

    Uses a two-level prefix sum so that no task holds an entire source: its n keys are split into
    sqrt(n) ordered bins of similar size, and only the bin where the sum reaches `rest` is sorted.
    """
    remainders = allocations.filter("rest > 0").select(
        "source", "n_docs", "mean_quality", "rest"
    )
    binned = match(
        keyed_docs.filter("size > 0"), broadcast_if_small(remainders), ["source"]
    ).selectExpr("*", "floor(-expm1(-key * mean_quality) * sqrt(n_docs)) AS bin")
    bin_window = "PARTITION BY source ORDER BY bin"
    cutoff_bins = (
        binned.groupBy("source", "rest", "bin")
        .agg(*exprs("sum(size) AS words", "max(key) AS top_key"))
        .selectExpr(
            "*",
            f"coalesce(sum(words) OVER ({bin_window} {PRECEDING_ROWS_FRAME}), 0) AS words_before",
            f"lag(top_key) OVER ({bin_window}) AS key_before",
        )
        .filter("words_before < rest AND rest <= words_before + words")
        .select("source", "bin", "words_before", "key_before")
    )
    midpoint = (
        "words_before + sum(words) OVER (PARTITION BY source ORDER BY key) - words / 2"
    )
    return (
        match(binned, broadcast_if_small(cutoff_bins), ["source", "bin"])
        .groupBy("source", "rest", "words_before", "key_before", "key")
        .agg(*exprs("sum(size) AS words"))
        .selectExpr("source", f"IF({midpoint} <= rest, key, key_before) AS key")
        .groupBy("source")
        .agg(*exprs("max(key) AS last_key"))
    )
