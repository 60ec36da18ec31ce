"""Skew-tolerant deduplication, joins and filtering by key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import is_in
from wattledger.session import checkpoint_with_metrics

# Enough for about a million tags.
MAX_BROADCAST_KEY_BYTES = 64 * 1024 * 1024
_MAX_IN_LIST_VALUES = 1000

_ESTIMATED_BYTES = "coalesce(sum(octet_length(string(struct(*))) + 32), 0)"


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to the SQL ordering `order`.

    Spark plans this as a partial top-1 before the shuffle, so a hot key shuffles one row per task.
    Unlike `min_by` over a struct, it allows unused columns to be pruned.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on `keys`, keeping the left side's key columns.

    Also use this when `left` has hot keys. Adaptive query execution splits a skewed partition only
    if both sides come directly from a shuffle, which is not true of a side that was just grouped by
    the same key. Null-safe keys partition differently from grouping keys, so here both sides are
    always shuffled.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its estimated size is within the limit.

    Broadcasting avoids shuffling the other side of a join. A larger `df` uses a shuffle join.
    """
    checkpointed, metrics = checkpoint_with_metrics(df, size=_ESTIMATED_BYTES)
    return (
        F.broadcast(checkpointed)
        if metrics["size"] <= MAX_BROADCAST_KEY_BYTES
        else checkpointed
    )


class KeyFilter:
    """Filters large tables by the distinct `keys` of `keys_df`, which are usually few.

    A plain join would shuffle the large table before Spark detects that the other side is small.
    The keys are therefore materialized and measured first, and broadcast if they fit. The first
    key, and the date key named by `day` if given, also become pushdown filters when they have at
    most `max_listed` distinct values.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        day: str | None = None,
        max_listed: int = _MAX_IN_LIST_VALUES,
    ) -> None:
        self.keys, metrics = checkpoint_with_metrics(
            keys_df.select(*keys).distinct(),
            size=_ESTIMATED_BYTES,
            n_leading=f"approx_count_distinct({keys[0]})",
            days=f"array_join(collect_set(string({day or 'NULL'})), ' ')",
        )
        self.is_empty = not metrics["size"]
        self._fits = metrics["size"] <= MAX_BROADCAST_KEY_BYTES
        values_by_key = (
            {
                day: [
                    date.fromisoformat(iso_date) for iso_date in metrics["days"].split()
                ]
            }
            if day
            else {}
        )
        if self._fits and metrics["n_leading"] <= max_listed:
            values_by_key[keys[0]] = [
                row[0] for row in self.keys.select(keys[0]).distinct().collect()
            ]
        self._filters = [
            is_in(key, values)
            for key, values in values_by_key.items()
            if len(values) <= max_listed and None not in values
        ]

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match one of the keys."""
        prefiltered = df.filter(" AND ".join(self._filters) or "true")
        keys = F.broadcast(self.keys) if self._fits else self.keys
        return match(prefiltered, keys, self.keys.columns, "left_semi")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], day: str | None = None
) -> DataFrame:
    """Return the rows of `df` whose `keys` occur in `keys_df`; see `KeyFilter`."""
    return KeyFilter(keys_df, keys, day).among(df)
