"""Window functions for groups that are too large for one task.

A plain window sorts each group in a single task. These functions split a group into ordered blocks,
process the blocks in parallel, and join in the offsets or boundary values from the other blocks.
The only window over a whole group runs on one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import match
from wattledger.session import checkpoint

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the 0-based row number within `keys`, sorted ascending by `order`.

    The `order` expressions must have no ties. The blocks are range partitions, so they are balanced
    regardless of key skew, and `keys` may be empty.
    """
    sort_cols = exprs(*keys, *order)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return number_presorted_rows(sorted_df, keys, "spark_partition_id()", output_col)


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], block: str, output_col: str
) -> DataFrame:
    """Like `number_rows`, but for rows that are already sorted, such as lines read from files.

    The expression `block` orders the blocks within a key, and each block's rows must be contiguous
    in one partition. The rows are checkpointed so that both sides of the join see the same blocks.
    """
    indexed = checkpoint(
        df.selectExpr(
            "*", f"{block} AS _block", "monotonically_increasing_id() AS _seat"
        )
    )
    block_offsets = (
        indexed.groupBy(*keys, "_block")
        .agg(*exprs("count(*) AS size", "min(_seat) AS first_seat"))
        .selectExpr(
            *keys,
            "_block",
            f"coalesce(sum(size) OVER ({_blocks(keys)} {PRECEDING_ROWS_FRAME}), 0) - first_seat AS _shift",
        )
    )
    return match(indexed, block_offsets, [*keys, "_block"]).selectExpr(
        *df.columns, f"_seat + _shift AS {output_col}"
    )


def assign_batches(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], batch_size: int
) -> DataFrame:
    """Add `position` as in `number_rows`, and `batch_no`, incremented every `batch_size` rows."""
    numbered = number_rows(df, keys, order, "position")
    return numbered.selectExpr("*", f"position DIV {int(batch_size)} AS batch_no")


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str
) -> DataFrame:
    """Add each row's 1-based `position` within `keys`, and its `previous` and `next` row.

    The adjacent rows are structs of all non-key columns. The `order` columns must have no ties, and
    `block` must be an expression that is non-decreasing in that order, such as a timestamp's date.
    None of these may be null.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    row_struct = f"struct({', '.join([*order, *value_cols])})"
    with_blocks = _assign_blocks(df, block)
    boundaries = (
        with_blocks.groupBy(*keys, "_block")
        .agg(
            *exprs(
                "count(*) AS size",
                f"min({row_struct}) AS head",
                f"max({row_struct}) AS tail",
            )
        )
        .selectExpr(
            *keys,
            "_block",
            f"coalesce(sum(size) OVER ({_blocks(keys)} {PRECEDING_ROWS_FRAME}), 0) AS _rows_before",
            f"lag(tail) OVER ({_blocks(keys)}) AS _before",
            f"lead(head) OVER ({_blocks(keys)}) AS _after",
        )
    )
    block_window = _block_window_spec(keys, order)
    return with_blocks.join(boundaries, [*keys, "_block"]).selectExpr(
        *df.columns,
        f"_rows_before + row_number() OVER ({block_window}) AS position",
        f"coalesce(lag({row_struct}) OVER ({block_window}), _before) AS previous",
        f"coalesce(lead({row_struct}) OVER ({block_window}), _after) AS next",
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: str,
    value: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the maximum `value` within `keys` up to and including the row's `order`.

    `block` is as in `with_adjacent_rows`. This acts as an as-of join when `value` is a struct whose
    first field is the ordering timestamp, and is null on the probe rows.
    """
    with_blocks = _assign_blocks(df, block)
    preceding_max = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*exprs(f"max({value}) AS highest"))
        .selectExpr(
            *keys,
            "_block",
            f"max(highest) OVER ({_blocks(keys)} {PRECEDING_ROWS_FRAME}) AS _max",
        )
    )
    return with_blocks.join(preceding_max, [*keys, "_block"]).selectExpr(
        *df.columns,
        f"greatest(_max, max({value}) OVER ({_block_window_spec(keys, [order])})) AS {output_col}",
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: str, block: str, **terms: str
) -> DataFrame:
    """Add a running sum of each named term within `keys`, up to and including the row's `order`.

    `block` is as in `with_adjacent_rows`, and the `terms` must not be null. `df` is read twice.
    """
    with_blocks = df.selectExpr("*", f"{block} AS _block")
    over_preceding = f"OVER ({_blocks(keys)} {PRECEDING_ROWS_FRAME})"
    preceding_sums = with_blocks.groupBy(*keys, "_block").agg(
        *exprs(
            *(
                f"nvl(sum(sum({term})) {over_preceding}, 0) AS _{name}"
                for name, term in terms.items()
            )
        )
    )
    over_block = f"OVER ({_block_window_spec(keys, [order])})"
    sum_exprs = (
        f"_{name} + sum({term}) {over_block} AS {name}" for name, term in terms.items()
    )
    return with_blocks.join(preceding_sums, [*keys, "_block"]).selectExpr(
        *df.columns, *sum_exprs
    )


def _assign_blocks(df: DataFrame, block: str) -> DataFrame:
    """Add the `_block` column and checkpoint the result, since callers read it twice."""
    return checkpoint(df.selectExpr("*", f"{block} AS _block"))


def _blocks(keys: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(keys)} ORDER BY _block" if keys else "ORDER BY _block"
    )


def _block_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*keys, '_block'])} ORDER BY {', '.join(order)}"
