"""Aggregate points over many overlapping intervals without a range join.

Positions are integers, bucketed into aligned blocks of a few fixed sizes. Any interval is the
disjoint union of a small number of such blocks. Pre-aggregate the points per block, then equi-join
on `block_size` and `block_start` to get each interval's partial aggregates.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from wattledger.functions.numbers import ceil_to, floor_to
from wattledger.functions.sql import array, literal

BLOCK_SIZES = (1, 16, 256, 4096)
BLOCK_KEY = ("block_size", "block_start")


def explode_points_to_blocks(points: DataFrame, position: str) -> DataFrame:
    """Explode each point into one row per block size, with the block containing its `position`."""
    return points.selectExpr(
        "*", f"explode({literal(BLOCK_SIZES)}) AS block_size"
    ).selectExpr("*", f"{position} - pmod({position}, block_size) AS block_start")


def explode_intervals_to_blocks(
    intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Explode each half-open interval into the minimal set of blocks that covers it exactly."""

    def range_expr(size: int, range_start: str, range_end: str) -> str:
        return f"struct({size} AS block_size, {range_start} AS _first, {range_end} AS _until)"

    max_size = BLOCK_SIZES[-1]
    ranges = [range_expr(max_size, ceil_to(start, max_size), floor_to(end, max_size))]
    for size, next_size in pairwise(BLOCK_SIZES):
        aligned_start = ceil_to(start, size)
        aligned_end = floor_to(end, size)
        coarse_start = ceil_to(start, next_size)
        coarse_end = floor_to(end, next_size)
        ranges.append(
            range_expr(size, aligned_start, f"least({coarse_start}, {aligned_end})")
        )
        ranges.append(
            range_expr(size, f"greatest({coarse_start}, {coarse_end})", aligned_end)
        )
    return (
        intervals.selectExpr("*", f"inline({array(ranges)})")
        .filter("_first < _until")
        .selectExpr(
            "* EXCEPT (_first, _until)",
            "explode(sequence(_first, _until - 1, bigint(block_size))) AS block_start",
        )
    )
