"""Partition samples by tag and hour, so that high-volume tags are spread across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import HOUR_MICROS
from wattledger.functions.numbers import floor_to
from wattledger.functions.sql import exprs

TAG_HOUR_KEY = ["hour", "tag"]
SAMPLE_HOUR = f"{floor_to('unix_micros(ts)', HOUR_MICROS)} AS hour"


def merge_by_hour(
    points: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Shuffle the points by tag-hour and aggregate them by `keys`, ready for a window per tag-hour.

    The shuffle comes from a dummy join that never matches, because adaptive query execution (AQE)
    only splits skewed partitions at a join. Normally the aggregate and the window reuse that
    partitioning. If runtime statistics show skew from duplicates or corrections, Spark splits the
    partition and aggregates it across several tasks; only that case needs additional shuffles.
    """
    dummy_df = points.sparkSession.range(0, 1, 1, 1).toDF("zero").hint("shuffle_hash")
    # With plain columns or constants as join keys, the optimizer would eliminate the join.
    never_matches = F.expr("hour = zero - 1 AND tag = hex(zero)")
    return (
        points.join(dummy_df, never_matches, "left")
        .filter("zero IS NULL")
        .groupBy(*TAG_HOUR_KEY, *keys)
        .agg(*exprs(*aggregates))
    )
