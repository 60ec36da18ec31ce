"""The stored claim trackers, in buckets of portfolios, so that a sync rewrites only some."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.functions.sql import is_in
from wattledger.operators.keyed import match
from wattledger.sinks.tables import PartitionedTable, Schema

_SCHEMA = """
    portfolio_id bigint, row_key string, snapshot_id bigint, parent_key string,
    row_order struct<added_at: timestamp, claim_id: string, place: int>,
    cells array<struct<
        column_id: bigint, text_value: string, number_value: double, formula: string,
        link_url: string>>,
    digest decimal(38), bucket int"""


class TrackerTable(PartitionedTable):
    """The claim trackers. Each has a header row with a null key, even if the tracker is empty.

    The header records the tracker's source snapshot and a `digest` of the latest writes.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, partition_by=["bucket"])

    def read(
        self, schema: Schema = None, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the tracker rows without headers, optionally pruning the scan to `buckets`."""
        bucket_filter = "true" if buckets is None else is_in("bucket", buckets)
        rows_df = (
            super().read(_SCHEMA).filter(f"row_key IS NOT NULL AND {bucket_filter}")
        )
        return rows_df.drop("digest", "bucket")

    def headers(self) -> DataFrame:
        headers_df = super().read(_SCHEMA).filter("row_key IS NULL")
        return headers_df.select("portfolio_id", "snapshot_id", "digest", "bucket")

    @staticmethod
    def as_buckets(rows_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Union the rows and headers of whole buckets for writing, splitting skewed buckets."""
        bucketed_df = match(
            rows_df, headers_df.select("portfolio_id", "bucket"), ["portfolio_id"]
        )
        return (
            bucketed_df.unionByName(headers_df, allowMissingColumns=True)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "digest")
        )
