"""Outbox tables of ready-to-send requests, consumed by the process that calls the sheet service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.sinks.tables import AppendTable


class Outbox(AppendTable):
    """A request queue partitioned by `write_kind` and deduplicated by `request_id`."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, partition_by=["write_kind"])

    def unqueued(self, requests: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the requests not yet in the outbox, sorted to keep each sheet's requests together.

        `request_id` is a hash of the portfolio, run, write kind and `key_columns`. The key columns
        also determine the sort order, so list the sheet first if it is known.
        """
        hash_inputs = ", ".join(
            ["portfolio_id", "unix_micros(run_at)", "write_kind", *key_columns]
        )
        with_ids = requests.selectExpr(
            f"sha2(to_json(struct({hash_inputs})), 256) AS request_id", "*"
        )
        new_requests = self.unstored(with_ids, "request_id")
        return new_requests.orderBy("write_kind", "portfolio_id", *key_columns)
