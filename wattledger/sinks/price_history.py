"""The stored price history, which the batch sync and the price stream append to."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.operators.keyed import keep_first_per_key
from wattledger.operators.prices.changes import HISTORY_COLUMNS
from wattledger.operators.prices.history import ENTRY, PLANT_NAMES, UNIT
from wattledger.session import run_in_parallel
from wattledger.sinks.tables import AppendTable, BucketedTable, UpsertTable
from wattledger.sources.landing import SCHEMAS

# Source lineage of appended entries. Imported entries have an `entry_id` instead.
_LINEAGE_COLUMNS = ("snapshot_id", "row_id", "column_id", "cell_order")
_SCHEMA = ", ".join(
    [SCHEMAS["price_history"], *(f"{name} bigint" for name in _LINEAGE_COLUMNS)]
)

# Non-null composite join key of unit and date, since a null-safe join cannot use bucketing.
# The only free-text column comes last, and its separator is omitted when it is null.
_PRICE_KEY = """concat_ws('|', portfolio_id, nvl(string(subplant), ''),
    nvl(string(price_start_date), ''), global_plant_code) AS price_key"""
# A single task sorts a bucket's keys and all the sheet prices joined against them.
_BYTES_PER_BUCKET = 4 << 20
_MIN_BUCKETS, _MAX_BUCKETS = 8, 65_536
_IMPORTED_LABEL = "imported"


class PriceHistoryStore(AppendTable):
    """A one-time import of the landed history, plus all rows appended by later syncs.

    Instead of scanning the history, syncs read two incrementally maintained lookup tables: a
    bucketed table of unit and date keys, and the latest entry per unit and set of plant names.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        keys_dir, latest_dir = (
            Location(folder.spark, folder.path + suffix)
            for suffix in ("_keys", "_latest")
        )
        self._keys = BucketedTable(
            keys_dir,
            "portfolio_id bigint, price_key string",
            "price_key",
            ["price_key"],
        )
        self._latest = UpsertTable(
            latest_dir, [*UNIT, *PLANT_NAMES], prefer=[f"{ENTRY} DESC"]
        )

    def import_once(self, landed_history: DataFrame) -> None:
        """Initialize the table from the landed history, unless it has already been imported."""
        self.write(landed_history.sortWithinPartitions("portfolio_id"), _IMPORTED_LABEL)

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """Refresh and return the lookups: the keys for `find_new_prices` and the latest entries."""
        run_in_parallel(
            self.folder.spark,
            lambda: self.bring_up(self._keys, self._add_keys, _SCHEMA),
            lambda: self.bring_up(self._latest, self._add_latest, _SCHEMA),
        )
        return self._keys.bucketed(), self._latest.read(SCHEMAS["price_history"])

    def rows(self) -> DataFrame:
        """Return all stored rows."""
        return self.read(_SCHEMA)

    def appended(self) -> DataFrame:
        """Return the rows appended by syncs, without scanning the imported ones."""
        imported_version = self.version_of(_IMPORTED_LABEL)
        appended_versions = [
            version for version in self.versions() if version != imported_version
        ]
        return self._load(appended_versions, _SCHEMA).drop("version")

    def size(self) -> int:
        """Return the total row count, scanning only rows appended since the last count."""
        return self.row_count(_SCHEMA)

    @staticmethod
    def as_rows(new_prices: DataFrame) -> DataFrame:
        """Select the columns to write from a sync's new prices."""
        return new_prices.select("portfolio_id", *HISTORY_COLUMNS, *_LINEAGE_COLUMNS)

    def _add_keys(self, rows: DataFrame, label: str) -> None:
        _, n_bytes = self.folder.usage()
        self._keys.create(
            min(max(n_bytes // _BYTES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS)
        )
        self._keys.append(rows.selectExpr("portfolio_id", _PRICE_KEY).distinct(), label)

    def _add_latest(self, rows: DataFrame, label: str) -> None:
        """Upsert the latest entry per unit and set of plant names.

        `entry_id` only breaks ties within a unit and date. A date is never appended twice, so tied
        entries come from the same sheet and `cell_order` is a valid fallback.
        """
        entries = rows.selectExpr(
            "coalesce(entry_id, cell_order) AS entry_id",
            "portfolio_id",
            *HISTORY_COLUMNS,
        )
        self._latest.upsert(
            keep_first_per_key(entries, [*UNIT, *PLANT_NAMES], f"{ENTRY} DESC"), label
        )


def find_new_prices(schedule: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the prices whose unit and date are not in the `stored_keys` of a `PriceHistoryStore`."""
    keyed_schedule = schedule.selectExpr("*", _PRICE_KEY)
    return keyed_schedule.join(stored_keys, "price_key", "left_anti").drop("price_key")
