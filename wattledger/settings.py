"""User-configurable settings: names, thresholds and time periods."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date, datetime
from pathlib import Path


@dataclass(frozen=True)
class SheetLayout:
    """Names of each portfolio's sheets, and titles of the columns the jobs read."""

    price_sheet: str = "Price Thresholds"
    tracker_sheet: str = "Claim Tracker"
    archive_sheet: str = "Claim Archive"
    template_sheet: str = "Task Template"

    internal_name: str = "Internal Name"
    plant_code: str = "Plant Code"
    subplant: str = "Subplant"

    claim_id: str = "Record #*"
    task_name: str = "Claim / Task Name"
    site: str = "Site*"
    technology: str = "Technology*"
    cost: str = "Est. Repair/Restart Cost*"
    downtime: str = "Downtime (hr)*"
    accident: str = "Accident Description"
    task_status: str = "Task Status"
    owner: str = "Owner"
    due_date: str = "Due Date"

    # Effective date overrides for price columns whose title shows a different date.
    title_dates: Mapping[str, date] = field(
        default_factory=lambda: {"Before 12/16/24": date(2024, 10, 1)}
    )

    @property
    def roles(self) -> dict[str, str]:
        """The configured sheet name for each role."""
        return {
            "price": self.price_sheet,
            "tracker": self.tracker_sheet,
            "archive": self.archive_sheet,
            "template": self.template_sheet,
        }


@dataclass(frozen=True)
class HistoryDocumentFormat:
    """Accepted field aliases and date formats for price history documents."""

    element_code: Sequence[str] = ("ElementCode", "elementcode")
    plant_name: Sequence[str] = ("PlantName", "plantname")
    global_plant_code: Sequence[str] = ("GlobalPlantcode", "globalplantcode")
    plant_code: Sequence[str] = ("PlantCode", "plantcode")
    subplant: Sequence[str] = ("Subplant", "subplant")
    price_start_date: Sequence[str] = ("PriceStartDate", "pricestartdate")
    threshold_price: Sequence[str] = (
        "ThresholdPrice",
        "thresholdprice",
        "EconomicThresholdPrice",
    )

    # Spark datetime patterns. Sections in brackets are optional.
    date_forms: Sequence[str] = (
        "yyyy-MM-dd'T'HH:mm:ss",
        "M/d/yyyy[ HH:mm:ss]",
        "yyyy-MM-dd[ HH:mm:ss]",
    )


@dataclass(frozen=True)
class RecordFields:
    """The record service's ID for each outage field, or None if it has no such field."""

    claim_id: str = "3"
    plant_name: str | None = "7"
    global_plant_code: str | None = "8"
    technology: str | None = "16"
    unit_number: str | None = "18"
    started_at: str | None = "21"
    ended_at: str | None = "22"
    repair_cost: str | None = "27"
    downtime_millis: str | None = "28"
    root_cause: str | None = "30"
    latitude: str | None = "34"
    longitude: str | None = "35"
    insurable: str | None = "41"
    reported_at: str | None = "42"

    # Labels in the service's field list, used by `as_listed` to look up IDs.
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "technology": "Technology",
            "repair_cost": "Estimated Cost",
            "downtime_millis": "Total Downtime",
            "insurable": "Insurable",
            "reported_at": "Reported Date",
        }
    )

    def as_listed(self, ids_by_label: Mapping[str, str]) -> RecordFields:
        """Return a copy with the IDs of labelled fields resolved from a fetched field list."""
        return replace(
            self,
            **{name: ids_by_label.get(label) for name, label in self.labels.items()},
        )


@dataclass(frozen=True)
class EligibilityRules:
    """Criteria for an outage to qualify for an insurance claim. `*_above` limits are exclusive."""

    insurable: str = "yes"
    reported_from: date = date(2024, 11, 1)
    downtime_hours_above: float = 720
    cost_above: Mapping[str, float] = field(
        default_factory=lambda: {"Wind": 216_000, "Solar": 160_000, "BESS": 160_000}
    )


@dataclass(frozen=True)
class FieldFormats:
    """Display formats for record fields on the tracker, selected by field label."""

    date_suffix: str = "Date"
    coordinates: Sequence[str] = ("Latitude", "Longitude")
    durations: Sequence[str] = ("Total Downtime",)
    costs: Sequence[str] = ("Estimated Cost",)

    # Placeholders that the tracker shows for missing values.
    missing_date: str = "2000-01-01T00:00:00Z"
    missing_text: str = "NO_DATA"
    missing_text_by_label: Mapping[str, str] = field(
        default_factory=lambda: {"Unit Number": "Multiple Units"}
    )

    # Fields, by ID, whose label in the record service differs from the one in the mapping.
    extra_fields: Mapping[str, str] = field(default_factory=lambda: {"35": "Longitude"})


@dataclass(frozen=True)
class ClaimRules:
    """Rules for matching claims to the tracker and building a new claim's task tree."""

    batch_size: int = 100
    # 1-based template positions. The other positions up to `template_rows` are tasks.
    phase_rows: Sequence[int] = (1, 3, 13)
    template_rows: int = 22
    # Number of buckets across which the stored tracker distributes new portfolios.
    tracker_buckets: int = 16

    # Legacy behaviour flags; `legacy` enables them all.
    last_row_wins: bool = False
    manual_origin_wins: bool = False
    require_template_columns: bool = False
    use_every_mapping_entry: bool = False
    show_objects_without_text: bool = False
    copy_template_values_only: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1 or self.tracker_buckets < 1:
            raise ValueError("tracker_buckets and batch_size must be at least 1")
        if not self.phase_rows:
            raise ValueError("phase_rows must name at least one template position")

    def legacy(self) -> ClaimRules:
        """Return a copy with the legacy rules, which some portfolios still depend on."""
        return replace(
            self,
            phase_rows=(1, 3, 14),
            last_row_wins=True,
            manual_origin_wins=True,
            require_template_columns=True,
            use_every_mapping_entry=True,
            show_objects_without_text=True,
            copy_template_values_only=True,
        )


@dataclass(frozen=True)
class TelemetryRules:
    """Telemetry settings: UTC months to extract as (year, month), batch sizes and thresholds."""

    months: Sequence[tuple[int, int]] = ((2024, 7), (2024, 8), (2024, 9))
    tags_per_summary_request: int = 9
    tags_per_lookup_request: int = 100
    session_gap_seconds: int = 3600
    # If set, summaries do not carry a reading across a longer gap between two samples.
    max_gap_seconds: int | None = None
    # A turbine is stopped if it is below this RPM while wind is at or above cut-in speed (m/s).
    stopped_below_rpm: float = 1
    cut_in_wind_speed: float = 3

    def __post_init__(self) -> None:
        if not self.months or any(not 1 <= month <= 12 for _, month in self.months):
            raise ValueError(
                "months must hold at least one (year, month), with months in 1-12"
            )
        if (gap := self.max_gap_seconds) is not None and not (
            isinstance(gap, int) and gap > 0
        ):
            raise ValueError("max_gap_seconds must be a whole number above 0")
        object.__setattr__(
            self, "months", tuple(sorted({tuple(m) for m in self.months}))
        )


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size, replay and watermark settings for streaming jobs."""

    max_files_per_batch: int = 1000
    # Number of deliveries that a landed table is split into for replay.
    replay_deliveries: int = 3
    # How long a day of samples stays open after it ends. Late samples still count, but cost more.
    watermark_delay_seconds: int = 3600


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    `output_dir` is where tables are stored, and defaults to a new directory under the session's
    checkpoint directory. `run_at` identifies the run and defaults to the current time. To resume
    an interrupted run, restart it with the same `output_dir` and `run_at`.
    """

    output_dir: str | None = None
    run_at: datetime | None = None
    # JSON file to read the field mapping from instead of the landed table.
    field_mapping_file: str | None = None
    # Directories of tables written by a load job, keyed by the landed table that each replaces.
    stored_inputs: Mapping[str, str] = field(default_factory=dict)
    # Two prices differ if they are more than this many $/MWh apart.
    price_tolerance: float = 0.001

    sheets: SheetLayout = field(default_factory=SheetLayout)
    history: HistoryDocumentFormat = field(default_factory=HistoryDocumentFormat)
    records: RecordFields = field(default_factory=RecordFields)
    eligibility: EligibilityRules = field(default_factory=EligibilityRules)
    fields: FieldFormats = field(default_factory=FieldFormats)
    claims: ClaimRules = field(default_factory=ClaimRules)
    telemetry: TelemetryRules = field(default_factory=TelemetryRules)
    streams: StreamOptions = field(default_factory=StreamOptions)

    def __post_init__(self) -> None:
        if self.run_at and self.run_at.microsecond:
            raise ValueError(
                "run_at must be a whole second, since runs are told apart by it"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file with one table per group, falling back to the defaults."""
        defaults = cls()
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for name, value in overrides.items():
            group = getattr(defaults, name, None)
            if is_dataclass(group):
                overrides[name] = replace(group, **value)
        return replace(defaults, **overrides)


DEFAULTS = Settings()
