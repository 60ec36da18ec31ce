"""Lazily evaluated input DataFrames for the claim jobs. Nothing in this module writes output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.operators.claims import outages, planning
from wattledger.operators.claims.mapping import FieldMapping, load_mapping
from wattledger.operators.sheets import templates, trackers
from wattledger.run import Run
from wattledger.sources.files import read_field_mapping
from wattledger.sources.records import decode_records
from wattledger.sources.sheets import DISPLAY_FIELDS


def load_mapping_table(run: Run) -> DataFrame:
    """Read the required field mapping from the configured file, or else from the landed table."""
    if run.settings.field_mapping_file:
        return read_field_mapping(run.spark, run.settings.field_mapping_file)
    return run.landed.table("field_mapping")


def field_mapping(run: Run) -> FieldMapping:
    """Load and validate the field mapping, and resolve it to field ids."""
    return load_mapping(
        load_mapping_table(run), run.landed.table("record_fields"), run.settings.fields
    )


def records(run: Run) -> DataFrame:
    """Decode all landed outage records."""
    return decode_records(run.landed.documents("outage_records"), run.settings.records)


def current_outages(run: Run) -> DataFrame:
    """Return the current outage record for each claim."""
    return outages.get_current_outages(records(run))


def work_list(run: Run, decoded_records: DataFrame | None = None) -> DataFrame:
    """Return the open claims with their records, reusing `decoded_records` if provided."""
    return outages.build_work_list(
        outages.get_current_outages(
            records(run) if decoded_records is None else decoded_records
        ),
        run.landed.table("manual_claims"),
        run.settings.eligibility,
        run.settings.claims,
    )


def get_portfolio_status(run: Run) -> DataFrame:
    """Return each portfolio's tracker header and sync readiness."""
    return planning.check_portfolio_readiness(
        run.landed.table("sheet_snapshots"), run.settings.sheets
    )


def get_existing_claim_keys(run: Run) -> DataFrame:
    """Return the claim ids in the current tracker and archive sheets."""
    sheets = trackers.get_claim_sheets(
        run.landed.snapshots(*DISPLAY_FIELDS), run.settings.sheets
    )
    return trackers.extract_claim_keys(sheets, run.settings.sheets)


def get_sync_decisions(run: Run) -> DataFrame:
    """Return the open claims with the sync action for each."""
    rules = run.settings.claims
    return planning.decide_actions(
        work_list(run), get_portfolio_status(run), get_existing_claim_keys(run), rules
    )


def plan(run: Run) -> DataFrame:
    """Return the planned updates and adds."""
    return planning.select_planned_writes(get_sync_decisions(run))


def template_rows(run: Run) -> DataFrame:
    """Return the current template rows, with their cells mapped to the tracker columns."""
    snapshots = run.landed.table("sheet_snapshots")
    return templates.prepare_template_rows(
        snapshots, run.settings.sheets, run.settings.claims
    )
