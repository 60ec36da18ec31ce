"""Jobs that read the claim trackers, archives and task templates as people keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.sheets import catalog, templates, trackers
from wattledger.plans import claim_inputs
from wattledger.run import Run
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.sheets import DISPLAY_FIELDS, get_current_sheets


def tracker_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the current trackers as one wide table of cell display values."""
    run = Run(spark, data_dir, settings)
    return run.store(
        "tracker_rows",
        trackers.build_display_rows(_get_current_trackers(run), settings.sheets),
    )


def sheet_claim_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the claim ids from trackers and archives, and report sheets missing the id column."""
    claim_keys, _ = Run(spark, data_dir, settings).together(
        store_claim_keys, _report_sheets_missing_key
    )
    return claim_keys


def claim_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each claim row's expected name and whether its displayed name is stale."""
    return trackers.check_row_names(
        _get_current_trackers(Run(spark, data_dir, settings)), settings.sheets
    )


def tracker_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each tracker row's claim, depth and path from the root of its hierarchy."""
    return trackers.build_row_hierarchy(
        _get_current_trackers(Run(spark, data_dir, settings)), settings.sheets
    )


def claim_task_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the progress of each claim, phase and task from the status of its leaf rows."""
    return trackers.compute_task_progress(
        _get_current_trackers(Run(spark, data_dir, settings)), settings.sheets
    )


def template_outline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each task template's rows, classified as phases and tasks."""
    return _build_template_outline(Run(spark, data_dir, settings)).select(
        "portfolio_id",
        "template_idx",
        "row_id",
        "outline_level",
        "phase_idx",
        "indent",
        "cell_count",
        "task_name",
    )


def template_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the template cells to copy under a new claim, mapped to the tracker's columns."""
    template_rows = claim_inputs.template_rows(Run(spark, data_dir, settings))
    return template_rows.selectExpr("portfolio_id", "template_idx", "inline(cells)")


def missing_subtasks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the phases and tasks missing from tracked claims. Later syncs will not add them."""
    run = Run(spark, data_dir, settings)
    return trackers.find_missing_subtasks(
        _get_current_trackers(run), _build_template_outline(run), settings.sheets
    )


def store_claim_keys(run: Run) -> DataFrame:
    """Store the tracked and archived claim ids in one table."""
    return run.store(
        "sheet_claim_keys",
        claim_inputs.get_existing_claim_keys(run),
        tracked_claims="count_if(sheet_role = 'tracker')",
        archived_claims="count_if(sheet_role = 'archive')",
    )


def _report_sheets_missing_key(run: Run) -> None:
    layout = run.settings.sheets
    sheets = trackers.get_claim_sheets(run.landed.table("sheet_snapshots"), layout)
    required_columns = dict.fromkeys(
        [layout.tracker_sheet, layout.archive_sheet], [layout.claim_id]
    )
    sheets_missing_key = catalog.find_missing_columns(sheets, required_columns)
    run.report(
        "sheets_without_key_column",
        sheets_missing_key,
        "sheets lack the claim id column",
    )


def _get_current_trackers(run: Run) -> DataFrame:
    return get_current_sheets(
        run.landed.snapshots(*DISPLAY_FIELDS), run.settings.sheets.tracker_sheet
    )


def _build_template_outline(run: Run) -> DataFrame:
    layout = run.settings.sheets
    sheets = get_current_sheets(
        run.landed.snapshots("raw_value"), layout.template_sheet
    )
    return templates.build_outline(sheets, layout, run.settings.claims)
