"""Orchestrate the price, claim and telemetry jobs in a single run."""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.functions.sql import literal
from wattledger.plans.claims import sync_claims
from wattledger.plans.prices import sync_prices
from wattledger.plans.telemetry import extract_months
from wattledger.run import Run, log
from wattledger.session import run_in_parallel
from wattledger.settings import DEFAULTS, Settings

# The landed tables that each job reads.
JOB_INPUTS = {
    "price": ("sheet_snapshots", "price_history"),
    "claims": (
        "sheet_snapshots",
        "outage_records",
        "manual_claims",
        "record_fields",
        "field_mapping",
    ),
    "telemetry": ("turbine_tags", "tag_lookups", "sensor_samples"),
}

# Maps each output name of a job to its table name and the DataFrame read back from that table.
Outputs = dict[str, tuple[str, DataFrame]]


def fleet_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the price sync, claim sync and telemetry extraction, and return the output manifest.

    All inputs are validated before anything is written. The jobs run concurrently, and an invalid
    input or failure in one does not stop the others; failures are raised together at the end.
    Rerunning with the same output directory and run time executes only the unfinished work.
    """
    run = Run(spark, data_dir, settings)
    input_errors = _validate_inputs(run)
    jobs = {
        "price": _build_price_outputs,
        "claims": _build_claim_outputs,
        "telemetry": _build_telemetry_outputs,
    }
    failures: list[Exception] = []

    def try_run_job(job: str) -> list[DataFrame]:
        try:
            if input_errors[job]:
                raise InputError("; ".join(input_errors[job]))
            outputs = jobs[job](run).items()
            return [
                _build_manifest_row(run, job, name, *output) for name, output in outputs
            ]
        except Exception as exc:
            log.exception("The %s job failed", job)
            failures.append(exc)
            return []

    manifest_rows = run_in_parallel(spark, *(partial(try_run_job, job) for job in jobs))
    if failures:
        raise ExceptionGroup("The fleet run is incomplete", failures)
    manifest = run.store(
        "fleet_manifest", reduce(DataFrame.union, chain(*manifest_rows))
    )
    return manifest.drop("column_count")


def _validate_inputs(run: Run) -> dict[str, list[str]]:
    """Validate the schemas of the landed input tables, and return the errors for each job."""
    tables = sorted(set(chain(*JOB_INPUTS.values())))
    if run.settings.field_mapping_file:
        tables.remove("field_mapping")
    checks = (partial(run.landed.schema_problems, table) for table in tables)
    errors_by_table = dict(
        zip(tables, run_in_parallel(run.spark, *checks), strict=True)
    )
    return {
        job: [error for table in inputs for error in errors_by_table.get(table, [])]
        for job, inputs in JOB_INPUTS.items()
    }


def _build_price_outputs(run: Run) -> Outputs:
    outputs = sync_prices(run)
    return {
        "price_schedule": ("price_schedule", outputs.schedule),
        "price_delta": ("price_delta", outputs.delta),
        "price_sync": ("price_history", outputs.history),
    }


def _build_claim_outputs(run: Run) -> Outputs:
    outputs = sync_claims(run)
    return {
        "claim_details": ("claim_details", outputs.details),
        "claim_plan": ("claim_plan", outputs.plan),
        "claim_sync": ("claim_tracker", outputs.tracker_cells),
    }


def _build_telemetry_outputs(run: Run) -> Outputs:
    return {"telemetry_monthly": ("telemetry_monthly", extract_months(run))}


def _build_manifest_row(
    run: Run, job: str, name: str, table: str, df: DataFrame
) -> DataFrame:
    return _get_row_count(run, table, df).selectExpr(
        f"{literal(name)} AS output_name",
        f"{literal(job)} AS job_name",
        "row_count",
        f"{literal((run.output / table).path)} AS stored_at",
        f"{len(df.columns)} AS column_count",
    )


def _get_row_count(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Return an output's row count as a single-row DataFrame.

    The price history is append-only, so reuse the count its sync just took from the stored files.
    """
    if table == "price_history":
        return run.spark.sql(f"SELECT {run.figures[table]['total_rows']}L AS row_count")
    return df.selectExpr("count(*) AS row_count")
