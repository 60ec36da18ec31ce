"""Claim extraction jobs: decode outage records, select open claims and normalize their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.errors import InputError
from wattledger.functions.numbers import rounded_ratio
from wattledger.functions.sql import literal
from wattledger.operators.claims import fields, mapping, outages
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.prices.history import prices_in_force
from wattledger.plans import claim_inputs
from wattledger.run import Run
from wattledger.session import checkpoint, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources import records

OPEN_CLAIM_COLUMNS = (*CLAIM_KEY, "origin", "manual_mentions", "fetch_id")
_ORIGIN_METRICS = {
    "query_claims": "count_if(origin = 'query')",
    "manual_claims": "count_if(origin = 'manual')",
}


def record_field_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the tracker columns that record field ids map to. Fails without a field mapping."""
    run = Run(spark, data_dir, settings)
    # Raises if the mapping is empty or incomplete.
    mapping.parse_mapping_entries(claim_inputs.load_mapping_table(run))
    return _store_field_schema(run)


def outage_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the current version of each claim as a typed table, and quarantine invalid records."""
    run = Run(spark, data_dir, settings)
    typed_outages = claim_inputs.current_outages(run).select(
        *CLAIM_KEY,
        "fetch_id",
        *records.TEXT_FIELDS,
        *records.EPOCH_FIELDS,
        "repair_cost",
        "downtime_hours",
        "latitude",
        "longitude",
    )
    rejects = records.find_unusable_records(
        run.landed.table("outage_records"), settings.records
    )
    stored, _ = run_in_parallel(
        spark,
        lambda: run.store("outages", typed_outages),
        lambda: _quarantine_records(run, rejects),
    )
    return stored


def record_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store one row per record and field value, labelled and typed using the fetched field list.

    The ids of the eligibility fields are also resolved from the list, so only the claim id field
    needs a stable id. Fails without a field list. Invalid records are quarantined.
    """
    run = Run(spark, data_dir, settings)
    field_list = run.landed.table("record_fields")
    field_rows = mapping.read_configuration(field_list, "The field list")
    if not field_rows:
        raise InputError("The field list is missing: it has no fields")
    field_ids = settings.records.as_listed(
        {row.field_label: row.field_id for row in field_rows}
    )

    raw_records = run.landed.documents("outage_records")
    decoded = records.decode_records(raw_records.distinct(), field_ids).filter(
        "claim_id IS NOT NULL"
    )
    flagged_records = outages.with_eligibility(decoded, settings.eligibility)
    field_values = records.explode_field_values(
        flagged_records, F.broadcast(field_list)
    ).select(
        "fetch_id",
        "field_id",
        *CLAIM_KEY,
        "field_label",
        "text_value",
        "number_value",
        "time_value",
        "eligible",
    )
    stored, _ = run.together(
        lambda run: run.store("record_values", field_values),
        lambda run: _quarantine_records(
            run, records.find_unusable_records(raw_records, field_ids)
        ),
    )
    return stored


def eligible_claims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return insurable outages that meet the downtime or cost threshold, with a flag for each."""
    current_outages = claim_inputs.current_outages(Run(spark, data_dir, settings))
    eligibility_columns = ["technology", "reported_at", "downtime_hours", "repair_cost"]
    return (
        outages.with_eligibility(current_outages, settings.eligibility)
        .filter("eligible")
        .select(*CLAIM_KEY, *eligibility_columns, "by_downtime", "by_cost")
    )


def open_claims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the work list of eligible and manually listed claims, each with its origin."""
    return store_open_claims(Run(spark, data_dir, settings)).drop("fetch_id")


def claim_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store malformed records, records without an id, and claims with no matching record."""
    run = Run(spark, data_dir, settings)
    rejects = records.find_unusable_records(
        run.landed.table("outage_records"), settings.records
    ).union(outages.find_missing_claims(claim_inputs.work_list(run)))
    return run.report("claim_rejects", rejects, "records and claims cannot be used")


def claim_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the mapped fields of each open claim, formatted for the tracker.

    Fails without a field mapping. Claims with no record are reported but do not fail the run.
    """
    run = Run(spark, data_dir, settings)
    field_mapping = claim_inputs.field_mapping(run)
    decoded = outages.prune_decoded_records(
        claim_inputs.records(run), field_mapping.field_ids.values()
    )
    extract, _ = run.together(
        lambda run: _extract_claims(run, decoded, field_mapping), _store_field_schema
    )
    details, _ = run_in_parallel(
        spark,
        lambda: store_details(run, extract),
        lambda: run.store(
            "open_claims", extract.select(*OPEN_CLAIM_COLUMNS), **_ORIGIN_METRICS
        ),
    )
    return details.drop("extracted_at")


def record_id_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the record service's id listing with the fetched records and store the result."""
    run = Run(spark, data_dir, settings)
    listed_ids = records.extract_page_ids(
        run.landed.table("record_id_pages"), settings.records
    )
    reconciled = run.store(
        "record_id_scan",
        outages.reconcile_listing(listed_ids, claim_inputs.records(run)),
        repeated_ids="count_if(times_listed > 1)",
        not_fetched="count_if(finding = 'not_fetched')",
    )
    run.warn("record_id_scan", "repeated_ids", "record ids are listed more than once")
    return reconciled


def outage_field_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing, empty and invalid values per field, which tracker placeholders would hide."""
    run = Run(spark, data_dir, settings)
    current_outages = claim_inputs.current_outages(run)
    return fields.summarize_field_quality(
        current_outages, run.landed.table("record_fields")
    )


def outage_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each outage's cost, downtime and eligibility for every run that fetched it."""
    decoded = claim_inputs.records(Run(spark, data_dir, settings))
    return outages.build_revision_history(decoded, settings.eligibility)


def outage_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each subplant's threshold price as of the start of each outage at its plant."""
    run = Run(spark, data_dir, settings)
    starts = claim_inputs.current_outages(run).select(
        *CLAIM_KEY, "global_plant_code", "started_at"
    )
    priced = prices_in_force(
        checkpoint(starts), run.landed.table("price_history"), "started_at"
    )
    return priced.select(
        *CLAIM_KEY,
        "subplant",
        "global_plant_code",
        "started_at",
        "valid_from",
        "threshold_price",
    )


def store_open_claims(run: Run) -> DataFrame:
    """Store the work list, with the `fetch_id` of each claim's record."""
    claims = claim_inputs.work_list(run).select(*OPEN_CLAIM_COLUMNS)
    return run.store("open_claims", claims, **_ORIGIN_METRICS)


def extract_and_quarantine(run: Run, field_mapping: mapping.FieldMapping) -> DataFrame:
    """Decode the records once, quarantine invalid ones, and store and return the claim extract."""
    field_ids = field_mapping.field_ids.values()
    decoded = checkpoint(
        outages.prune_decoded_records(claim_inputs.records(run), field_ids)
    )
    extract, _ = run_in_parallel(
        run.spark,
        lambda: _extract_claims(run, decoded, field_mapping),
        lambda: _quarantine_records(run, records.filter_rejected_records(decoded)),
    )
    return extract


def store_details(run: Run, extract: DataFrame) -> DataFrame:
    """Store one row per matched claim and field, with the run timestamp; report missing claims."""
    details = fields.explode_details(extract.filter("fetch_id IS NOT NULL")).selectExpr(
        "*", f"{literal(run.run_at)} AS extracted_at"
    )
    missing_claims = outages.find_missing_claims(extract)
    stored, _ = run_in_parallel(
        run.spark,
        lambda: run.store("claim_details", details),
        lambda: run.report(
            "claims_not_found", missing_claims, "open claims have no record"
        ),
    )
    return stored


def _quarantine_records(run: Run, rejects: DataFrame) -> None:
    run.report("record_rejects", rejects, "outage records cannot be used")


def _extract_claims(
    run: Run, decoded: DataFrame, field_mapping: mapping.FieldMapping
) -> DataFrame:
    """Store the work list with each claim's `details`, so downstream steps need not parse JSON."""
    claims = claim_inputs.work_list(run, decoded).select(*OPEN_CLAIM_COLUMNS, "fields")
    return run.store(
        "claim_extract",
        fields.with_details(
            claims, field_mapping, run.settings.fields, run.settings.claims
        ),
        successful_claims="count(fetch_id)",
        failed_claims="count_if(fetch_id IS NULL)",
        success_rate=rounded_ratio("100 * count(fetch_id)", "count(*)", places=1),
    )


def _store_field_schema(run: Run) -> DataFrame:
    schema = mapping.build_field_schema(
        run.landed.table("record_fields"),
        claim_inputs.load_mapping_table(run),
        run.settings.fields,
    )
    return run.store("record_field_schema", schema)
