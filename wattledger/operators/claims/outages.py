"""Build current outage records and their revision history, and select the claims to track."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs, is_in, literal
from wattledger.operators.keyed import keep_first_per_key
from wattledger.operators.ordered import with_adjacent_rows
from wattledger.settings import ClaimRules, EligibilityRules

# Claim ids are strings and are unique only within a portfolio.
CLAIM_KEY = ["portfolio_id", "claim_id"]
LATEST_FIRST = "fetched_at DESC, fetch_id"

_ELIGIBILITY_INPUTS = (
    "insurable",
    "reported_at",
    "technology",
    "repair_cost",
    "downtime_hours",
)


def prune_decoded_records(decoded_df: DataFrame, field_ids: Iterable[str]) -> DataFrame:
    """Prune decoded records to the columns needed to select open claims and rejected records.

    `fields` is filtered to `field_ids`, and `record_json` is kept only when `claim_id` is null.
    """
    return decoded_df.selectExpr(
        *CLAIM_KEY,
        "fetch_id",
        "fetched_at",
        *_ELIGIBILITY_INPUTS,
        f"map_filter(fields, (id, value) -> {is_in('id', field_ids)}) AS fields",
        "IF(claim_id IS NULL, record_json, NULL) AS record_json",
    )


def get_current_outages(decoded_df: DataFrame) -> DataFrame:
    """Return the most recently fetched record per claim, breaking ties by lowest `fetch_id`."""
    return keep_first_per_key(
        decoded_df.filter("claim_id IS NOT NULL"), CLAIM_KEY, LATEST_FIRST
    )


def with_eligibility(outages_df: DataFrame, eligibility: EligibilityRules) -> DataFrame:
    """Add `by_downtime`, `by_cost` and `eligible`. Null comparisons are treated as false."""
    exceeds_downtime = f"downtime_hours > {literal(eligibility.downtime_hours_above)}"
    exceeds_cost = " OR ".join(
        f"technology = {literal(technology)} AND repair_cost > {literal(threshold)}"
        for technology, threshold in eligibility.cost_above.items()
    )
    is_covered = (
        f"insurable = {literal(eligibility.insurable)} "
        f"AND reported_at >= timestamp({literal(eligibility.reported_from)})"
    )
    return outages_df.selectExpr(
        "*",
        f"({exceeds_downtime}) IS TRUE AS by_downtime",
        f"({exceeds_cost or 'false'}) IS TRUE AS by_cost",
    ).selectExpr(
        "*", f"({is_covered}) IS TRUE AND (by_downtime OR by_cost) AS eligible"
    )


def count_manual_listings(manual_df: DataFrame) -> DataFrame:
    """Count how many times each claim appears in the manually maintained list."""
    return (
        manual_df.filter("claim_id != ''")
        .groupBy(CLAIM_KEY)
        .agg(*exprs("count(*) AS manual_mentions"))
    )


def build_work_list(
    outages_df: DataFrame,
    manual_df: DataFrame,
    eligibility: EligibilityRules,
    rules: ClaimRules,
) -> DataFrame:
    """Return the eligible or manually listed claims, with their `origin` and outage record.

    A manually listed claim with no matching record is kept, with a null `fetch_id`.
    """
    is_manual = (
        "manual_mentions > 0" if rules.manual_origin_wins else "eligible IS NOT TRUE"
    )
    return (
        with_eligibility(outages_df, eligibility)
        .join(count_manual_listings(manual_df), CLAIM_KEY, "full")
        .filter("eligible OR manual_mentions IS NOT NULL")
        .selectExpr(
            "* EXCEPT (manual_mentions)",
            f"IF({is_manual}, 'manual', 'query') AS origin",
            "coalesce(manual_mentions, 0) AS manual_mentions",
        )
    )


def find_missing_claims(claims_df: DataFrame) -> DataFrame:
    """Return claims from `build_work_list` with no record, in the `find_unusable_records` schema."""
    return claims_df.filter("fetch_id IS NULL").selectExpr(
        "portfolio_id",
        "fetch_id",
        "claim_id",
        "'not_found' AS reason",
        "string(NULL) AS record_json",
    )


def build_revision_history(
    decoded_df: DataFrame, eligibility: EligibilityRules
) -> DataFrame:
    """Return one version per claim and run, numbered in fetch order and compared with the last."""
    versions_df = keep_first_per_key(
        with_eligibility(decoded_df.filter("claim_id IS NOT NULL"), eligibility).select(
            *CLAIM_KEY,
            "fetched_at",
            "fetch_id",
            "repair_cost",
            "downtime_hours",
            "eligible",
        ),
        [*CLAIM_KEY, "fetched_at"],
        "fetch_id",
    )
    minute_bucket = "date_trunc('minute', fetched_at)"
    return with_adjacent_rows(
        versions_df, CLAIM_KEY, ["fetched_at"], minute_bucket
    ).selectExpr(
        *CLAIM_KEY,
        "int(position) AS version_no",
        "fetch_id",
        "fetched_at",
        "next.fetched_at AS superseded_at",
        "repair_cost",
        "previous.repair_cost AS previous_cost",
        "downtime_hours",
        "eligible",
        """CASE
            WHEN eligible AND previous.eligible IS NOT TRUE THEN 'entered'
            WHEN previous.eligible AND NOT eligible THEN 'left'
        END AS transition""",
    )


def reconcile_listing(listed_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Reconcile listed and fetched claim ids, flagging those that are missing from either side."""
    fetched_df = decoded_df.filter("claim_id IS NOT NULL").select(
        *CLAIM_KEY, "fetch_id"
    )
    return (
        listed_df.unionByName(fetched_df, allowMissingColumns=True)
        .groupBy(CLAIM_KEY)
        .agg(
            *exprs(
                "count(page_id) AS times_listed",
                "min(page_id) AS first_page_id",
                """CASE
                    WHEN count(fetch_id) = 0 THEN 'not_fetched'
                    WHEN count(page_id) = 0 THEN 'not_listed'
                    ELSE 'ok'
                END AS finding""",
            )
        )
    )
