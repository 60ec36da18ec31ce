"""Summarize writes, batches and runs using only the sheet service's acknowledgements (acks).

A write can have several acks because batches are retried and rows are resent. Its final ack is the
one processed last. Duplicate rows are harmless, since acks are first deduplicated per write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.numbers import rounded_ratio
from wattledger.functions.sql import exprs
from wattledger.operators.keyed import keep_first_per_key, match
from wattledger.operators.ordered import number_rows

RUN_KEY = ["portfolio_id", "run_at"]
WRITE_KEY = [*RUN_KEY, "write_kind", "claim_id", "template_idx"]
BATCH_KEY = [*RUN_KEY, "write_kind", "batch_no"]

IS_SUBTASK = "write_kind IN ('phase', 'task')"
IS_SUCCESS = "outcome <=> 'success'"


def get_final_acks(acks_df: DataFrame) -> DataFrame:
    """Return the latest ack per write, with `succeeded`. Only subtasks keep their `template_idx`."""
    normalized_df = acks_df.selectExpr(
        "* EXCEPT (template_idx)",
        f"IF({IS_SUBTASK}, template_idx, NULL) AS template_idx",
        f"{IS_SUCCESS} AS succeeded",
    )
    return keep_first_per_key(
        normalized_df, WRITE_KEY, "processed_at DESC, ack_id DESC"
    )


def count_created_subtasks(acks_df: DataFrame) -> DataFrame:
    """Count the added and failed subtasks (phases and tasks) for each claim row a run created."""
    return (
        get_final_acks(acks_df)
        .groupBy(*RUN_KEY, "claim_id")
        .agg(
            *exprs(
                "max(IF(write_kind = 'add' AND succeeded, new_row_id, NULL)) AS parent_row_id",
                f"count_if({IS_SUBTASK} AND succeeded) AS subtasks_added",
                f"count_if({IS_SUBTASK} AND NOT succeeded) AS subtasks_failed",
            )
        )
        .filter("parent_row_id IS NOT NULL")
        .selectExpr("*", "IF(subtasks_added > 0, 'success', 'failed') AS status")
    )


def summarize_batch_outcomes(acks_df: DataFrame) -> DataFrame:
    """Return one summary row per batch, based on each row's latest ack within that batch."""
    ack_struct = f"struct(processed_at, ack_id, {IS_SUCCESS} AS succeeded, error_msg)"
    return (
        acks_df.groupBy(*BATCH_KEY, "claim_id", "template_idx")
        .agg(*exprs(f"max({ack_struct}) AS answer", "max(attempt) AS attempt"))
        .groupBy(BATCH_KEY)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count_if(answer.succeeded) AS successful_rows",
                "count_if(NOT answer.succeeded) AS failed_rows",
                "every(answer.succeeded) AS succeeded",
                "max(attempt) AS attempts",
                "max(answer.processed_at) AS finished_at",
                "max(IF(answer.succeeded, NULL, answer)).error_msg AS error_msg",
            )
        )
    )


def compute_success_rates(acks_df: DataFrame) -> DataFrame:
    """Return one row per run, with the percentage of its updates and adds that succeeded."""
    rate_expr = rounded_ratio(
        "100 * (successful_updates + successful_adds)", "updates + adds", places=2
    )
    return (
        get_final_acks(acks_df)
        .groupBy(RUN_KEY)
        .agg(
            *exprs(
                "count_if(write_kind = 'update') AS updates",
                "count_if(write_kind = 'update' AND succeeded) AS successful_updates",
                "count_if(write_kind = 'add') AS adds",
                "count_if(write_kind = 'add' AND succeeded) AS successful_adds",
                f"count_if({IS_SUBTASK} AND succeeded) AS subtasks_added",
            )
        )
        .selectExpr("*", f"{rate_expr} AS success_rate")
    )


def select_rows_to_retry(acks_df: DataFrame) -> DataFrame:
    """Return subtasks whose final ack failed in a multi-row batch, numbered for individual retry."""
    subtasks_df = acks_df.filter(IS_SUBTASK)
    subtask_key = "struct(claim_id, template_idx)"
    batches_df = subtasks_df.groupBy(BATCH_KEY).agg(
        *exprs(f"min({subtask_key}) != max({subtask_key}) AS shared")
    )
    failed_df = match(
        get_final_acks(subtasks_df).filter("NOT succeeded"),
        batches_df.filter("shared"),
        BATCH_KEY,
        "left_semi",
    )
    order_by = ["claim_id", "template_idx IS NULL", "template_idx", "write_kind"]
    numbered_df = number_rows(
        failed_df.select(*WRITE_KEY, "batch_no", "error_msg"),
        RUN_KEY,
        order_by,
        "retry_no",
    )
    return numbered_df.selectExpr(
        *WRITE_KEY, "retry_no", "batch_no AS failed_batch_no", "error_msg"
    )


def write_states(acks_df: DataFrame) -> DataFrame:
    """Aggregate acks into one state per write for counting. Combine states with `merge_states`."""
    return merge_states(
        acks_df.selectExpr(
            *WRITE_KEY,
            f"struct(processed_at, ack_id, {IS_SUCCESS} AS succeeded) AS answer",
            "ack_id AS lowest_ack_id",
            "ack_id AS highest_ack_id",
        )
    )


def merge_states(states_df: DataFrame) -> DataFrame:
    """Merge states into one per write. The merge is commutative, associative and idempotent."""
    return states_df.groupBy(WRITE_KEY).agg(
        *exprs(
            "max(answer) AS answer",
            "min(lowest_ack_id) AS lowest_ack_id",
            "max(highest_ack_id) AS highest_ack_id",
        )
    )


def count_writes(states_df: DataFrame) -> DataFrame:
    """Count successful, failed and retried writes per run and kind, given one state per write."""
    return states_df.groupBy(*RUN_KEY, "write_kind").agg(
        *exprs(
            "count(*) AS write_count",
            "count_if(answer.succeeded) AS successful_writes",
            "count_if(NOT answer.succeeded) AS failed_writes",
            "count_if(lowest_ack_id != highest_ack_id) AS retried_writes",
            "max(answer.processed_at) AS last_processed_at",
        )
    )
