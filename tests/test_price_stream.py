"""Tests that the price stream avoids redundant scans and handles edge-case sheets."""

from datetime import datetime, timedelta

from tests.builders import FETCHED_AT, make_df, write_landed_tables, make_sheet_snapshot
from tests.compare import collect_sorted_tuples, measure_spark_metrics
from wattledger.operators.prices.in_turn import sync_sequentially
from wattledger.run import Run
from wattledger.streaming.prices import PriceStream

LARGE_COUNT = 2000


def price_sheet(number, **overrides):
    """Build a price sheet whose ID, fetch day, month and price all derive from `number`."""
    headers = ["Subplant", f"{number}/1/25"]
    fetched_at = FETCHED_AT + timedelta(days=number)
    rows = [["1", str(number)]]
    return (
        make_sheet_snapshot(
            number, "Price Thresholds", headers, rows, fetched_at=fetched_at
        )
        | overrides
    )


def history(n_plants):
    return [
        (n, 1, "e", "p", f"G{n}", "c", 1, datetime(2024, 1, 1), 1.0)
        for n in range(n_plants)
    ]


def test_batch_is_scanned_once_for_headers_and_once_for_cells(
    spark, tmp_path, settings
):
    sheets = [
        price_sheet(1),
        *(
            make_sheet_snapshot(number, "Notes", [])
            for number in range(2, LARGE_COUNT + 1)
        ),
    ]
    run = Run(
        spark,
        write_landed_tables(tmp_path / "in", sheet_snapshots=sheets, price_history=[]),
        settings,
    )
    stream = PriceStream(run)
    batch_df = run.landed.table("sheet_snapshots")
    assert (
        measure_spark_metrics(spark, lambda: stream.apply(batch_df, "only")).rows_read
        // LARGE_COUNT
        == 2
    )


def test_result_does_not_scan_imported_history(spark, tmp_path, settings):
    stream = PriceStream(
        Run(
            spark,
            write_landed_tables(tmp_path / "in", price_history=history(LARGE_COUNT)),
            settings,
        )
    )
    assert measure_spark_metrics(spark, stream.result().collect).rows_read == 0
    stream.apply(make_df(spark, "sheet_snapshots", [price_sheet(1)]), "only")
    assert measure_spark_metrics(spark, stream.result().collect).rows_read == 1


def test_sequential_sync_scans_latest_entries_once(spark, tmp_path):
    run = Run(spark, write_landed_tables(tmp_path, price_history=history(LARGE_COUNT)))
    prices_df = spark.sql("""
        SELECT 1L AS portfolio_id, 'G0' AS global_plant_code, 1L AS subplant, 1L AS snapshot_id,
            TIMESTAMP_NTZ '2025-01-01' AS price_start_date, 2D AS threshold_price, 1L AS cell_order
    """)
    history_df = run.landed.table("price_history")
    appended = []
    metrics = measure_spark_metrics(
        spark,
        lambda: appended.extend(
            sync_sequentially(prices_df, history_df, 0.001).collect()
        ),
    )
    assert [(row.plant_name, row.latest_price) for row in appended] == [("p", 1)]
    assert metrics.rows_read // LARGE_COUNT == 1


def test_handles_empty_batches_duplicates_and_null_fields(spark, tmp_path, settings):
    stream = PriceStream(
        Run(spark, write_landed_tables(tmp_path / "in", price_history=[]), settings)
    )
    edge_case_sheets = [
        price_sheet(1),
        price_sheet(2, fetched_at=None),
        price_sheet(3, portfolio_id=None),
        price_sheet(4, portfolio_id=2, snapshot_id=None),
        price_sheet(5, sheet_rows=None),
        price_sheet(6, sheet_name=None),
    ]
    for batch_id, sheets in enumerate(
        [[], edge_case_sheets * 2, [price_sheet(7), price_sheet(8)]]
    ):
        stream.apply(make_df(spark, "sheet_snapshots", sheets), f"batch_{batch_id}")
    appended = collect_sorted_tuples(
        stream.result(), "snapshot_id", "portfolio_id", "threshold_price"
    )
    assert appended == [(1, 1, 1), (2, 1, 2), (3, None, 3), (7, 1, 7), (8, 1, 8)]
