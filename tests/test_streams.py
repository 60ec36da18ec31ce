"""Tests that stream results are independent of micro-batch boundaries and restarts."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tests.builders import (
    EARLIER,
    FETCHED_AT,
    LATER,
    make_eligible_record,
    make_df,
    write_landed_tables,
    samples,
    make_sheet_snapshot,
    stop_at,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    count_rows_scanned,
    run_sql_file,
    collect_sorted_tuples,
    measure_spark_metrics,
)
from wattledger import plain_sql
from wattledger.errors import InputError
from wattledger.jobs import JOBS
from wattledger.operators.keyed import KeyFilter
from wattledger.run import Run
from wattledger.settings import StreamOptions
from wattledger.streaming.claim_plan import ClaimPlanStream
from wattledger.streaming.claims import ClaimStream
from wattledger.streaming.prices import PriceStream, stream_price_sync
from wattledger.streaming.telemetry import LandedSummaryStream, SessionStream


@pytest.mark.parametrize(
    ("job", "table", "after"),
    [
        ("stream_summary", "buckets", False),
        ("stream_summary", "last_edges", True),
        ("stream_tag_sessions", "instants", True),
        ("stream_tag_sessions", "spans", True),
        ("stream_landed_summaries", "figures", True),
        ("stream_claim_sync", "claims", True),
        ("stream_claim_plan", "plan", False),
        ("stream_write_ledger", "write_states", True),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, settings, job, table, after
):
    settings = replace(settings, streams=StreamOptions(replay_deliveries=2))
    with stop_at(table, after=after, label="batch_1"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[job](spark, awkward_dir, settings)
    resumed_df = JOBS[job](spark, awkward_dir, settings)
    assert_matches_sql(resumed_df, plain_sql.build_statement(job), awkward_dir)


def test_duplicate_sheet_is_applied_once(spark, tmp_path, settings):
    stream = PriceStream(
        Run(spark, write_landed_tables(tmp_path, price_history=[]), settings)
    )
    snapshot = make_sheet_snapshot(
        1, "Price Thresholds", ["Subplant", "1/1/25"], [["1", "10"], ["1", "tbd"]]
    )
    stream.apply(make_df(spark, "sheet_snapshots", [snapshot, snapshot]), "first")
    assert collect_sorted_tuples(stream.result(), "threshold_price") == [(10,)]
    assert collect_sorted_tuples(stream.rejects.read(), "reason") == [("bad_price",)]


def make_price_sheets(*snapshot_ids):
    """Build one price sheet per ID, deriving its fetch day, month and price from the ID."""
    return [
        make_sheet_snapshot(
            n, "Price Thresholds", ["Subplant", f"{n}/1/25"], [["1", str(n)]]
        )
        | {"fetched_at": FETCHED_AT + timedelta(days=n)}
        for n in snapshot_ids
    ]


@pytest.mark.parametrize("most_files", [1, 1000])
def test_no_sheet_is_lost_when_ids_interleave_across_files(
    spark, tmp_path, settings, most_files
):
    data_dir = write_landed_tables(tmp_path / "in", price_history=[])
    input_dir = f"{data_dir}/sheet_snapshots.parquet"
    for snapshot_ids in [(2, 4), (1, 3)]:
        sheets_df = make_df(spark, "sheet_snapshots", make_price_sheets(*snapshot_ids))
        sheets_df.coalesce(1).write.parquet(input_dir, "append")
    settings = replace(settings, streams=StreamOptions(most_files, replay_deliveries=1))
    file_stream = PriceStream(Run(spark, data_dir, replace(settings, output_dir=None)))
    file_stream.start(input_dir).awaitTermination()
    for appended_df in (
        file_stream.result(),
        stream_price_sync(spark, data_dir, settings),
    ):
        assert collect_sorted_tuples(appended_df, "snapshot_id") == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]


def test_spark_job_count_is_independent_of_sheet_count(spark, tmp_path, conf):
    # AQE runs one job per stage, and the job count depends on which stage finishes first.
    conf({"spark.sql.adaptive.enabled": "false"})

    def count_jobs(n_sheets):
        stream = PriceStream(
            Run(spark, write_landed_tables(tmp_path, price_history=[]))
        )
        batch_df = make_df(
            spark, "sheet_snapshots", make_price_sheets(*range(1, n_sheets + 1))
        )
        metrics = measure_spark_metrics(spark, lambda: stream.apply(batch_df, "only"))
        assert stream.result().count() == n_sheets
        return metrics.jobs

    assert count_jobs(12) == count_jobs(2)


def test_replay_scans_landed_table_twice_regardless_of_batch_count(
    spark, tmp_path, settings
):
    batches = []

    class SpyStream(SessionStream):
        def apply(self, batch, label):
            batches.append(sorted(row.sample_id for row in batch.collect()))

    # A single far-future outlier must not push all the other samples into one batch.
    rows = samples("t", *((second, 1) for second in [*range(599), 10**9]))
    settings = replace(settings, streams=StreamOptions(replay_deliveries=6))
    stream = SpyStream(
        Run(
            spark,
            write_landed_tables(tmp_path / "in", sensor_samples=rows[::-1]),
            settings,
        )
    )
    assert measure_spark_metrics(spark, stream.replay).rows_read == 2 * 600 + sum(
        map(len, batches)
    )
    assert sum(batches, []) == list(range(1, 601)) and max(map(len, batches)) <= 101


def test_out_of_order_sheet_is_reported(spark, tmp_path, settings, caplog):
    stream = PriceStream(
        Run(spark, write_landed_tables(tmp_path, price_history=[]), settings)
    )
    for snapshot_id in (2, 1):
        stream.apply(
            make_df(spark, "sheet_snapshots", make_price_sheets(snapshot_id)),
            f"b{snapshot_id}",
        )
    assert collect_sorted_tuples(
        stream.out_of_order.read(), "snapshot_id", "after_snapshot_id"
    ) == [(1, 2)]
    assert "1 price sheets landed out of order" in caplog.text


CLAIM_SHEETS = [
    make_sheet_snapshot(1, "Claim Tracker", ["Record #*"]),
    make_sheet_snapshot(2, "Claim Archive", ["Record #*"]),
    make_sheet_snapshot(3, "Task Template", []),
]


def test_claim_stream_uses_latest_archive_snapshot(spark, tmp_path, settings):
    data_dir = write_landed_tables(
        tmp_path, sheet_snapshots=CLAIM_SHEETS, manual_claims=[]
    )
    stream = ClaimStream(Run(spark, data_dir, settings))
    archive = make_sheet_snapshot(
        4, "Claim Archive", ["Record #*"], ["7"], fetched_at=LATER
    )
    write_landed_tables(tmp_path, sheet_snapshots=[*CLAIM_SHEETS, archive])
    records = [make_eligible_record(1, "7"), make_eligible_record(2, "8")]
    stream.apply(make_df(spark, "outage_records", records), "first")
    assert collect_sorted_tuples(stream.result(), "claim_id") == [("8",)]


def test_claim_plan_handles_records_and_sheets_in_any_order(spark, tmp_path, settings):
    stream = ClaimPlanStream(
        Run(spark, write_landed_tables(tmp_path, manual_claims=[(1, "3")]), settings)
    )

    def ingest_batch(batch_name, records=(), sheets=()):
        write_landed_tables(
            tmp_path / "inbox" / "outage_records" / batch_name, outage_records=records
        )
        write_landed_tables(
            tmp_path / "inbox" / "sheet_snapshots" / batch_name, sheet_snapshots=sheets
        )
        stream.start(str(tmp_path / "inbox")).awaitTermination()
        plan = collect_sorted_tuples(
            stream.result(), "concat_ws(' ', claim_id, origin, write_kind)"
        )
        return [
            row
            for (row,) in plan + collect_sorted_tuples(stream.not_ready(), "problem")
        ]

    assert ingest_batch(
        "records", [make_eligible_record(n, str(n)) for n in range(1, 5)]
    ) == ["no_sheets"]
    assert ingest_batch("sheets", sheets=CLAIM_SHEETS) == [
        f"{n} query add" for n in range(1, 5)
    ]
    sheet_without_key = make_sheet_snapshot(5, "Claim Tracker", [], fetched_at=LATER)
    assert ingest_batch("keyless", sheets=[sheet_without_key]) == ["no_key_column"]

    records = [
        make_eligible_record(10 + n, str(n), changes={41: "no"}, fetched_at=fetched_at)
        for n, fetched_at in [(1, EARLIER), (2, LATER), (3, LATER)]
    ]
    sheets = [
        make_sheet_snapshot(
            4, "Claim Tracker", ["Site*", "Record #*"], ["31"], fetched_at=LATER
        ),
        make_sheet_snapshot(6, "Claim Archive", ["Record #*"], ["4"], fetched_at=LATER),
    ]
    assert ingest_batch("newer", records, sheets) == ["1 query update", "3 manual add"]


def test_batch_scans_only_parquet_pages_containing_its_tag(
    spark, tmp_path, monkeypatch, conf
):
    history_df = spark.range(100_000).selectExpr(
        "id AS sample_id",
        "'t' || (id DIV 10) AS tag",
        "timestamp_seconds(id % 10) AS ts",
        "1D AS reading",
        "timestamp_seconds(10) AS received_at",
    )
    stream = SessionStream(Run(spark, str(tmp_path)))
    stream.apply(history_df, "history")

    original_among, state_reads = KeyFilter.among, []

    def spy_among(key_filter, df):
        state_reads.append(original_among(key_filter, df))
        return state_reads[-1]

    monkeypatch.setattr(KeyFilter, "among", spy_among)
    stream.apply(
        history_df.filter("tag = 't7'").withColumn("ts", history_df.received_at), "one"
    )
    KeyFilter(history_df.filter("tag = 't7'"), ["tag"]).among(stream.result())
    conf({"spark.sql.adaptive.enabled": "false"})
    assert [0 < count_rows_scanned(df.select("*")) <= 8000 for df in state_reads] == [
        True,
        True,
    ]


def test_late_sample_merges_two_sessions(spark, tmp_path, settings):
    stream = SessionStream(Run(spark, str(tmp_path), settings))
    sparse_samples = samples("t", (0, 1), (7200, 1), (10801, 1))
    stream.apply(make_df(spark, "sensor_samples", sparse_samples), "first")
    assert collect_sorted_tuples(stream.result(), "instant_count") == [(1,), (1,), (1,)]
    stream.apply(
        make_df(spark, "sensor_samples", samples("t", (3600, None), (0, 2))), "second"
    )
    assert collect_sorted_tuples(
        stream.result(), "hour(first_ts)", "instant_count"
    ) == [(0, 3), (3, 1)]


def test_sessions_are_written_incrementally_and_merged_on_compaction(
    spark, tmp_path, settings
):
    stream = SessionStream(Run(spark, str(tmp_path), settings))
    stream.instants.MAX_MERGED_VERSIONS = stream.sessions.MAX_MERGED_VERSIONS = 1
    batches = [range(0, 200, 2), [1, 2], [3], [0, 500], [5, 501]]
    for batch_id, hours in enumerate(batches):
        rows = samples("t", *((3600 * hour, 1) for hour in hours))
        stream.apply(make_df(spark, "sensor_samples", rows), f"batch_{batch_id}")

    written_counts = [
        stream.sessions.read_label(f"batch_{batch_id}").count() for batch_id in range(5)
    ]
    assert written_counts == [100, 1, 1, 1, 2]
    hours = "(unix_seconds(last_ts) - unix_seconds(first_ts)) DIV 3600"
    assert collect_sorted_tuples(stream.result(), hours, "instant_count") == [
        *[(0, 1)] * 96,
        (1, 2),
        (6, 7),
    ]


def test_session_stream_rejects_legacy_state_layout(spark, tmp_path, settings):
    run = Run(spark, str(tmp_path), settings)
    (
        run.output / "session_stream/sessions/version=000000001-batch_0/_SUCCESS"
    ).write_text("")
    with pytest.raises(InputError, match="older layout"):
        SessionStream(run)


def test_redelivered_invalid_rows_are_quarantined_once(spark, awkward_dir, settings):
    run = Run(spark, awkward_dir, settings)
    summary_stream = LandedSummaryStream(run)
    claim_stream = ClaimStream(run)
    for label in ("first", "again"):
        summary_stream.apply(run.landed.table("summary_responses"), label)
        claim_stream.apply(run.landed.table("outage_records"), label)

    summary_rejects = run_sql_file("summary_rejects", awkward_dir)
    claim_rejects = [
        row for row in run_sql_file("claim_rejects", awkward_dir) if row["fetch_id"]
    ]
    for stream, expected in [
        (summary_stream, summary_rejects),
        (claim_stream, claim_rejects),
    ]:
        assert_rows_equal(
            collect_sorted_tuples(stream.rejects.read()),
            (tuple(r.values()) for r in expected),
        )
