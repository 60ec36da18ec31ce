from datetime import date

import pytest

from tests.builders import make_eligible_record, write_landed_tables, samples
from tests.compare import collect_sorted_tuples
from wattledger import Settings
from wattledger.cli import main
from wattledger.jobs import JOBS


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_uses_thresholds_from_settings_file(spark, tmp_path):
    data_dir = write_landed_tables(
        tmp_path,
        outage_records=[make_eligible_record(1, "7")],
        manual_claims=[(1, "7")],
    )
    path = tmp_path / "settings.toml"
    path.write_text("[eligibility]\ncost_above = {Wind = 300000}\n")
    output_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        data_dir,
        "--settings",
        str(path),
        "--save-to",
        output_path,
    ]
    main(["run", "open_claims", *options])
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        (1, "7", "manual", 1)
    ]


def test_follow_streams_from_inbox_directory(spark, tmp_path):
    inbox = write_landed_tables(
        tmp_path / "inbox", sensor_samples=samples("t", (0, 1), (60, 1))
    )
    options = ["--data-dir", inbox, "--inbox", inbox, "--output-dir", str(tmp_path)]
    main(["follow", "session_stream", *options])
    sessions = spark.read.parquet(str(tmp_path / "session_stream" / "spans"))
    assert collect_sorted_tuples(sessions, "tag", "instant_count") == [("t", 2)]


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "price_tolerance = 0.5\n"
        "eligibility.reported_from = 2025-01-01\n"
        "telemetry.months = [[2025, 2], [2025, 1]]\n"
    )
    settings = Settings.from_toml(path)
    assert (settings.price_tolerance, settings.eligibility.reported_from) == (
        0.5,
        date(2025, 1, 1),
    )
    assert settings.telemetry.months == ((2025, 1), (2025, 2))
    assert settings.sheets == Settings().sheets


@pytest.mark.parametrize(
    "line", ["claims.batch_sise = 5", "telemetry.months = [[2025, 13]]"]
)
def test_invalid_settings_file_raises(tmp_path, line):
    path = tmp_path / "settings.toml"
    path.write_text(line)
    with pytest.raises((TypeError, ValueError)):
        Settings.from_toml(path)
