from dataclasses import replace

import pytest

from wattledger.run import Run


def test_runs_in_same_second_write_separate_outputs(spark, tmp_path, settings):
    settings_without_run_at = replace(settings, run_at=None)
    for n_rows in (1, 2, 3):
        assert (
            Run(spark, str(tmp_path), settings_without_run_at)
            .store("t", spark.range(n_rows))
            .count()
            == n_rows
        )


def test_rejects_run_at_with_fractional_seconds(settings):
    with pytest.raises(ValueError, match="whole second"):
        replace(settings, run_at=settings.run_at.replace(microsecond=500_000))


def test_resumed_run_skips_and_logs_completed_writes(spark, tmp_path, settings, caplog):
    for n_rows in (1, 2):
        assert (
            Run(spark, str(tmp_path), settings).store("t", spark.range(n_rows)).count()
            == 1
        )
    assert caplog.text.count("Run 20250604_080000 has already written") == 1
