"""End-to-end job tests: parity with the reference SQL, CLI usage and empty input tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_tables_equal
from wattledger import plain_sql
from wattledger.llm import jobs
from wattledger.llm.__main__ import main
from wattledger.llm.tables import SCHEMAS

JOBS_WITH_SQL = [
    jobs.archived_pages,
    jobs.exact_copies,
    jobs.url_verdicts,
    jobs.texts_without_boilerplate,
    jobs.benchmark_matches,
    jobs.word_forms,
]
OTHER_JOBS = [
    corpus_pipeline.run,
    jobs.main_texts,
    jobs.benchmark_leaks,
    jobs.near_copies,
    jobs.secret_spans,
    jobs.document_languages,
    jobs.source_mix,
    jobs.token_checksums,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, fleet_dir, job):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(Path(fleet_dir, f"{name}.parquet"))).to_view(name)
        expected = conn.sql(plain_sql.build_statement(job.__name__)).to_arrow_table()
    assert_tables_equal(job(spark, fleet_dir).toArrow(), expected)


def test_cli_runs_job(spark, fleet_dir, tmp_path):
    main(
        [
            "url_verdicts",
            "--data-dir",
            fleet_dir,
            "--save-to",
            str(tmp_path / "verdicts"),
        ]
    )
    assert set(pq.read_table(tmp_path / "verdicts")["verdict"].to_pylist()) == {
        "allow",
        "block",
    }


def test_cli_accepts_blocklist_files(spark, fleet_dir, tmp_path):
    (tmp_path / "list.txt").write_text("com\nnet\norg\n")
    path_args = ["--data-dir", fleet_dir, "--save-to", str(tmp_path / "verdicts")]
    main(["url_verdicts", *path_args, "--list-dir", str(tmp_path / "list.txt")])
    verdicts = pq.read_table(tmp_path / "verdicts").to_pylist()
    assert {row["verdict"] for row in verdicts if row["rule"] is None} == {"block"}


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(max_workers=6) as pool:
        all_jobs = OTHER_JOBS + JOBS_WITH_SQL
        results = pool.map(lambda job: job(spark, str(tmp_path)).collect(), all_jobs)
        assert list(results) == [[]] * len(all_jobs)
