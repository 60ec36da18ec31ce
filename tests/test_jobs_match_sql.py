"""Compare each job with its reference SQL, if it has one, on fleet, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.builders import write_landed_tables
from tests.compare import assert_tables_equal, run_sql
from wattledger import plain_sql
from wattledger.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if name in plain_sql.load_sql_definitions()]
CONFIG_TABLES = ("record_fields", "field_mapping")


@pytest.fixture(scope="module")
def inputs(spark, fleet_dir, awkward_dir, tmp_path_factory):
    tables = awkward.generate_tables(seed=1).items()
    empty_tables = {
        name: rows if name in CONFIG_TABLES else [] for name, rows in tables
    }
    empty_dir = write_landed_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
    return {"fleet": fleet_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, inputs, request):
    """Yield a future per selected case. Jobs run concurrently because one alone cannot use all cores."""

    def run_job(job, dataset):
        return JOBS[job](spark, inputs[dataset]).toArrow()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in module_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["fleet", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job, data, inputs, results):
    expected = run_sql(plain_sql.build_statement(job), inputs[data])
    assert expected.num_rows or data == "empty"
    assert_tables_equal(results[job, data].result(), expected)
