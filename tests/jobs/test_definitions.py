"""Test that every job with a SQL definition returns the same result as that query."""

import pytest

from tests.support.compare import assert_rows_equal, run_sql
from tests.support.runs import run_all
from tests.support.tables import read_rows
from wardledger.definitions import load_sql_definition, list_sql_files
from wardledger.hospital import DIAGNOSIS, SERVICE_DETAILS, STAFFS, VISITS
from wardledger.jobs import JOBS

SQL_DEFINED_JOBS = sorted(JOBS.keys() & list_sql_files())
SURROGATE_KEY_JOBS = {
    "load_staffs": STAFFS,
    "load_visits": VISITS,
    "load_diagnosis": DIAGNOSIS,
    "load_service_details": SERVICE_DETAILS,
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run each job that has a SQL definition and collect its dtypes and rows."""

    def run_job(name: str) -> tuple[list, list]:
        result_df = JOBS[name](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    return run_all(run_job, SQL_DEFINED_JOBS)


@pytest.mark.parametrize(
    "name", [name for name in SQL_DEFINED_JOBS if name not in SURROGATE_KEY_JOBS]
)
def test_job_matches_sql_definition(results, data_dir, name):
    dtypes, rows = results[name].result()
    expected_dtypes, expected_rows = run_sql(data_dir, load_sql_definition(name))
    assert dtypes == expected_dtypes
    assert_rows_equal(rows, expected_rows)


@pytest.mark.parametrize("name", SURROGATE_KEY_JOBS)
def test_load_matches_sql_definition_and_continues_surrogate_key_sequence(
    results, data_dir, name
):
    table, (dtypes, rows) = SURROGATE_KEY_JOBS[name], results[name].result()
    expected_dtypes, expected_rows = run_sql(data_dir, load_sql_definition(name))
    assert dtypes == [(table.key, "bigint"), *expected_dtypes]
    assert_rows_equal([row[1:] for row in rows], expected_rows)

    next_id = (
        max((row[table.key] for row in read_rows(data_dir, table.name)), default=0) + 1
    )
    assert sorted(row[0] for row in rows) == list(range(next_id, next_id + len(rows)))
