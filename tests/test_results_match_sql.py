"""Compare every job that has an exact result with its reference SQL query run in DuckDB."""

import pytest

from obsync.audits import expected_sql as audits_sql
from obsync.cli import find_jobs
from obsync.models import expected_sql as models_sql
from obsync.plans import expected_sql as plans_sql
from obsync.session import map_concurrently
from obsync.streaming import expected_sql as streaming_sql
from tests.support import assert_same_rows, run_sql

JOBS = find_jobs()
EXPECTED = {
    name: getattr(module, name.upper())
    for module in (plans_sql, audits_sql, models_sql, streaming_sql)
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, sample_dir, awkward_dir, empty_dir, name
):
    results = map_concurrently(
        spark,
        [sample_dir, awkward_dir, empty_dir],
        lambda data_dir: JOBS[name](spark, data_dir).toArrow(),
    )
    assert results[sample_dir].num_rows > 0
    for data_dir, result in results.items():
        assert_same_rows(result, run_sql(data_dir, EXPECTED[name]))
