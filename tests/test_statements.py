"""Test every job that has a single correct result against its reference SQL."""

import pytest

from hearthplan.jobs import discover_jobs
from tests.support import assert_same_rows, run_sql, get_reference_sql

REFERENCE_SQL_BY_JOB = {
    name: get_reference_sql(job)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
}


@pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(job, result, data_dir):
    assert_same_rows(result, run_sql(REFERENCE_SQL_BY_JOB[job], data_dir))


@pytest.mark.parametrize("tables", ["supplied", "odd"])
@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        ("extract_to_priority_table", "gain_rank", False),
        ("priority_table_by_gain", "gain_rank", False),
        ("sliced_priority_table", "gain_rank", False),
        ("priority_table_by_score", "score_rank", False),
        ("count_by_commune", "count_rank", False),
        ("communes_by_count", "nombre_logements", True),
    ],
)
def test_ranked_results_are_sorted(result, column, descending):
    actual = result[column].to_pylist()
    assert len(actual) > 1
    assert actual == sorted(actual, reverse=descending)
