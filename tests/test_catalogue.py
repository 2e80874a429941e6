"""Check that the job catalogue in the documentation matches the job definitions."""

import inspect
from pathlib import Path

import pytest

from hearthplan.jobs import discover_jobs

CATALOGUE = (
    (Path(__file__).parents[1] / "docs" / "jobs.md")
    .read_text(encoding="utf-8")
    .splitlines()
)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", discover_jobs())
def test_catalogue_lists_job_with_summary_and_columns(job, result):
    summary = inspect.getdoc(discover_jobs()[job]).splitlines()[0]
    assert f"| `{job}` | {summary} | {', '.join(result.column_names)} |" in CATALOGUE
