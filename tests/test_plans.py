"""Test the main jobs' physical plans for predicate pushdown, column pruning and shuffles."""

import re

import pytest

from hearthplan.jobs import discover_jobs
from tests.support import physical_plan


@pytest.fixture
def plan(spark, folders, job):
    return physical_plan(discover_jobs()[job](spark, folders["supplied"]))


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("convert_to_typed", 0),
        ("publish_priority_view", 0),
        ("rank_dwellings", 0),
        ("location_audit", 0),
        ("deduplicate_by_key", 1),
        ("count_by_label", 1),
        ("priority_table", 1),
        ("check_text_lengths", 1),
        ("letting_ban_exposure", 1),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(plan, shuffles):
    assert extract_plan_operators(plan).count("Exchange") == shuffles
    assert len(re.findall(r"Location: .*dpe_\w+\.parquet", plan)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        " ".join(extract_plan_operators(plan)),
    )


@pytest.mark.parametrize("job", ["deduplicate_by_key", "top_dwellings_per_commune"])
def test_window_group_limit_runs_before_shuffle(plan):
    assert extract_plan_operators(plan).index(
        "WindowGroupLimit"
    ) < extract_plan_operators(plan).index("Exchange")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("filter_extract_scope", "In(etiquette_dpe, [F,G])"),
        ("slice_by_department", "In(code_departement_ban, [75,92,93])"),
        ("publish_priority_view", "GreaterThan(surface_habitable_logement,0.0)"),
    ],
)
def test_filters_are_pushed_down(plan, pushed):
    assert pushed in re.search("PushedFilters: .*", plan).group()


@pytest.mark.parametrize(
    ("job", "columns"),
    [("count_by_label", 1), ("kpi_rental_gain", 2), ("priority_table", 5)],
)
def test_unused_columns_are_pruned(plan, columns):
    assert re.search("ReadSchema: struct<(.*)>", plan).group(1).count(":") == columns
