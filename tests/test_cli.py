"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from hearthplan import Assumptions, Scope, cli
from hearthplan.analysis.dashboard import FilterSelection
from hearthplan.jobs import discover_jobs


def test_list_prints_every_job_with_summary(capsys):
    cli.main(["list"])
    job_summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_summaries) == list(discover_jobs())
    assert all(summary.endswith(".") for summary in job_summaries.values())


def test_describe_prints_job_defaults(capsys):
    cli.main(["describe", "worksite_clusters"])
    assert capsys.readouterr().out.endswith("\nreach_m=150.0\n")


def test_every_job_requires_only_spark_and_data_dir():
    for job in discover_jobs().values():
        assert list(inspect.signature(job).bind("session", "folder").arguments) == [
            "spark",
            "data_dir",
        ]


@pytest.mark.parametrize(
    ("job", "settings", "arguments"),
    [
        (
            "extract_to_priority_table",
            ["assumptions.rent=20", "assumptions.price=0.2", "scope.departments=02,2A"],
            {
                "assumptions": Assumptions(rent=20, price=0.2),
                "scope": Scope(departments=("02", "2A")),
            },
        ),
        ("insert_clean_rows", ["strict=false"], {"strict": False}),
        ("load_typed_table", ["output_dir=out"], {"output_dir": "out"}),
        ("letting_ban_exposure", ["days=2030-06-01"], {"days": (date(2030, 6, 1),)}),
        (
            "sliced_priority_table",
            ["selection.departments="],
            {"selection": FilterSelection(labels=("G",))},
        ),
        (
            "prune_extract_columns",
            ["renames=classe:etiquette_dpe"],
            {"renames": {"classe": "etiquette_dpe"}},
        ),
    ],
)
def test_parses_settings_into_typed_arguments(job, settings, arguments):
    assert cli.parse_job_arguments(discover_jobs()[job], settings) == arguments


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "load_typed_table", "--data", "unread"])
    assert "output_dir=" in capsys.readouterr().err


def test_csv_to_dashboard_kpi_end_to_end(spark, tmp_path, capsys):
    header = (
        "numero_dpe;etiquette_dpe;surface_habitable_logement;conso_5_usages_par_m2_ep"
    )
    (tmp_path / "extract.csv").write_text(
        f"{header}\na;F;45,5;400\na;F;99;400\nb;G;50;450\n"
    )
    data_args = ["--data", str(tmp_path)]
    output_dir = f"{tmp_path}/out"
    cli.main(
        [
            "run",
            "load_delivered_files",
            f"files={tmp_path}/*.csv",
            f"output_dir={output_dir}",
            *data_args,
        ]
    )
    cli.main(
        [
            "run",
            "kpi_total_budget",
            "selection.labels=F",
            *data_args,
            "--warehouse",
            output_dir,
        ]
    )
    assert "|22750.0" in capsys.readouterr().out
