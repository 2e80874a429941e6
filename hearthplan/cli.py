"""Command line: list the jobs, describe one, or run one and show or save its result."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from hearthplan.jobs import discover_jobs
from hearthplan.session import build_session
from hearthplan.sources.scratch import temporary_scratch
from hearthplan.sources.tables import Inputs


def _parse_value(text: str, annotation: Any) -> Any:
    """Parse a command-line value as the annotated type. Lists are comma-separated; mappings use ``old:new`` pairs."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _parse_value(text, type_args[0])
    if origin is Sequence:
        return tuple(
            _parse_value(part, type_args[0]) for part in text.split(",") if part
        )
    if origin is Mapping:
        return dict(part.split(":", 1) for part in text.split(","))
    if dataclasses.is_dataclass(annotation):
        raise ValueError(
            f"Set one field at a time: {', '.join(get_type_hints(annotation))}"
        )
    if annotation is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"Expected true or false: {text!r}")
        return text.lower() == "true"
    return date.fromisoformat(text) if annotation is date else annotation(text)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and input source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Keyword arguments from settings such as ``share=0.2`` or ``assumptions.rent=20``."""
    parameters = _get_job_parameters(job)
    arguments: dict[str, Any] = {}
    for setting in settings:
        path, _, text = setting.partition("=")
        name, _, field = path.partition(".")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}. It has: {', '.join(parameters) or 'none'}"
            )
        if not field:
            arguments[name] = _parse_value(text, parameters[name].annotation)
            continue
        current_value = arguments.get(name, parameters[name].default)
        field_types = (
            get_type_hints(type(current_value))
            if dataclasses.is_dataclass(current_value)
            else {}
        )
        if field not in field_types:
            raise ValueError(
                f"{name} has no field {field!r}. It has: {', '.join(field_types) or 'none'}"
            )
        arguments[name] = dataclasses.replace(
            current_value, **{field: _parse_value(text, field_types[field])}
        )
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthplan", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job and say what it does")
    describe = commands.add_parser(
        "describe", help="explain one job and show its parameters"
    )
    describe.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="a parameter of the job"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--warehouse",
        help="take the typed table from this output_dir of an earlier job",
    )
    run.add_argument("--table", help="take the typed table from this catalog table")
    run.add_argument("--view", help="let a dashboard job read this scored view")
    run.add_argument(
        "--copy", help="let a dashboard job read the reporting copy in this output_dir"
    )
    run.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = discover_jobs()[options.job]
    if options.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *[
                f"{name}={param.default}"
                for name, param in _get_job_parameters(job).items()
            ],
            sep="\n",
        )
        return

    try:
        arguments = parse_job_arguments(job, options.settings)
    except (ValueError, LookupError) as exc:
        parser.error(str(exc))
    if "output_dir" in _get_job_parameters(job) and not arguments.get("output_dir"):
        parser.error(f"{options.job} writes tables. Say where with output_dir=FOLDER")
    inputs = Inputs(
        options.data, options.warehouse, options.table, options.view, options.copy
    )
    spark = build_session()
    with temporary_scratch(spark):
        result = job(spark, inputs, **arguments)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(truncate=False)
