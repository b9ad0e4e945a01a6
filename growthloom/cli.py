"""Run a job on files, or a ready-made analysis on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthloom.catalogue import ANALYSES, JOBS
from growthloom.session import build_session

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    if command == "list":
        for name, analysis in ANALYSES.items():
            print(f"{name:32}{_get_doc_summary(analysis)}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("growthloom").setLevel(logging.INFO)
    spark = build_session(f"growthloom {command}", settings=spark_conf)
    if command == "analyse":
        result = _run_analysis(spark, **options)
    else:
        job = JOBS[command]
        result = job(spark, **_build_job_arguments(job, options))
    result.show(MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing job parameters and config fields as options."""
    parser = argparse.ArgumentParser(prog="growthloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a session setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made analyses.")
    analyse_parser = subparsers.add_parser(
        "analyse", help="Run a ready-made analysis on a folder of Parquet tables."
    )
    analyse_parser.add_argument("name", choices=ANALYSES, metavar="NAME")
    analyse_parser.add_argument("--data-dir", required=True)
    analyse_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )

    for name, job in JOBS.items():
        summary = _get_doc_summary(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter, default in _get_parameter_defaults(job).items():
            group, fields = job_parser, {parameter: default}
            if is_dataclass(default):
                group = job_parser.add_argument_group(
                    f"{parameter} settings", inspect.getdoc(default)
                )
                fields = asdict(default)
            for field, value in fields.items():
                group.add_argument(
                    f"--{field.replace('_', '-')}", **_get_argparse_kwargs(value)
                )
    return parser


def _run_analysis(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    result = ANALYSES[name](spark, data_dir)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    """Return a job's parameter defaults, excluding the leading SparkSession parameter."""
    _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _get_argparse_kwargs(default: object) -> dict[str, object]:
    if default is inspect.Parameter.empty:
        return {"required": True}
    base_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {**base_kwargs, "nargs": "+"}
    if isinstance(default, date):
        return {**base_kwargs, "type": date.fromisoformat}
    return base_kwargs if default is None else {**base_kwargs, "type": type(default)}


def _build_job_arguments(
    job: Callable, options: dict[str, object]
) -> dict[str, object]:
    """Build a job's keyword arguments from CLI options, grouping config fields into their dataclasses."""
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    arguments = {}
    for parameter, default in _get_parameter_defaults(job).items():
        if is_dataclass(default):
            arguments[parameter] = replace(
                default, **{field: values[field] for field in asdict(default)}
            )
        else:
            arguments[parameter] = values[parameter]
    return arguments
