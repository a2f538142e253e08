"""The command line: `consolidate` CSV extracts, `run` any job on tables, or `list` the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession

from chartfold.catalogue import all_jobs
from chartfold.plans.core.runs import Run
from chartfold.session import get_or_create_session
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sinks.publication import SAMPLE
from chartfold.sinks.tables import store_table
from chartfold.sources.published import read_document_lines

_COMMON_PARAMETERS = ("output_dir", "settings")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder for the outputs")
    for setting in fields(Settings):
        converter = date.fromisoformat if setting.type is date else setting.type
        common.add_argument(f"--{setting.name.replace('_', '-')}", type=converter)

    parser = argparse.ArgumentParser(prog="chartfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    consolidate_parser = subparsers.add_parser(
        "consolidate",
        parents=[common],
        help="publish the documents of four CSV extracts",
    )
    consolidate_parser.add_argument(
        "--input", required=True, help="folder of the CSV extracts"
    )
    consolidate_parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="promise that no cell holds a line break, so that large files can be split",
    )
    consolidate_parser.add_argument(
        "--preview", action="store_true", help="print the sample"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a job on Parquet tables"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the Parquet tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as `list` shows them; commas separate several values",
    )
    subparsers.add_parser("list", help="describe the jobs")
    return parser


def _settings(arguments: argparse.Namespace, defaults: Settings) -> Settings:
    overrides = {
        setting.name: getattr(arguments, setting.name) for setting in fields(Settings)
    }
    return replace(defaults, **{k: v for k, v in overrides.items() if v is not None})


def _consolidate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _settings(arguments, Settings())
    run = Run(
        spark, arguments.input, arguments.output, settings, not arguments.no_line_breaks
    )
    document_count = run.finish()
    if arguments.preview:
        sample_df = read_document_lines(spark, run.publication.path(SAMPLE))
        sample_df.show(settings.sample_size, truncate=False)
    print(f"{document_count} documents in {arguments.output}")


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the job-specific parameters and their default values."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    return {
        p.name: p.default for p in optional_params if p.name not in _COMMON_PARAMETERS
    }


def _cast_to_default_type(default: object, text: str) -> object:
    """Parse a command-line string into the same type as `default`."""
    if isinstance(default, tuple):
        return tuple(
            _cast_to_default_type(default[0], part) for part in text.split(",")
        )
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    common = zip(
        _COMMON_PARAMETERS, (arguments.output, _settings(arguments, SNAPSHOT_SETTINGS))
    )
    options = {
        name: value
        for name, value in common
        if name in inspect.signature(job).parameters
    }
    defaults = _get_job_parameters(job)
    for name, _, raw_value in (
        assignment.partition("=") for assignment in arguments.set
    ):
        if name not in defaults:
            raise SystemExit(f"{arguments.job} has no parameter {name}.")
        options[name] = _cast_to_default_type(defaults[name], raw_value)
    path = f"{arguments.output}/result"
    result_df = store_table(job(spark, arguments.tables, **options), path)
    print(f"{result_df.count()} rows in {path}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
            for parameter, default in _get_job_parameters(job).items():
                values = default if isinstance(default, tuple) else [default]
                print(f"    --set {parameter}={','.join(map(str, values))}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartfold").setLevel(logging.INFO)
    command = _consolidate if arguments.command == "consolidate" else _run_job
    command(get_or_create_session(), arguments)
