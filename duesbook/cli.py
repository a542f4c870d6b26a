"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from duesbook.catalog import JOBS_BY_TOPIC, Job
from duesbook.period import PERIODS
from duesbook.session import build_session
from duesbook.sources import formats
from duesbook.sources.store import MissingResultError
from duesbook.sources.tables import Sources

JobsByTopic = Mapping[str, Mapping[str, Job]]

_ARG_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}

# Help text for common options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "year": "the report year (default: %(default)s)",
    "store_dir": "where results are kept between jobs (default: a new scratch folder)",
    "run_day": "ignore the lines entered after this day (default: 22 May)",
    "cutoff": "the last day on which a payment counts (default: the period's last)",
    "files_per_batch": "how many new files a batch takes at most (default: %(default)s)",
}


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job parameter of a parseable type; the others keep their defaults."""
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        arg_type = hints[name]
        origin = get_origin(hints[name])
        if origin in (UnionType, Sequence):
            arg_type = get_args(arg_type)[0]
        if arg_type in _ARG_PARSERS:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_ARG_PARSERS[arg_type],
                nargs="+" if origin is Sequence else None,
                choices=PERIODS if name == "period" else None,
                default=parameter.default,
                help=_OPTION_HELP.get(name, "default: %(default)s"),
            )


def build_parser(topics: JobsByTopic = JOBS_BY_TOPIC) -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="duesbook", description="Membership remittances on Spark"
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    commands.add_parser("list", help="describe all jobs")
    for name, job in ChainMap(*topics.values()).items():
        command = commands.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("data_dir", help="the folder that holds the source tables")
        _add_job_options(command, job)
        command.add_argument(
            "--source",
            action="append",
            default=[],
            metavar="TABLE=KIND:PLACE",
            help="take a table from elsewhere, as partners=table:erp.people or products=csv:/dump",
        )
        command.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        command.add_argument(
            "--show", type=int, default=40, help="rows to show without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, topics: JobsByTopic = JOBS_BY_TOPIC
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(topics).parse_args(argv))
    name = options.pop("job")
    if name == "list":
        for topic, jobs in topics.items():
            print(
                topic,
                *(f"  {name:34}{_get_job_summary(job)}" for name, job in jobs.items()),
                sep="\n",
            )
        return

    logging.basicConfig(format="duesbook: %(message)s")
    logging.getLogger("duesbook").setLevel(logging.INFO)
    output, file_format, num_rows = (
        options.pop(key) for key in ("output", "format", "show")
    )
    job = ChainMap(*topics.values())[name]
    overrides = dict(source.partition("=")[::2] for source in options.pop("source"))
    try:
        result = job(
            build_session(), Sources(options.pop("data_dir"), **overrides), **options
        )
    except (ValueError, MissingResultError) as error:
        raise SystemExit(f"duesbook: {error}") from error
    if output:
        formats.build_writer(result, file_format).save(output)
    else:
        result.show(num_rows, truncate=40)
