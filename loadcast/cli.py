"""Command-line interface: ``python -m loadcast JOB FOLDER [options]``, with one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from loadcast.functions.months import MonthRange
from loadcast.jobs import Job, all_jobs
from loadcast.session import build_session

# Maps a parameter's type annotation to the argparse arguments used to parse it.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SS"},
    MonthRange: {"type": MonthRange.parse, "metavar": "YYYY-MM:YYYY-MM"},
    Sequence[int]: {"type": int, "nargs": "+"},
}

# Help text for shared parameters. Job-specific parameters are documented in the job's docstring.
_HELP = {
    "output": "the folder to publish to, which may be the one that is read; without it nothing is kept",
    "run_time": "the moment that counts as now",
    "calendar": "the first and last month that can be forecast",
    "full": "cover every campaign, flagged or not",
    "inbox": "the folder in which files arrive; without it, the files of the stored table are taken",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="loadcast", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument("folder", help="the folder to read")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        # Require an explicit run time so that scheduled runs never fall back on the library default.
        required = (
            parameter.default is parameter.empty or parameter.annotation is datetime
        )
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=argparse.SUPPRESS,
            help=_HELP.get(parameter.name),
            **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
        )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to all jobs in the library."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadcast").setLevel(logging.INFO)
    result = jobs[name](build_session(f"loadcast {name}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
