"""Command-line interface: ``python -m grantlens <job> <input_dir> [options]``.

Each job's options are generated from its function signature, so the two always stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import Any, get_args, get_origin

from grantlens.jobs import JOBS
from grantlens.session import build_session
from grantlens.sources.formats import FORMATS
from grantlens.sources.releases import publish

_DESCRIPTION = "Access reviews and role mining."
# Help text for options shared by multiple jobs.
_SHARED_OPTIONS = {
    "output_dir": "the folder for the job's datasets; without it they last only for this run",
    "file_format": f"the format of those datasets, one of {', '.join(FORMATS)}",
    "replace": "publish even if the output folder is not empty",
    "as_of": "the day of the review",
    "dormant_days": "the days without use that make access dormant",
    "exempt_owners": "the departments whose applications movers may keep",
    "role_threshold": "the share of a group that must hold a name for it to join the role",
    "every": "keep running and look for new files this often, such as '10 minutes'",
    "batch_bytes": "the most input of one feed in one micro-batch",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    description: str = _DESCRIPTION,
) -> None:
    """Run one job, optionally save its result, and show its first rows."""
    parser = build_parser(jobs, description)
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grantlens").setLevel(logging.INFO)
    job_name = options["job"]
    try:
        job_kwargs = _resolve_job_arguments(jobs[job_name], options)
        result_df = jobs[job_name](build_session(), options["input_dir"], **job_kwargs)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.exit(1, f"grantlens {job_name}: {exc}\n")
    if options["save_to"]:
        result_df = publish(
            {job_name: result_df}, options["save_to"], options["save_as"]
        )[job_name]
    result_df.show(options["show"], truncate=60)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("grantlens", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        for param in _get_job_parameters(job):
            if is_dataclass(param.default):
                for field in fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--save-to", help="publish the returned rows in this folder"
        )
        subparser.add_argument(
            "--save-as", choices=FORMATS, default="parquet", help="their format"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    option_type = (get_args(annotation) or [annotation])[0]
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": default,
            "help": f"{_SHARED_OPTIONS.get(name, '')} (default: %(default)s)",
        }
    if option_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = date.fromisoformat if option_type is date else option_type
    if get_origin(annotation) is tuple:
        kwargs["nargs"] = "*"
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _resolve_job_arguments(job: Callable, options: dict[str, Any]) -> dict[str, Any]:
    def resolve_value(name: str, default: Any = None) -> Any:
        if is_dataclass(default):
            return type(default)(
                **{field.name: resolve_value(field.name) for field in fields(default)}
            )
        return (
            tuple(options[name]) if isinstance(options[name], list) else options[name]
        )

    return {
        param.name: resolve_value(param.name, param.default)
        for param in _get_job_parameters(job)
    }
