"""Run a job from a shell or a scheduler: ``python -m firmatlas <job> --source <folder> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from firmatlas.jobs import find_jobs
from firmatlas.session import build_session

# Parameters that take Python objects are not exposed as CLI options.
_OBJECT_ANNOTATIONS = ("StatusOf", "Opener", "Retries", "Dataset")
_STRING_ANNOTATIONS = ("str", "int | str", "Parameter")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option per job parameter. Strings are passed as is; numbers and lists are parsed as JSON."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if not any(
            type_name in parameter.annotation for type_name in _OBJECT_ANNOTATIONS
        ):
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    str
                    if parameter.annotation.startswith(_STRING_ANNOTATIONS)
                    else json.loads
                ),
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                ),
            )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmatlas", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in find_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if a load or fetch reports a failed or unavailable archive."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmatlas").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(50, truncate=60)
    return int(
        "status" in result.columns
        and not result.filter("status IN ('failed', 'unavailable')").isEmpty()
    )
