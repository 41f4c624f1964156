"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import types
import typing
from collections.abc import Sequence

from rollbook.jobs import JOBS
from rollbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print the first rows of its result or write the full result to Parquet."""
    arguments = vars(_build_parser().parse_args(argv))
    job, master, output = (arguments.pop(name) for name in ("job", "master", "output"))
    result = JOBS[job](build_session(master), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with the delivered tables and feeds"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless the launcher sets one"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argument_options(parameter.annotation),
            )
    return parser


def _get_argument_options(annotation: type) -> dict:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = (typing.get_args(annotation) or [annotation])[0]
    if typing.get_origin(annotation) is Sequence:
        return {"type": value_type, "nargs": "+"}
    if types.NoneType not in typing.get_args(annotation):
        return {"type": value_type}
    if typing.get_origin(value_type) is Sequence:
        return _get_argument_options(value_type)

    def parse_optional(text: str) -> object:
        return None if text == "none" else value_type(text)

    return {"type": parse_optional}
