"""Run a query, job or stream on a folder of landed tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from cityflow.errors import DataError
from cityflow.plans.catalog import get_all_queries
from cityflow.session import build_session


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` options for a parameter's type annotation."""
    if get_origin(annotation) is Collection:
        return {"nargs": "*"}
    arg_type = (get_args(annotation) or [annotation])[0]
    return {"type": date.fromisoformat if arg_type is date else arg_type}


def _add_command(subparsers: Any, name: str, query: Callable) -> None:
    """Register a subcommand with options derived from the query's signature."""
    description = inspect.getdoc(query)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(query=query)
    subparser.add_argument("data_dir", help="the folder of the landed tables")
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option, default=parameter.default, **_argparse_options(parameter.annotation)
        )
    subparser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    subparser.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="the format of --output",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query."""
    parser = argparse.ArgumentParser(prog="cityflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_all_queries().items():
        _add_command(subparsers, name, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. On a `DataError`, print the message and exit with status 1."""
    options = vars(build_parser().parse_args(argv))
    query, output, file_format = (
        options.pop(name) for name in ("query", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = query(build_session(), **options)
    except DataError as error:
        sys.exit("\n".join([f"cityflow: {error}", *getattr(error, "__notes__", [])]))
    if output:
        result.write.format(file_format).save(output)
    else:
        result.show()
