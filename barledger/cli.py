"""CLI entry point. Each function in `commands` is a subcommand, and its parameters are options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from barledger import commands
from barledger.errors import LoadError
from barledger.named_queries import named_queries
from barledger.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if validation fails, so that a scheduler can detect it."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in named_queries().items():
            print(f"{name:30} {_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barledger").setLevel(logging.INFO)
    try:
        command(build_session(f"barledger {command.__name__}"), **options)
    except (LoadError, ValueError) as error:
        print(f"barledger: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barledger", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in commands.ALL_COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(command), description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _session, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                type=int if parameter.annotation in (int, int | None) else str,
                nargs="+" if parameter.annotation == Sequence[str] else None,
            )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
