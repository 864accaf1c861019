"""Command-line interface. ``paytide COMMAND --help`` describes each job and its options."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from paytide.cli import jobs, models, privacy, reports, streams
from paytide.cli.options import OPTIONS, Command, Invocation

COMMANDS = [
    member
    for module in (reports, streams, jobs, privacy, models)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="paytide", description="Run a Paytide job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
        for option in command.optional:
            subparser.add_argument(option, **OPTIONS[option] | {"required": False})
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paytide").setLevel(logging.INFO)
    try:
        args.run(Invocation(args))
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"paytide: {error}") from error
