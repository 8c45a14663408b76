"""Command-line interface. See ``python -m daybook COMMAND --help`` for usage."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daybook.cli.commands import COMMANDS
from daybook.cli.options import OPTIONS, Options, UsageError, option_to_flag
from daybook.session import build_session

log = logging.getLogger("daybook")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="daybook", description="Load and report on contact-centre data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, required, optional in COMMANDS:
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*required, *optional):
            subparser.add_argument(
                option_to_flag(option), required=option in required, **OPTIONS[option]
            )
    return parser
