"""Command-line interface with one subcommand per job."""

import argparse
import logging
import signal
import sys
from collections.abc import Sequence

from sensorlake.cli import batch, forecasts, reports, streams, upkeep
from sensorlake.cli.options import add_command
from sensorlake.reporting import LOG
from sensorlake.session import build_session
from sensorlake.sources import addresses


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorlake",
        description="Air-quality telemetry on Spark.",
        epilog=addresses.ADDRESS_HELP,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module in (streams, batch, forecasts, upkeep, reports):
        for command in module.COMMANDS:
            add_command(subparsers.add_parser, command)
    return parser


def run_command(argv: Sequence[str]) -> None:
    """Parse ``argv`` and run the selected subcommand in the current process."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    command(build_session(), **options)


def main() -> None:
    """Run the CLI, logging reports to stdout and stopping streams cleanly on SIGTERM."""
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    LOG.setLevel(logging.INFO)
    signal.signal(signal.SIGTERM, lambda signum, _frame: sys.exit(128 + signum))
    run_command(sys.argv[1:])
