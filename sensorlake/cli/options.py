"""Subcommand registration and shared CLI option types.

A command takes the SparkSession followed by its options, each annotated with a type and help text.
"""

import inspect
import re
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import Annotated, get_args

from sensorlake.jobs.retention import RETAINED_STORES

_RETAINED_STORE_NAMES = ", ".join(RETAINED_STORES)

RootDir = Annotated[str, "folder that holds a deployment's stores, each under its name"]
LogUri = Annotated[str, "address of the message log"]
Topic = Annotated[str, "the topic to use"]
FromEarliest = Annotated[
    bool, "begin a new stream at Kafka's oldest messages, not its newest"
]
LakePath = Annotated[str, "folder of the lake"]
Since = Annotated[date | None, "take only the readings polled from this UTC day on"]
TargetUri = Annotated[str, "address of the table to write"]
TablePath = Annotated[str, "folder of the table"]
ServingUri = Annotated[str, "address of the serving table"]
LatestReadingsUri = Annotated[str, "address of the realtime readings table"]
HourlyMetricsUri = Annotated[str, "address of the hourly metrics table"]
ForecastsUri = Annotated[str, "address of the forecast table"]
ModelPath = Annotated[str, "folder of the saved model and scaler"]
OutputDir = Annotated[str, "folder to write to"]
QuarantinePath = Annotated[
    str, "folder of the table that records what was set aside, and why"
]
CheckpointDir = Annotated[str, "folder in which the stream records its progress"]
TriggerInterval = Annotated[str, "time between batches, such as '30 seconds'"]
RunOnce = Annotated[bool, "work off what is waiting, then stop"]
RetentionSpecs = Annotated[
    list | None,
    f"STORE=PERIOD, such as lake=90d or latest_readings=24h, of: {_RETAINED_STORE_NAMES}",
]

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def add_command(
    add_parser: Callable[..., ArgumentParser], command: Callable[..., None]
) -> None:
    """Register ``command`` as a subcommand; parameters without a default become required options."""
    docstring = inspect.getdoc(command)
    parser = add_parser(
        _to_kebab_case(command.__name__),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **_build_argument_kwargs(parameter)
        )


def parse_retention_periods(specs: list[str] | None) -> dict[str, timedelta]:
    """Parse a ``RetentionSpecs`` option into a mapping of store name to retention period."""
    periods = {}
    for spec in specs or []:
        match = re.fullmatch(r"(\w+)=(\d+)([dh])", spec)
        if not match or match[1] not in RETAINED_STORES:
            raise ValueError(
                f"{spec!r} is not STORE=PERIOD, such as lake=90d, of: {_RETAINED_STORE_NAMES}"
            )
        periods[match[1]] = timedelta(
            hours=int(match[2]) * (24 if match[3] == "d" else 1)
        )
    return periods


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    declared_type, help_text = get_args(parameter.annotation)
    base_type = (get_args(declared_type) or [declared_type])[0]
    if base_type is bool:
        return {"action": "store_true", "help": help_text}
    if base_type is list:
        return {"nargs": "+", "help": help_text}
    type_parser = _TYPE_PARSERS.get(base_type, base_type)
    if parameter.default is parameter.empty:
        return {"type": type_parser, "required": True, "help": help_text}
    full_help = (
        help_text
        if parameter.default in (None, "")
        else f"{help_text} (default: %(default)s)"
    )
    return {"type": type_parser, "default": parameter.default, "help": full_help}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
