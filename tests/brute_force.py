"""Pure Python reference implementations of the time series steps, slow but easy to verify."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

from sensorlake.schemas import HORIZON, WINDOW


def group_by(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def drop_nulls(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        row for row in rows if all(row.get(column) is not None for column in columns)
    ]


def build_city_series(readings: list[dict]) -> dict[str, list[dict]]:
    """Group timestamped rows by city in chronological order, with cities sorted by UTF-8 bytes."""
    valid_rows = drop_nulls(readings, "city_name", "timestamp")
    valid_rows.sort(
        key=lambda row: (row["city_name"].encode(), row["timestamp"], row["row_id"])
    )
    return group_by(valid_rows, lambda row: row["city_name"])


def fill_nulls(rows: list[dict], column: str) -> list[float]:
    """Return a column's values with nulls forward-filled, then backward-filled, defaulting to 0."""
    raw_values = [row.get(column) for row in rows]
    current = next((value for value in raw_values if value is not None), 0)
    result = []
    for value in raw_values:
        current = current if value is None else value
        result.append(float(current))
    return result


def build_aqi_sequences(readings: list[dict]) -> list[dict]:
    """Return all sequences in split order, each with its last input AQI and its targets."""
    sequences = []
    for city, rows in build_city_series(readings).items():
        aqi = fill_nulls(rows, "aqi")
        for seq_no in range(1, len(rows) - WINDOW - HORIZON + 1):
            last_aqi, *targets = aqi[
                seq_no + WINDOW - 2 : seq_no + WINDOW + HORIZON - 1
            ]
            sequences.append(
                {"key": (city, seq_no), "last": last_aqi, "targets": targets}
            )
    return sequences
