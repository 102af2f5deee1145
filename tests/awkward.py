"""Small versions of all datasets with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed JSON and CSV.
"""

import csv
import io
import json
from collections.abc import Iterator
from datetime import timedelta, timezone
from random import Random

from sensorlake.schemas import FEATURES, MEASURES, SENSOR_KEYS, SERVING, TOPICS
from tests.building import START, time_at, make_message, reading, make_response

# The last two names sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
CITIES = [
    "Marrowgate",
    "marrowgate",
    "0417",
    " padded ",
    'a "b", c/d=e%2F\\',
    "Ülvenbrück",
    "",
    "～",
    "\U0001f32b",
]
INVALID_TIMESTAMPS = [None, "", "n/a", "0417", "10:00", "2025-13-41T27:61:00"]
REPLACEMENT_JSON_VALUES = [
    None,
    "",
    '"x"',
    True,
    7,
    1.5,
    10**30,
    [],
    [1, {"v": 9}],
    {},
    {"name": [1], "aqi": 3},
]


def iter_json_mutations(payload: dict | list) -> Iterator[tuple[tuple, dict | list]]:
    """Yield (key path, mutated copy) for each of ``REPLACEMENT_JSON_VALUES`` at each path in ``payload``."""
    for key in payload if isinstance(payload, dict) else range(len(payload)):
        replacements = [((), value) for value in REPLACEMENT_JSON_VALUES]
        if isinstance(payload[key], dict | list):
            replacements += iter_json_mutations(payload[key])
        for subpath, replacement in replacements:
            mutated = payload.copy()
            mutated[key] = replacement
            yield (key, *subpath), mutated


def generate_edge_case_datasets() -> dict[str, list[dict]]:
    rng = Random(7)
    serving_rows = _generate_serving_readings(rng)
    return {
        "cities": _generate_cities(),
        "stations": _generate_stations(rng),
        "feed_responses": _generate_feed_responses(rng),
        "message_log": _generate_message_log(rng),
        "lake_readings": _generate_lake_readings(rng),
        "serving_readings": serving_rows,
        "export_lines": _generate_export_lines(rng, serving_rows[:120]),
        "window_files": _generate_window_files(rng),
        "issued_forecasts": _generate_issued_forecasts(rng),
        "scorer_runs": _generate_scorer_runs(rng),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases or [None]) if rng.random() < 0.12 else default


def _random_city(rng: Random) -> str:
    return rng.choices(CITIES, [30, 8, 8, 8, 8, 8, 6, 2, 1])[0]


def _random_poll_time(rng: Random, hours: int):
    """Return a random poll time; half fall exactly on the hour and a quarter one microsecond before it."""
    offset_micros = rng.choice([0, 0, 1_800_000_123, 3_599_999_999])
    return time_at(rng.randrange(hours)) + timedelta(microseconds=offset_micros)


def _generate_cities() -> list[dict]:
    bounds = [
        "0,0,4,4",
        "6, 5 , 2,-1.5",
        "-90,-180,90,180",
        "1,2,3",
        None,
        "a,b,c,d",
        "1,1,1,1",
    ]
    names = [*CITIES[:6], "Unpolled"]
    return [{"city_name": name, "bounds": bbox} for name, bbox in zip(names, bounds)]


def _generate_stations(rng: Random) -> list[dict]:
    degrees = [None, 0.0, 1.0, 2.0, 4.0, 4.0001, -1.5, 5.0, 90.0, 95.0, -180.0]
    return [
        {
            "uid": uid,
            "station_name": _maybe_edge_case(rng, f"s{uid % 9}"),
            "lat": lat,
            "lon": lon,
        }
        for uid, (lat, lon) in enumerate(
            (lat, lon) for lat in degrees for lon in degrees
        )
    ]


def _generate_serving_readings(rng: Random) -> list[dict]:
    rows = [_generate_serving_row(rng) for _ in range(1200)]
    rows += [{}] * 3 + rng.choices(rows, k=60) + [rows[0]] * 40
    rng.shuffle(rows)
    return [row | {"row_id": 7 * i - 50} for i, row in enumerate(rows)]


def _generate_serving_row(rng: Random) -> dict:
    city = _random_city(rng)
    poll_time = _random_poll_time(rng, 80)
    idx = rng.randrange(12)
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -300])))
    measured_at = poll_time.replace(
        minute=0, second=0, microsecond=0, tzinfo=timezone.utc
    )
    local_time = measured_at.astimezone(tz)
    aqi = _maybe_edge_case(rng, rng.randrange(95, 106), None, 49, 999)
    station_url = f"page/{idx // 4}/{idx % 4 + rng.randrange(2)}"
    measures = {
        name: _maybe_edge_case(rng, rng.randrange(900) / 10, None, -99.0)
        for name in MEASURES
    }
    return {
        "fetch_timestamp": poll_time.isoformat(),
        "city_name": _maybe_edge_case(rng, city),
        "idx": _maybe_edge_case(rng, idx),
        "aqi": None if city == "0417" else aqi,
        "dominant_pollutant": rng.choice(["pm25", "o3", "O3", "", None]),
        "station_name": _maybe_edge_case(rng, f"s{idx % 9}", None, "", 'new, "name"'),
        "latitude": _maybe_edge_case(rng, 1.0, None, 2.0),
        "longitude": 3.0,
        "station_url": _maybe_edge_case(rng, station_url, None, ""),
        "measurement_time": _maybe_edge_case(
            rng, f"{local_time:%Y-%m-%d %H:%M:%S}", None, "soon"
        ),
        "measurement_time_iso": _maybe_edge_case(
            rng, local_time.isoformat(), *INVALID_TIMESTAMPS
        ),
        **measures,
        "pressure": _maybe_edge_case(rng, 1013.1),
        "so2": None,
        "timestamp": _maybe_edge_case(rng, poll_time),
    }


def _generate_nested_reading(rng: Random, hours: int) -> dict:
    idx = rng.randrange(8)
    sensors = rng.sample([*SENSOR_KEYS.values(), "dew", "PM25"], rng.randrange(9))
    agencies = rng.choices(["North", "north", "South", None], k=rng.randrange(4))
    nested_reading = reading(
        _maybe_edge_case(rng, _random_city(rng)),
        _maybe_edge_case(rng, f"s{idx % 6}", None, ""),
        _maybe_edge_case(rng, _random_poll_time(rng, hours), *INVALID_TIMESTAMPS),
        idx=_maybe_edge_case(rng, idx, None, 2**40),
        aqi=_maybe_edge_case(rng, rng.choice([-3, 0, 49, 50, 99, 100, 180])),
        iaqi=_maybe_edge_case(
            rng, {key: {"v": _maybe_edge_case(rng, rng.random())} for key in sensors}
        ),
        attributions=_maybe_edge_case(
            rng, [{"name": name, "url": "u"} for name in agencies]
        ),
    )
    nested_reading["city"]["geo"] = _maybe_edge_case(rng, [1.5, 2.5], None, [], [1.5])
    return nested_reading


def _generate_daily_forecast(rng: Random) -> dict:
    def generate_entry() -> dict:
        day = _maybe_edge_case(
            rng, f"{time_at(24 * rng.randrange(-1, 3)):%Y-%m-%d}", None, "2025-02-30"
        )
        bounds = {
            key: _maybe_edge_case(rng, rng.randrange(3), None, "7", 1.5)
            for key in ("max", "min")
        }
        return {
            "avg": _maybe_edge_case(rng, rng.randrange(3), None, "7", 1.5),
            "day": day,
            **bounds,
        }

    return {
        name: _maybe_edge_case(rng, [generate_entry() for _ in range(3)], None, 5)
        for name in ("pm25", "o3")
    }


def _generate_lake_readings(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        daily = _maybe_edge_case(
            rng, json.dumps(_generate_daily_forecast(rng)), None, "", "[]", '{"pm25": ['
        )
        forecast = _maybe_edge_case(rng, {"daily": daily}, None, {})
        null_fields = _maybe_edge_case(rng, {}, {"city": None}, {"time": None})
        rows.append(
            _generate_nested_reading(rng, 30) | {"forecast": forecast} | null_fields
        )
    return rows + [{}] * 3 + rng.choices(rows, k=30)


def _generate_raw_payload(rng: Random, hours: int) -> dict:
    """Generate a reading with type mismatches and missing keys that only raw JSON can represent."""
    payload = _generate_nested_reading(rng, hours) | {"unknown": [{"x": 1}]}
    payload["aqi"] = _maybe_edge_case(
        rng, payload["aqi"], "-", "85", 85.5, 85.0, 2**31, [1], ""
    )
    payload["idx"] = _maybe_edge_case(rng, payload["idx"], "7", 1.5)
    payload["time"]["v"] = _maybe_edge_case(rng, 5, 1_700_000_000_000)
    payload["forecast"] = rng.choice([{}, {"daily": _generate_daily_forecast(rng)}])
    if payload["iaqi"]:
        payload["iaqi"]["pm25"] = {"v": _maybe_edge_case(rng, 12, "-", "12", "NaN")}
    payload.pop(_maybe_edge_case(rng, "", *payload), None)
    return payload


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    truncated = text[: rng.randrange(len(text))]
    return _maybe_edge_case(
        rng,
        text,
        None,
        "",
        truncated,
        text[:-1],
        text + "x",
        f"[{text}]",
        "null",
        "<p>",
    )


def _generate_message_log(rng: Random) -> list[dict]:
    rows = []
    for i in range(500):
        hour = i // 125
        raw_payload = _generate_raw_payload(rng, 1 + hour)
        if i % 2:
            raw_payload["fetch_timestamp"] = time_at(
                28 + hour, rng.choice([-70, 0, 10])
            ).isoformat()
        for topic in _maybe_edge_case(
            rng, TOPICS, TOPICS[:1], TOPICS[1:], TOPICS * 2, ["other"]
        ):
            log_metadata = {
                "logged_at": time_at(hour**3, rng.choice([0, 30])),
                "log_partition": i % 3,
            }
            payload = _maybe_corrupt(rng, json.dumps(raw_payload, ensure_ascii=i % 2))
            rows.append(
                make_message(5 + 2 * len(rows), payload, topic=topic, **log_metadata)
            )
    return rows


def _generate_feed_responses(rng: Random) -> list[dict]:
    rows = []
    for i in range(300):
        poll_time = _maybe_edge_case(
            rng, _random_poll_time(rng, 3).isoformat(), "pending"
        )
        payload = _generate_raw_payload(rng, 3) | {
            "fetch_timestamp": poll_time,
            "city_name": _random_city(rng),
        }
        for parent in ("city", "time"):
            if parent in payload:
                payload[parent].pop(_maybe_edge_case(rng, "", *payload[parent]), None)
        row = make_response(
            i, payload | _maybe_edge_case(rng, {}, {"city": None}, {"time": "noon"})
        )
        body = _maybe_edge_case(
            rng, row["body"], '{"status": "OK"}', '{"status": "ok", "data": null}'
        )
        response = {
            "http_status": _maybe_edge_case(rng, 200, None, 503),
            "body": _maybe_corrupt(rng, body),
        }
        rows.append(row | response | {"station_uid": i % 40})
    return rows


def _generate_export_lines(rng: Random, serving_rows: list[dict]) -> list[dict]:
    lines = [",".join(SERVING.names), "," * 21, ",".join(['""'] * 22)]
    for row in serving_rows:
        buffer = io.StringIO()
        invalid_fields = _maybe_edge_case(
            rng, {}, {"aqi": "-"}, {"pm25": "-"}, {"timestamp": "0417"}
        )
        csv.writer(buffer, lineterminator="").writerow(
            map((row | invalid_fields).get, SERVING.names)
        )
        line = buffer.getvalue()
        lines.append(
            _maybe_edge_case(
                rng, line, "", line + ",", line.rpartition(",")[0], line + '"'
            )
        )
    return [
        {
            "line_id": line_no,
            "file_name": "old.csv",
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_window_files(rng: Random) -> list[dict]:
    csv_texts = ["", "\n\r\n", ",".join(FEATURES)]
    for _ in range(60):
        header = rng.sample([*FEATURES, "note", "aqi"], len(FEATURES) + 2)
        header = _maybe_edge_case(
            rng, header, header[3:], [name.upper() for name in header]
        )
        cell_values = _maybe_edge_case(
            rng, ["", "7", "-1.25", "+3"], ["7", "-"], ["1e3"], ["7", " 7"]
        )
        lines = [
            ",".join(
                rng.choices(cell_values, k=_maybe_edge_case(rng, len(header), 2, 20))
            )
            for _ in range(_maybe_edge_case(rng, 24, 23, 25))
        ]
        csv_texts.append(
            rng.choice(["\n", "\r\n", "\n\n"]).join([",".join(header), *lines, ""])
        )
    return [{"file_id": i, "csv_text": text} for i, text in enumerate(csv_texts)]


def _generate_issued_forecasts(rng: Random) -> list[dict]:
    return [
        {
            "id": i * 37 % 301,
            "aqi": rng.choice([-(2**31), 0, 80, 120, 2**31 - 1]),
            "city": _random_city(rng),
            "timestamp": _random_poll_time(rng, 9),
            "created_at": _maybe_edge_case(rng, _random_poll_time(rng, 3)),
        }
        for i in range(300)
    ]


def _generate_scorer_runs(rng: Random) -> list[dict]:
    numbers = [
        "1",
        " 2.5",
        "-2.5\t",
        "+0.49999999999999999",
        "999999999.5",
        "-0.4",
        "007.50",
    ]
    rows = []
    for i in range(120):
        valid = ",".join(rng.choices(numbers, k=6))
        malformed = [
            None,
            "",
            valid + ",",
            valid + ",1",
            "nan" + valid,
            "1e3,1,1,1,1,1",
            "1,2,3,4,5",
        ]
        stdout = rng.choice([valid + "\n", rng.choice(malformed)])
        run = {
            "run_id": i,
            "city_name": _random_city(rng),
            "base_time": START + timedelta(0, i, i),
        }
        rows.append(
            run | {"exit_code": _maybe_edge_case(rng, 0, None, 1), "printed": stdout}
        )
    return rows
