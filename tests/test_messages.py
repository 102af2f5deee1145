"""Tests for parsing logged messages. The corrupt payloads are synthetic."""

import json

from sensorlake.jobs.quarantine import quarantine_messages
from sensorlake.operators.messages import (
    parse_flat_readings,
    parse_nested_readings,
    with_reject_reason,
)
from sensorlake.sources.datasets import read_dataset
from sensorlake.sources.stores import message_quarantine_table
from tests.awkward import iter_json_mutations
from tests.building import (
    START,
    time_at,
    collect_column,
    make_message,
    make_messages_df,
    reading,
    collect_records,
    values,
    write_datasets,
)

VALID_PAYLOAD = json.dumps(reading())


def test_aqi_type_mismatch_yields_null_and_preserves_other_fields(spark):
    invalid_values = ["85", "-", "", 85.5, 85.0, 2**31, True, [85], {"v": 85}]
    parsed_df = parse_flat_readings(
        make_messages_df(spark, *[reading(aqi=aqi) for aqi in invalid_values])
    )
    actual = values(parsed_df, "malformed", "aqi", "station_name", "pm25")
    assert actual == [(False, None, "s1", 4.0)] * len(invalid_values)


def test_nested_schema_mismatch_does_not_affect_later_fields(spark):
    invalid_fields = [
        {"city": {"geo": ["north", 2.5], "name": "s1"}},
        {"city": "s1"},
        {"time": {"v": 1_700_000_000_000}},
        {"iaqi": {"pm10": 5, "pm25": {"v": 4.0}}},
        {"iaqi": []},
        {"attributions": "none"},
    ]
    payloads = [
        reading(forecast={"daily": {"pm25": [1]}}, **fields)
        for fields in invalid_fields
    ]
    actual = values(
        parse_nested_readings(make_messages_df(spark, *payloads)),
        "aqi",
        "forecast['daily']",
    )
    assert [(aqi, json.loads(daily)) for aqi, daily in actual] == [
        (10, {"pm25": [1]})
    ] * len(payloads)


def test_type_mismatch_in_array_or_map_nulls_only_that_element(spark):
    payload = reading(
        iaqi={"pm25": {"v": 4.0}, "pm10": "-", "o3": {"v": "3"}, "t": {"v": 1e-30}},
        attributions=[7, {"name": "agency"}],
    )
    payload["city"]["geo"] = ["1.5", 2.5]
    (record,) = collect_records(parse_nested_readings(make_messages_df(spark, payload)))
    assert record["iaqi"] == {
        "pm25": {"v": 4.0},
        "pm10": None,
        "o3": {"v": None},
        "t": {"v": 1e-30},
    }
    assert record["attributions"] == [None, {"name": "agency", "url": None}]
    assert record["city"] == {
        "name": "s1",
        "geo": [None, 2.5],
        "url": "page",
        "location": "",
    }


def test_parsers_accept_sorted_and_repartitioned_input(spark, tmp_path):
    data_dir = write_datasets(tmp_path, message_log=[make_message(0, VALID_PAYLOAD)])
    messages_df = read_dataset(spark, data_dir, "message_log")
    for df in (
        messages_df.orderBy("topic"),
        messages_df.repartition(3, "topic"),
        messages_df.hint("rebalance"),
    ):
        assert values(parse_flat_readings(df), "station_name", "pm25") == [("s1", 4.0)]
        nested_df = parse_nested_readings(df).orderBy("idx")
        assert values(nested_df, "city.url", "time.v", "iaqi.pm25.v AS pm25") == [
            ("page", 5, 4.0)
        ]


def test_mutating_one_field_does_not_affect_other_columns(spark):
    column_paths = {
        "timestamp": ("fetch_timestamp",),
        "city_name": ("city_name",),
        "station_name": ("city", "name"),
        "aqi": ("aqi",),
        "pm25": ("iaqi", "pm25", "v"),
    }
    mutated_paths, payloads = zip(
        *iter_json_mutations(reading(iaqi={"t": {"v": 1}, "pm25": {"v": 4}}))
    )
    baseline, *parsed_rows = collect_records(
        parse_flat_readings(make_messages_df(spark, VALID_PAYLOAD, *payloads)).orderBy(
            "log_offset"
        )
    )
    for path, row in zip(mutated_paths, parsed_rows, strict=True):
        unaffected_cols = [
            name
            for name, source_path in column_paths.items()
            if source_path[: len(path)] != path
        ]
        assert [row[name] for name in unaffected_cols] == [
            baseline[name] for name in unaffected_cols
        ], path


def test_payload_is_malformed_unless_single_complete_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:40],
        b"\xff\xfe",
    ]
    payloads += [
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD.replace('"', "'"),
        '{"aqi": NaN}',
    ]
    payloads += [
        VALID_PAYLOAD + suffix
        for suffix in (',"x":1', ",{}", ",", '],"x":[1', ',"ended":true}', "]}")
    ]
    parsed_df = parse_flat_readings(make_messages_df(spark, *payloads))
    assert values(parsed_df, "malformed", "city_name", "aqi") == [
        (True, None, None)
    ] * len(payloads)


def test_whitespace_and_large_unknown_fields_are_ignored(spark):
    large_payload = json.dumps({"notes": "x" * 300_000} | reading())
    assert collect_column(
        parse_flat_readings(
            make_messages_df(spark, f"\n {VALID_PAYLOAD}\r\n", large_payload)
        ),
        "aqi",
    ) == [10, 10]


def test_poll_timestamps_require_strict_iso_format_and_normalize_to_utc(spark):
    timestamps = [
        "2025-03-01T02:00:00+02:00",
        "2025-03-01T01:00:00",
        "0417",
        "10:00",
        "2025-02-30",
    ]
    timestamps += [
        "2025-03-01T10:00:00 PST",
        "2025-03-01T1:2:3",
        "2025-03-01T01:00:00\n",
    ]
    parsed_df = parse_flat_readings(
        make_messages_df(spark, *[reading(time=ts) for ts in timestamps])
    )
    assert collect_column(parsed_df, "timestamp") == [*[None] * 6, START, time_at(1)]


def test_first_matching_reject_reason_takes_precedence(spark):
    payloads = [
        "{",
        "{}",
        reading(None, None),
        reading("A", None),
        reading("", "", aqi="-"),
    ]
    validated_df = with_reject_reason(
        parse_flat_readings(make_messages_df(spark, *payloads))
    )
    reasons = [reason for _, reason in values(validated_df, "log_offset", "reason")]
    assert reasons == [
        "malformed_json",
        "bad_timestamp",
        "null_city",
        "null_station",
        None,
    ]


def test_quarantine_stores_raw_payloads_idempotently_and_counts_all_messages(
    spark, tmp_path
):
    quarantine = message_quarantine_table(spark, str(tmp_path))
    messages_df = make_messages_df(
        spark, VALID_PAYLOAD, b"\xff{", None, VALID_PAYLOAD, VALID_PAYLOAD
    )
    for _ in range(2):
        assert quarantine_messages(messages_df, quarantine) == {"good": 3, "bad": 2}
    payloads_by_offset = {
        row["log_offset"]: row["payload"] for row in collect_records(quarantine.read())
    }
    assert payloads_by_offset == {1: b"\xff{", 2: None}
    assert quarantine.read().count() == 2
