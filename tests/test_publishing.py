"""Tests for publishing landed responses to the log and running all layers. The responses are synthetic."""

import json
from contextlib import ExitStack

import pytest

from sensorlake.operators.feed import REQUIRED_KEYS, responses_to_messages
from sensorlake.plans.ingest import collect_and_publish
from sensorlake.schemas import MESSAGE, REJECTED_TOPIC, TOPICS
from sensorlake.sources.deployment import Deployment
from sensorlake.sources.log import ParquetLog, from_kafka_records, to_kafka_records
from sensorlake.streaming.all_layers import build_live_streams, run_all_layers
from sensorlake.streaming.ingest import start_publishing
from sensorlake.streaming.runs import await_stream
from tests.awkward import iter_json_mutations
from tests.building import (
    time_at,
    collect_column,
    make_dataset_df,
    delete_last_commit,
    reading,
    collect_records,
    make_response,
    values,
    write_rows,
)


def expected_payload(row: dict) -> dict | None:
    try:
        body = json.loads(row["body"])
        data = body["data"]
        for key in REQUIRED_KEYS:
            parent, _, name = key.rpartition(".")
            (data[parent] if parent else data)[name]
    except (ValueError, TypeError, KeyError):
        return None
    if row["http_status"] != 200 or body["status"] != "ok":
        return None
    defaults = {
        "idx": None,
        "dominentpol": None,
        "iaqi": {},
        "attributions": [],
        "forecast": {},
    }
    return {
        "fetch_timestamp": row["fetch_timestamp"],
        "city_name": row["city_name"],
        "aqi": data["aqi"],
        "city": {"url": None, "location": ""} | data["city"],
        "time": data["time"],
        **{name: data.get(name, default) for name, default in defaults.items()},
    }


def canonical(payload: dict) -> str:
    """Serialize to JSON with sorted keys. Unlike dict equality, this distinguishes 85 from 85.0."""
    return json.dumps(payload, sort_keys=True)


def write_landing_responses(landing_dir, *responses: dict) -> str:
    write_rows(
        landing_dir / f"{responses[0]['response_id']}.parquet",
        "feed_responses",
        list(responses),
    )
    return str(landing_dir)


def test_valid_responses_are_published_to_both_topics_preserving_json_types(
    spark, awkward, awkward_dir
):
    payloads = {
        row["response_id"]: expected_payload(row) for row in awkward["feed_responses"]
    }
    expected = [
        (
            response_id,
            topic,
            payload["city_name"],
            payload["city"]["name"],
            canonical(payload),
        )
        for response_id, payload in payloads.items()
        for topic in sorted(TOPICS)
        if payload
    ]
    published = values(collect_and_publish(spark, awkward_dir))
    assert [
        (*row, canonical(json.loads(payload))) for *row, payload in published
    ] == expected
    assert 0 < len(expected) < 2 * len(payloads)


def test_mutated_json_values_pass_through_unchanged(spark):
    mutations = iter_json_mutations(reading())
    body_mutations = [
        payload
        for path, payload in mutations
        if path[0] not in ("fetch_timestamp", "city_name")
    ]
    responses = [
        make_response(response_id, payload)
        for response_id, payload in enumerate(body_mutations)
    ]
    messages_df = responses_to_messages(
        make_dataset_df(spark, "feed_responses", responses), topics=["one"]
    )
    payloads = values(messages_df.where("topic = 'one'"), "response_id", "payload")
    expected = filter(None, map(expected_payload, responses))
    assert [canonical(json.loads(text)) for _, text in payloads] == list(
        map(canonical, expected)
    )


def test_invalid_response_is_routed_to_rejected_topic_with_reason(
    spark, tmp_path, progress
):
    landing_path = write_landing_responses(
        tmp_path / "in",
        make_response(1, reading()),
        make_response(2, reading(), body="<html>"),
    )
    log = ParquetLog(spark, str(tmp_path / "log"))
    await_stream(start_publishing(landing_path, log, progress, topics=["one", "two"]))
    messages = values(log.read(), "log_offset", "topic")
    assert messages == [(1, "one"), (1, "two"), (2, REJECTED_TOPIC)]
    (rejected,) = map(
        json.loads, collect_column(log.read().where("log_offset = 2"), "payload")
    )
    assert (rejected["reason"], rejected["body"]) == ("malformed_json", "<html>")


def test_crash_recovery_does_not_publish_duplicates(spark, tmp_path, progress):
    log = ParquetLog(spark, str(tmp_path / "log"))
    await_stream(
        start_publishing(
            write_landing_responses(tmp_path / "in", make_response(1, reading())),
            log,
            progress,
        )
    )
    delete_last_commit(progress)
    await_stream(
        start_publishing(
            write_landing_responses(tmp_path / "in", make_response(2, reading())),
            log,
            progress,
        )
    )
    assert collect_column(log.read(), "log_offset") == [1, 1, 2, 2]


def test_missing_log_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no message log"):
        ParquetLog(spark, str(tmp_path / "mistyped")).read()


def test_kafka_record_round_trip_preserves_payload(spark):
    responses_df = make_dataset_df(
        spark, "feed_responses", [make_response(1, reading(), station_uid=77)]
    )
    produced_df = to_kafka_records(responses_to_messages(responses_df, topics=["one"]))
    assert values(produced_df, "topic", "key") == [("one", "77")]
    consumed_df = produced_df.selectExpr(
        "topic",
        "3 AS partition",
        "9L AS offset",
        "now() AS timestamp",
        "binary(value) AS value",
    )
    messages_df = from_kafka_records(consumed_df)
    assert messages_df.schema.toNullable() == MESSAGE
    assert json.loads(collect_records(messages_df)[0]["payload"]) == reading()


def test_all_layers_process_incrementally_on_rerun_and_in_live_mode(spark, tmp_path):
    root = str(tmp_path / "root")
    landing_dir = tmp_path / "in"
    landing_path = write_landing_responses(
        landing_dir,
        make_response(1, reading("0417")),
        make_response(2, reading("0417", aqi=30)),
    )
    for _ in range(2):
        assert values(run_all_layers(spark, landing_path, root)) == [
            ("0417", 2, 20.0, 30, 1, 1)
        ]

    write_landing_responses(
        landing_dir, make_response(3, reading("0417", time=time_at(1), aqi=50))
    )
    with ExitStack() as stack:
        for start_stream in build_live_streams(
            spark, landing_path, root, *["0 seconds"] * 3
        ):
            stream = start_stream()
            stack.callback(stream.stop)
            stream.processAllAvailable()
    deployment = Deployment(spark, root)
    assert collect_column(deployment.read("lake"), "aqi") == [10, 30, 50]
    assert collect_column(deployment.read("serving"), "aqi") == [10, 30, 50]
    assert collect_column(deployment.read("latest_readings"), "aqi") == [30, 50]
    assert collect_column(deployment.read("hourly_metrics"), "avg_aqi") == [20.0, 50.0]
    assert not spark.streams.active
