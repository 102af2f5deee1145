"""End-to-end tests for every CLI command, on a small shared deployment built through the CLI."""

import shlex
from pathlib import Path

import pytest

from sensorlake.cli import run_command
from sensorlake.jobs.reports import REPORTS, run_report
from sensorlake.sources import stores
from sensorlake.sources.deployment import Deployment
from tests.building import (
    time_at,
    collect_column,
    reading,
    read_side_output,
    make_response,
    values,
    write_rows,
)

POLL_COUNT = 60


def run_cli(root: Path, command_line: str) -> None:
    """Run a command line, replacing ``~`` with ``root``."""
    run_command([arg.replace("~", str(root)) for arg in shlex.split(command_line)])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("deployment")
    responses = [
        make_response(i, reading(time=time_at(0, 10 * i), aqi=2 * i))
        for i in range(POLL_COUNT)
    ]
    responses += [
        make_response(98, reading("0417", None)),
        make_response(99, reading(), http_status=503),
    ]
    write_rows(root / "responses" / "1.parquet", "feed_responses", responses)
    run_cli(root, "run-all --responses ~/responses --root ~ --keep lake=99999d --once")
    return root


@pytest.fixture
def cli(root, told, capsys):
    """Return a function that runs a command line and returns its logs and stdout."""

    def run(command_line: str) -> str:
        told.clear()
        run_cli(root, command_line)
        return told.text + capsys.readouterr().out

    return run


def test_status_counts_every_layer_and_treats_missing_store_as_empty(cli):
    output = cli("status --root ~ --detailed")
    assert f'"item":"lake","row_count":{POLL_COUNT + 1}' in output
    assert f'"item":"latest_readings","row_count":{POLL_COUNT}' in output
    assert (
        f"A: {POLL_COUNT} records (avg AQI: 59)" in output and "lake folders" in output
    )
    output = cli("status --root ~/nothing --elsewhere serving=~/serving")
    assert (output.count('"has_data":true'), output.count('"has_data":false')) == (1, 6)
    assert '"latest_count":60,"window_count":10' in cli(
        "speed-status --root ~ --city A"
    )


def test_report_lookup_and_sql_commands_read_stores(spark, cli, root):
    cli("sync-documents --lake ~/lake --collection ~/documents")
    statement = (
        "SELECT (SELECT count(*) FROM measurements), max(aqi) FROM air_quality_data"
    )
    assert f"|{POLL_COUNT + 1} " in cli(f"sql --root ~ --statement '{statement}'")
    assert "2025-03-01 00:00:00" in cli("show-city --city 0417 --lake ~/lake")
    cli("show --name latest_reading_per_city --root ~ --output ~/panel")
    assert collect_column(spark.read.parquet(f"{root}/panel"), "aqi") == [10, 118]
    assert cli("table-definitions").count("CREATE TABLE") == 7


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_against_stores(spark, root, name):
    run_report(Deployment(spark, str(root)), name).write.format("noop").mode(
        "append"
    ).save()


def test_forecast_pipeline_from_export_to_publication(spark, cli, root):
    cli("export-csv --serving ~/serving --output ~/export")
    assert "24 training and 6 validation" in cli(
        "train --serving ~/export --csv --model ~/model"
    )
    cli(
        "forecast-cities --lake ~/lake --model ~/model --forecasts ~/issued --skipped ~/skipped"
    )
    scorer_run = {
        "city_name": "B",
        "base_time": time_at(),
        "exit_code": 0,
        "printed": "1,2,3,4,5,6",
    }
    write_rows(root / "runs.parquet", "scorer_runs", [scorer_run])
    cli(
        "append-scores --runs ~/runs.parquet --forecasts ~/issued --rejected ~/rejected"
    )
    forecasts_df = stores.forecast_table(spark, f"{root}/issued").read()
    assert collect_column(forecasts_df, "city") == ["A"] * 6 + ["B"] * 6
    write_rows(root / "cities.parquet", "cities", [{"city_name": "A"}])
    realtime_command = (
        "forecast-realtime --log ~/log --cities ~/cities.parquet --serving ~/serving"
    )
    with pytest.raises(ValueError, match="holds a ridge model"):
        cli(
            f"{realtime_command} --model ~/model --forecasts ~/issued --skipped ~/skipped"
        )

    assert "window of A" in cli("export-window --serving ~/serving --output ~/window")
    output = cli(
        "forecast-files --files ~/window --model ~/model --output ~/out --invalid ~/bad"
    )
    assert '"step":6' in output
    cli(
        "refresh-forecasts --log ~/log --model ~/model --table ~/live --progress ~/p/live --once"
    )
    assert stores.live_forecast_table(spark, f"{root}/live").read().count() == 6


def test_individual_layer_and_maintenance_commands(spark, cli, root):
    cli("publish --responses ~/responses --log ~/b/log --progress ~/b/p/publish --once")
    cli("ingest-history --log ~/b/log --lake ~/b/lake --progress ~/b/p/lake --once")
    cli(
        "replay-history --log ~/b/log --lake ~/b/lake --quarantine ~/b/q --progress ~/b/p/replay"
    )
    assert f"with {POLL_COUNT + 1} rows" in cli(
        "sync-serving --lake ~/b/lake --table ~/b/serving"
    )
    assert '"removed":59,"kept":1' in cli(
        "apply-retention --table ~/b/serving --days 0"
    )
    assert f"all of its {POLL_COUNT + 1} rows" in cli(
        "import-lake --source ~/b/lake --lake ~/b/small"
    )
    cli("compact-lake --lake ~/b/small")
    cli(
        "follow-lake --lake ~/b/small --table ~/b/followed --progress ~/b/p/follow --once"
    )
    assert (
        stores.serving_table(spark, f"{root}/b/followed").read().count()
        == POLL_COUNT + 1
    )

    table_args = "--latest ~/b/latest --hourly ~/b/hourly --quarantine ~/b/q"
    cli(
        f"speed-layer --log ~/b/log?files_per_batch=99 {table_args} --progress ~/b/p/speed --once"
    )
    lookup_output = cli(
        "speed-lookup --city A --latest ~/b/latest --hourly ~/b/hourly --readings 3"
    )
    assert (
        lookup_output.count("latest_readings"),
        lookup_output.count("hourly_metrics"),
    ) == (3, 5)
    assert cli("reset-progress --progress ~/b/p/speed").count("as run 2") == 2
    cli("backfill-hours --lake ~/b/lake --hourly ~/b/hourly --since 2025-03-01")
    cli("compact-table --table ~/b/hourly")
    superseded_output = cli("list-superseded --tables ~/b/hourly ~/b/serving")
    assert (
        "hourly/00000002" in superseded_output
        and "serving/00000001" in superseded_output
    )
    (live_folder,) = stores.serving_table(spark, f"{root}/b/serving").live_folders()
    assert live_folder not in superseded_output
    reclaim_output = cli(
        "reclaim-storage --root ~/b --keep lake=1h --as-of 2025-03-01T02:00"
    )
    assert '"store":"lake","removed":7,"kept":54' in reclaim_output
    assert '"store":"serving","removed":0,"kept":1' in reclaim_output
    assert cli("list-superseded --tables ~/b/serving") == ""
    cli(
        "export-realtime --latest ~/b/latest --output ~/b/csv --skipped ~/b/skipped --hours 0"
    )
    assert values(read_side_output(spark, root / "b/skipped")) == [("A", 1)]
    assert f'"live":0,"expired":{POLL_COUNT}' in cli(
        "expire-readings --table ~/b/latest --hours 0"
    )


def test_monitoring_merge_and_validation_commands(spark, cli, root):
    cli(
        "watch-cities --log ~/log --gauges ~/gauges --band-changes ~/bands --progress ~/p/w --once"
    )
    assert collect_column(
        stores.gauge_table(spark, f"{root}/gauges").read(), "band"
    ) == ["red"]
    merge_command = "merge-serving --lake ~/lake --table ~/merged --quarantine ~/q --start-from ~/serving"
    assert f'"action":"updated","count":{POLL_COUNT + 1}' in cli(
        f"{merge_command} --since 2025-03-01"
    )
    assert "120 good messages, 3 quarantined" in cli(
        "check-messages --log ~/log --quarantine ~/mq"
    )


def test_dataset_commands(spark, cli, root, awkward_dir):
    assert "Marrowgate" in cli(f"query --name aqi_band_counts --data {awkward_dir}")
    input_args = f"--stations {awkward_dir}/stations.parquet --cities {awkward_dir}/cities.parquet"
    assert '"bounds":"1,2,3"' in cli(
        f"assign-stations {input_args} --output ~/assigned"
    )
    cli(
        f"load-export --lines {awkward_dir}/export_lines.parquet --table ~/old --quarantine ~/oq"
    )
    assert "0417" in collect_column(
        stores.serving_table(spark, f"{root}/old").read(), "city_name"
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("query --name nothing --data ~", "no query named"),
        ("show --name nothing --root ~", "no report named"),
        ("status --root ~ --elsewhere attic=~", "unknown store"),
        ("compact-table --table ~/nothing", "no keyed table"),
        ("sync-serving --lake ~/nothing --table ~/serving", "no lake"),
        ("reclaim-storage --root ~ --keep attic=1d", "not STORE=PERIOD"),
        ("reset-progress --progress ~/nothing", "no stream"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(cli, line, complaint):
    with pytest.raises((ValueError, FileNotFoundError), match=complaint):
        cli(line)
