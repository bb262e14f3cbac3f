"""End-to-end tests for the CLI commands, from input files to printed output."""

import json
import logging
from datetime import UTC, datetime, timedelta

import pytest

from skyledger.cli import main
from skyledger.commands import PANELS
from skyledger.streaming.layout import LiveTables
from tests.support import data_dir, make_df, collect_tuples, utc, write_files


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs the `sql` command and collects its output rows."""

    def run_query(sql, *options):
        output_path = f"{tmp_path_factory.mktemp('result')}/rows"
        assert main(["sql", sql, *options, "--output", output_path]) == 0
        return collect_tuples(spark.read.parquet(output_path))

    return run_query


@pytest.fixture
def batch(spark, tmp_path):
    """Write the lookup files and return `batch` command arguments with paths under `tmp_path`."""
    lookups = {
        "aliases.csv": "dataset,raw_name,governorate\nweather,OLD ABER,ABER\nweather,OPEN SEA,\n",
        "regions.csv": "governorate,region_name\nABER,North\n",
    }
    write_files(tmp_path, lookups)
    dir_args = [
        f"--{name}={tmp_path}/{name}" for name in ("inbox", "lake", "warehouse")
    ]
    return [
        "batch",
        *dir_args,
        f"--aliases={tmp_path}/aliases.csv",
        f"--regions={tmp_path}/regions.csv",
    ]


def test_batch_loads_new_files_and_reports_data_quality_failures(
    tmp_path, batch, query, capsys
):
    def make_weather_csv(*lines):
        return "header\n" + "".join(f"{line}{',' * 13}\n" for line in lines)

    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    star_join_sql = """SELECT region_name, date_key, temperature_2m_mean
              FROM fact_weather JOIN dim_governorate USING (governorate_key)"""
    # The malformed line is synthetic test data.
    write_files(
        tmp_path / "lake",
        {
            "weather_1.csv": make_weather_csv(
                "Aber,2024-05-01,30", "Open Sea,2024-05-01,9", "junk,"
            )
        },
    )
    write_files(
        tmp_path / "inbox",
        {"weather_2.csv": make_weather_csv("old aber,2024-05-01,20")},
    )
    assert main(batch) == 0
    assert query(star_join_sql, warehouse_arg) == [("North", 20240501, 20)]

    write_files(
        tmp_path / "inbox",
        {"weather_3.csv": make_weather_csv("Aber,2024-05-01,10", "Aber,2031-01-01,5")},
    )
    assert main(batch) == 1
    assert query(star_join_sql, warehouse_arg) == [
        ("North", None, 5),
        ("North", 20240501, 10),
    ]
    assert query(
        "SELECT load_no, count(*) FROM bronze_weather GROUP BY ALL", warehouse_arg
    ) == [(1, 2), (2, 1), (3, 2)]
    ((rule, failing_row),) = query(
        "SELECT rule_name, failing_row FROM test_failures", warehouse_arg
    )
    assert (rule, json.loads(failing_row)["obs_date"]) == ("not_null", "2031-01-01")

    assert main(["rebuild", warehouse_arg, f"--regions={tmp_path}/regions.csv"]) == 0
    assert main(["check", warehouse_arg]) == 1
    capsys.readouterr()
    assert main(["report", "regional_comparison", warehouse_arg]) == 0
    assert "North" in capsys.readouterr().out
    main(["unused", warehouse_arg])
    assert "silver_weather/data/write=1-" in capsys.readouterr().out


def test_batch_fails_without_csv_files(batch):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        main(batch)


def test_streaming_commands_end_to_end(spark, tmp_path, query, capsys, caplog):
    responses = [
        (1, 1, "Aber", utc("2025-11-15 10:30"), 200, '{"main": {"temp": 301.48}}')
    ]
    make_df(spark, "provider_responses", responses).write.parquet(f"{tmp_path}/answers")
    write_files(tmp_path, {"partitions.csv": "place_name,kafka_partition\nAber,1\n"})
    write_files(tmp_path, {"places.json": '[{"name": "Aber"}]'})
    topic_arg = f"--topic={tmp_path}/topic"
    live_arg = f"--live={tmp_path}/live"
    now_arg = "--now=2025-11-15T12:00"
    partitions_arg = f"--partitions={tmp_path}/partitions.csv"
    with caplog.at_level(logging.WARNING):
        for command in (
            ["places", partitions_arg, f"--list={tmp_path}/places.json"],
            [
                "publish",
                topic_arg,
                live_arg,
                partitions_arg,
                f"--answers={tmp_path}/answers",
            ],
            [
                "ingest",
                topic_arg,
                live_arg,
                f"--checkpoint={tmp_path}/progress",
                "--once",
                "--follow",
                "alerts",
            ],
            ["lag", topic_arg, f"--checkpoint={tmp_path}/progress"],
            ["maintain", live_arg, now_arg],
            ["monitor", topic_arg, live_arg, now_arg],
            ["panel", "temperature_map", live_arg, now_arg, "--governorates=A.*"],
        ):
            assert main(command) == 0

    stdout = capsys.readouterr().out
    assert "incomplete" in stdout and "|red" in stdout
    assert all(
        issue in caplog.text
        for issue in ("low_coverage", "low_volume", "suspicious_temperature")
    )
    assert query(
        "SELECT governorate, kelvin_to_celsius(main_temp) AS c FROM latest_weather",
        live_arg,
    ) == [("Aber", 28.33)]
    assert query(
        "SELECT bucket, reasons FROM weather_hourly JOIN extreme_alerts USING (governorate)",
        live_arg,
    ) == [(utc("2025-11-15 10:00"), ["heat"])]


@pytest.fixture
def ninety_days(spark, tmp_path):
    """Return CLI options for a store seeded with daily readings, plus one per minute leading up to `--now`."""
    now = utc("2025-11-15 12:00")
    timestamps = [
        *(now - timedelta(days) for days in range(1, 90)),
        *(now - timedelta(minutes=n) for n in range(12)),
    ]
    readings = [
        {
            "reading_id": reading_id,
            "governorate": f"P{reading_id % 5}",
            "event_time": ts,
            "recorded_at": ts,
        }
        for reading_id, ts in enumerate(timestamps)
    ]
    LiveTables(spark, f"{tmp_path}/live").store.import_readings(
        make_df(spark, "weather_readings", readings)
    )
    return f"--live={tmp_path}/live", f"--now={now.isoformat()}"


def test_recent_panels_and_date_filters_prune_partitions(
    spark, tmp_path, query, ninety_days
):
    # Deliberately corrupt the other date partitions so that reading them fails.
    for file in tmp_path.glob("live/weather_readings/data/*/*/*.parquet"):
        if file.parent.name != "part=2025-11-15":
            file.write_bytes(b"unreadable")
    assert (
        main(["panel", "recent_summary", *ninety_days, f"--output={tmp_path}/summary"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/summary").count() == 12
    today_count_sql = (
        "SELECT count(*) FROM weather_readings WHERE event_date >= DATE '2025-11-15'"
    )
    assert query(today_count_sql, ninety_days[0]) == [(12,)]


def test_all_panels_print_and_time_series_are_sorted(capsys, ninety_days):
    for name in PANELS:
        assert main(["panel", name, *ninety_days]) == 0
        stdout = capsys.readouterr().out
        if name in ("temperature_trend", "recent_wind", "processing_latency"):
            timestamps = [
                cell for cell in stdout.split("|") if cell.startswith("2025-")
            ]
            assert len(timestamps) == 12 and timestamps == sorted(timestamps)


def test_maintain_lists_expired_partitions_left_on_disk(capsys, ninety_days):
    assert main(["maintain", *ninety_days, "--retention-days=87"]) == 0
    expired = [
        line.rpartition("part=")[2]
        for line in capsys.readouterr().out.splitlines()
        if "part=" in line
    ]
    assert expired == ["2025-08-18", "2025-08-19"]


def test_ingest_runs_store_maintenance_with_maintain_flag(
    spark, tmp_path, query, ninety_days
):
    now = datetime.now(UTC)
    payload = json.dumps({"governorate": "New", "timestamp": int(now.timestamp())})
    make_df(spark, "topic_messages", [(0, 0, None, payload, now)]).write.parquet(
        f"{tmp_path}/topic"
    )
    dir_args = (
        f"--topic={tmp_path}/topic",
        f"--checkpoint={tmp_path}/progress",
        ninety_days[0],
    )
    assert (
        main(["ingest", *dir_args, "--once", "--maintain", "--retention-days=1"]) == 0
    )
    assert query("SELECT governorate FROM weather_readings", ninety_days[0]) == [
        ("New",)
    ]
    assert query("SELECT sum(reading_count) FROM weather_daily", ninety_days[0]) == [
        (101,)
    ]


def test_plan_runs_by_name(spark, capsys):
    assert main(["plan", "store_metrics", data_dir("sf0.001")]) == 0
    assert "unique_governorates" in capsys.readouterr().out


def test_plan_accepts_current_time_override(spark, tmp_path):
    for name in ("partition_row_counts", "stream_health_monitor"):
        assert (
            main(
                [
                    "plan",
                    name,
                    data_dir("sf0.001"),
                    "--now=2030-01-01",
                    f"--output={tmp_path}/{name}",
                ]
            )
            == 0
        )
    assert spark.read.parquet(f"{tmp_path}/partition_row_counts").isEmpty()
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/stream_health_monitor"),
        "producer_ok",
        "recent_rows",
    ) == [(False, 0)]
