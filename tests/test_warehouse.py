"""Tests for the warehouse layers: table contents, crash recovery and idempotent reruns."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.sources.csv_files import FolderFiles
from skyledger.warehouse.bronze import load_bronze
from skyledger.warehouse.datasets import AIR, DATASETS, SOLAR, WEATHER
from skyledger.warehouse.dimensions import generate_calendar
from skyledger.warehouse.job import Lookups, rebuild_dimensions, transform
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.silver import current_rows, load_silver
from skyledger.warehouse.summaries import Snapshot, key_changes_between
from tests.support import (
    dying_at_commit_of,
    make_df,
    collect_dicts,
    collect_tuples,
    write_files,
)

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)
MAY_1 = date(2024, 5, 1)
MAY_2 = date(2024, 5, 2)
OLD_DAY = date(1980, 12, 31)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse", period="month")


@pytest.fixture(scope="module")
def lookups(spark):
    aliases = [
        ("weather", "OLD ABER", "ABER"),
        ("weather", "OPEN SEA", None),
        ("air", "DUNE", "ABER"),
    ]
    return Lookups(
        make_df(spark, "city_aliases", aliases),
        make_df(spark, "governorate_regions", [("ABER", "North")]),
    )


def make_weather_df(spark, *rows):
    columns = ("city", "obs_date", "t2m", "load_timestamp")
    return make_df(spark, "bronze_weather", [dict(zip(columns, row)) for row in rows])


def make_weather_csv(*lines):
    return "header\n" + "".join(f"{line}{',' * 13}\n" for line in lines)


def get_table_versions(warehouse):
    return {name: table.version for name, table in warehouse.tables().items()}


@pytest.mark.parametrize(
    "stop_at", ["bronze_weather", "quarantine_weather", "load_history_weather"]
)
def test_each_file_is_loaded_exactly_once_after_crash(
    spark, tmp_path, warehouse, stop_at
):
    source = FolderFiles(
        spark,
        write_files(
            tmp_path / "in", {"weather_1.csv": make_weather_csv("Aber,2024-05-01,1")}
        ),
    )
    assert load_bronze(warehouse, WEATHER, source) == 1
    # The malformed line is synthetic test data.
    new_files = {
        "weather_2.csv": make_weather_csv("Aber,2024-05-01,2", "Aber,soon,3"),
        "weather_3.csv": "",
        "other.csv": "x\ny",
    }
    source = FolderFiles(spark, write_files(tmp_path / "in", new_files))
    with dying_at_commit_of(stop_at):
        load_bronze(warehouse, WEATHER, source)
    assert [load_bronze(warehouse, WEATHER, source) for _ in range(2)] == [2, 0]

    assert collect_tuples(warehouse.bronze[WEATHER].read(), "load_no", "t2m") == [
        (1, 1.0),
        (2, 2.0),
    ]
    assert collect_tuples(
        warehouse.quarantine[WEATHER].read(), "file_name", "line_no"
    ) == [("weather_2.csv", 3)]
    assert collect_tuples(
        warehouse.load_history[WEATHER].read(),
        "file_name",
        "first_bad_line",
        "load_status",
    ) == [
        ("weather_1.csv", None, "loaded"),
        ("weather_2.csv", 3, "partial"),
        ("weather_3.csv", None, "loaded"),
    ]


def test_city_names_are_normalized_and_aliased_per_dataset(spark, lookups):
    cities = [" old aber ", "Old Aber\t", "Dune", "open sea", "  ", None]
    bronze_df = make_weather_df(
        spark,
        *((city, MAY_1, 1, JANUARY) for city in cities),
        ("Fell", None, 1, JANUARY),
    )
    names = collect_tuples(
        current_rows(bronze_df, lookups.aliases, WEATHER), "governorate"
    )
    assert names == [("",), ("ABER",), ("DUNE",), ("OLD ABER\t",)]


def test_pruning_trailing_measures_does_not_affect_deduplication(spark, lookups):
    key = {"city": "Aber", "obs_time": JANUARY, "load_timestamp": JANUARY}
    rows = [
        key | {"aqi": 2, "co": 1, "nh3": 1},
        key | {"aqi": 1, "co": 9, "nh3": 9},
        key | {"co": 99},
    ]
    pruned_df = current_rows(
        make_df(spark, "bronze_air", rows),
        lookups.aliases,
        AIR,
        needed=["carbon_monoxide"],
    )
    assert collect_tuples(pruned_df) == [("ABER", JANUARY, 2, 1, JANUARY)]


def test_invalid_solar_timestamps_are_written_to_rejects(spark, warehouse, lookups):
    times = [
        (2024, 2, 29, 23),
        (2024, 2, 30, 0),
        (2024, 1, 1, 24),
        (2024, None, 1, 0),
        (12024, 1, 1, 0),
    ]
    rows = [
        dict(zip(("yr", "mo", "dy", "hr"), time), city="Aber", load_timestamp=JANUARY)
        for time in times
    ]
    load_silver(warehouse, SOLAR, make_df(spark, "bronze_solar", rows), lookups.aliases)
    assert collect_tuples(warehouse.silver[SOLAR].read(), "obs_time") == [
        (datetime(2024, 2, 29, 23),)
    ]
    assert collect_tuples(warehouse.rejects[SOLAR].read(), "reason") == [("time",)] * 4


def test_incremental_load_supports_schema_evolution(spark, warehouse, lookups):
    rows = [
        {"city": "Aber", "obs_time": load_time, "nh3": 5, "load_timestamp": load_time}
        for load_time in (JANUARY, FEBRUARY)
    ]
    load_silver(
        warehouse,
        AIR,
        make_df(spark, "bronze_air", rows[:1]).drop("nh3"),
        lookups.aliases,
    )
    silver = warehouse.silver[AIR]
    initial_chunks = silver.chunks()
    assert "ammonia" not in silver.read().columns
    load_silver(warehouse, AIR, make_df(spark, "bronze_air", rows), lookups.aliases)
    assert collect_tuples(silver.read(), "obs_time", "ammonia") == [
        (JANUARY, None),
        (FEBRUARY, 5),
    ]
    assert set(initial_chunks) < set(silver.chunks())


@pytest.mark.parametrize(
    "stop_at", ["silver_weather", "rejects_weather", "fact_weather"]
)
def test_interrupted_update_completes_on_next_run(spark, warehouse, lookups, stop_at):
    initial_rows = [
        ("Aber", MAY_1, 30, JANUARY),
        ("Aber", MAY_2, 2, JANUARY),
        (None, MAY_1, 0, JANUARY),
    ]
    new_rows = [
        ("Old Aber", MAY_1, None, FEBRUARY),
        ("Aber", OLD_DAY, 3, FEBRUARY),
        ("Open Sea", MAY_1, 0, FEBRUARY),
    ]
    transform(warehouse, {WEATHER: make_weather_df(spark, *initial_rows)}, lookups)
    bronze = {WEATHER: make_weather_df(spark, *initial_rows, *new_rows)}
    with dying_at_commit_of(stop_at):
        transform(warehouse, bronze, lookups)
    transform(warehouse, bronze, lookups)

    facts_df = warehouse.facts[WEATHER].read()
    assert collect_tuples(
        facts_df, "obs_date", "date_key", "temperature_2m_mean", "temperature_category"
    ) == [
        (OLD_DAY, None, 3, "Cold"),
        (MAY_1, 20240501, None, "Unknown"),
        (MAY_2, 20240502, 2, "Cold"),
    ]
    assert warehouse.rejects[WEATHER].read().count() == 2
    versions_before_rerun = get_table_versions(warehouse)
    transform(warehouse, bronze, lookups)
    assert get_table_versions(warehouse) == versions_before_rerun


def test_load_without_newer_timestamp_is_skipped(spark, warehouse, lookups):
    for day in (MAY_1, MAY_2):
        load_silver(
            warehouse,
            WEATHER,
            make_weather_df(spark, ("Aber", day, 1, JANUARY)),
            lookups.aliases,
        )
    assert collect_tuples(warehouse.silver[WEATHER].read(), "obs_date") == [(MAY_1,)]


def test_facts_for_new_governorates_are_deferred_until_dimension_is_extended(
    spark, warehouse, lookups
):
    def collect_joined_rows():
        joined_df = (
            warehouse.facts[WEATHER]
            .read()
            .join(warehouse.dim_governorate.read(), "governorate_key", "full")
        )
        return collect_tuples(
            joined_df,
            "governorate_key",
            "governorate_name",
            "region_name",
            "temperature_2m_mean",
        )

    dune = ("Dune", MAY_1, 1, JANUARY)
    aber = ("Aber", MAY_1, 2, FEBRUARY)
    transform(warehouse, {WEATHER: make_weather_df(spark, dune)}, lookups)
    bronze = {WEATHER: make_weather_df(spark, dune, aber)}
    transform(warehouse, bronze, lookups)
    assert collect_joined_rows() == [(1, "DUNE", "Other", 1)]
    transform(warehouse, bronze, lookups, extend_dimension=True)
    assert collect_joined_rows() == [(1, "DUNE", "Other", 1), (2, "ABER", "North", 2)]
    versions_before_rerun = get_table_versions(warehouse)
    transform(warehouse, bronze, lookups, extend_dimension=True)
    assert get_table_versions(warehouse) == versions_before_rerun
    transform(
        warehouse, {WEATHER: make_weather_df(spark, aber)}, lookups, full_refresh=True
    )
    assert collect_joined_rows() == [(1, "ABER", "North", 2)]


@pytest.mark.parametrize("stop_at", ["dim_governorate", "fact_weather"])
def test_dimension_rebuild_remaps_keys_idempotently(spark, warehouse, lookups, stop_at):
    initial_rows = [("Dune", MAY_1, 1, JANUARY), ("Fell", MAY_1, 2, JANUARY)]
    new_row = ("Aber", MAY_1, 3, FEBRUARY)
    for rows in (initial_rows, [*initial_rows, new_row]):
        transform(warehouse, {WEATHER: make_weather_df(spark, *rows)}, lookups)
    silver_version = warehouse.silver[WEATHER].version
    hashed_keys = collect_tuples(warehouse.facts[WEATHER].read(), "weather_key")
    with dying_at_commit_of(stop_at):
        rebuild_dimensions(warehouse, lookups.regions)
    for _ in range(2):
        rebuild_dimensions(warehouse, lookups.regions)
        facts_df = warehouse.facts[WEATHER].read()
        assert collect_tuples(facts_df, "governorate_key", "temperature_2m_mean") == [
            (1, 3),
            (2, 1),
            (3, 2),
        ]
    assert (
        collect_tuples(facts_df.filter("governorate_key > 1"), "weather_key")
        == hashed_keys
    )
    assert warehouse.silver[WEATHER].version == silver_version


def test_key_changes_distinguish_replaced_and_misassigned_facts_from_preserved_facts(
    spark,
):
    def make_snapshot(dimension_rows, fact_rows):
        facts = {
            dataset: make_df(
                spark, f"{dataset.fact_key} string, governorate_key long", fact_rows
            )
            for dataset in DATASETS
        }
        return Snapshot(
            {},
            facts,
            {},
            make_df(
                spark, "governorate_key long, governorate_name string", dimension_rows
            ),
        )

    before = make_snapshot(
        enumerate(["ABER", "DUNE", "FELL"], 1),
        [("a", 1), ("b", 1), ("d", 2), ("e", 2), ("f", 3)],
    )
    after = make_snapshot(
        enumerate(["ABER", "COVE", "DUNE", "FELL"], 1),
        [("a", 1), ("x", 1), ("c", 2), ("f", 2), ("d", 3), ("e", 3)],
    )
    expected = [
        ("ABER", 1, 1, 1, 0, 1, 2),
        ("COVE", None, 2, 0, 1, 1, 2),
        ("DUNE", 2, 3, 0, 2, 0, 2),
    ]
    assert collect_tuples(key_changes_between(before, after)) == [
        (dataset.name, *row) for dataset in DATASETS for row in expected
    ]


def test_calendar_matches_python_datetime(spark):
    days = [date(1981, 1, 1) + timedelta(offset) for offset in range(18_262)]
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    assert days[-1] == date(2030, 12, 31)
    assert collect_dicts(generate_calendar(spark)) == [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "date_value": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%b}",
            "day": day.day,
            "day_of_week": day.isoweekday() % 7,
            "day_name": f"{day:%a}",
            "week_of_year": day.isocalendar().week,
            "is_weekend": day.isoweekday() == 6,
            "season": seasons[day.month - 1],
        }
        for day in days
    ]


def test_weekend_days_are_configurable(spark):
    week_df = generate_calendar(
        spark, date(2025, 1, 5), date(2025, 1, 11), weekend=(5, 6)
    )
    assert collect_tuples(week_df.filter("is_weekend"), "day_name") == [
        ("Fri",),
        ("Sat",),
    ]
