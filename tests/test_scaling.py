"""Scalability tests: scan pruning, partial aggregation before shuffles, and no single-task bottlenecks."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from skyledger.operators.winners import max_row_per_key
from skyledger.plans import audits, panels, reports
from skyledger.session import sortable_splits
from skyledger.streaming.store import BatchHours, ReadingStore
from skyledger.warehouse import facts
from skyledger.warehouse.datasets import WEATHER
from skyledger.warehouse.job import Lookups, rebuild_dimensions, transform
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.silver import with_governorate
from tests.support import data_dir, make_df, collect_tuples, utc


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as text."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        audits.series_gap_report,
        panels.condition_distribution,
        panels.dashboard_filter_options,
        panels.governorate_temperature_stats,
        panels.readings_quality_history,
        reports.live_versus_history,
        reports.regional_climate_comparison,
        reports.weather_air_correlation,
    ],
)
def test_totals_and_ranks_avoid_cross_joins_and_single_partition_windows(
    spark, plan_of, plan
):
    physical_plan = plan_of(plan(spark, data_dir("sf0.001")))
    assert not re.search("CartesianProduct|NestedLoop|Python", physical_plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", physical_plan)


def test_panel_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    physical_plan = plan_of(panels.partition_row_counts(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(recorded_at" in physical_plan
    assert (
        "ReadSchema: struct<kafka_partition:int,recorded_at:timestamp>" in physical_plan
    )


def test_report_reads_only_required_bronze_columns(spark, plan_of):
    physical_plan = plan_of(reports.climate_trend(spark, data_dir("sf0.001")))
    assert (
        "ReadSchema: struct<city:string,obs_date:date,t2m:double,load_timestamp:timestamp_ntz>"
        in physical_plan
    )
    assert "GreaterThanOrEqual(obs_date" in physical_plan


def test_max_row_per_key_partially_aggregates_before_single_shuffle(spark, plan_of):
    physical_plan = plan_of(
        max_row_per_key(
            spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
        )
    )
    assert re.findall("Exchange|partial_max", physical_plan) == [
        "Exchange",
        "partial_max",
    ]


def test_alias_join_splits_skewed_partition_when_not_broadcast(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    cities_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "IF(id % 2 = 0, 'Hot', string(id % 99)) AS city"
    )
    aliases_df = make_df(spark, "city_aliases", [("weather", "HOT", "ABER")])
    counts_df = (
        with_governorate(cities_df, aliases_df, WEATHER)
        .groupBy("governorate")
        .agg(count("*"), F.max("id"))
    )
    assert ("ABER", 10_000, 19_998) in counts_df.collect()
    assert "skew=true" in plan_of(counts_df)


def test_store_prunes_partitions_and_row_groups_outside_batch(spark, tmp_path, plan_of):
    noon = utc("2025-11-15 12:00")
    store = ReadingStore(spark, str(tmp_path))
    readings = [{"event_time": noon - timedelta(days)} for days in range(3)]
    store.import_readings(make_df(spark, "weather_readings", readings))
    df = store.read_hours(BatchHours([int(noon.timestamp()) // 3600]))
    assert len(df.inputFiles()) == 1
    assert "LessThan(event_time" in plan_of(df)
    assert len(store.read(since=noon - timedelta(1)).inputFiles()) == 2


def test_incremental_update_does_not_read_or_rewrite_unchanged_years(
    spark, tmp_path, monkeypatch
):
    def make_bronze(load_month, *years):
        load_ts = datetime(2025, load_month, 1)
        rows = [
            {"city": "Aber", "obs_date": date(year, 1, 1), "load_timestamp": load_ts}
            for year in years
        ]
        return {WEATHER: make_df(spark, "bronze_weather", rows)}

    def get_1990_chunks():
        return [
            table[WEATHER].chunks(["1990-01-01"])
            for table in (warehouse.silver, warehouse.facts)
        ]

    def spy_fact_rows(silver_df, *args, original_fact_rows=facts.fact_rows):
        scanned_files.extend(silver_df.inputFiles())
        return original_fact_rows(silver_df, *args)

    warehouse = Warehouse(spark, str(tmp_path))
    lookups = Lookups(
        make_df(spark, "city_aliases"), make_df(spark, "governorate_regions")
    )
    transform(warehouse, make_bronze(1, 1990, 2024), lookups)
    chunks_before = get_1990_chunks()
    scanned_files = []
    monkeypatch.setattr(facts, "fact_rows", spy_fact_rows)
    transform(warehouse, make_bronze(2, 2024), lookups)
    assert all(chunks_before) and get_1990_chunks() == chunks_before
    assert scanned_files and all("part=2024-01-01" in path for path in scanned_files)


def make_weather_history(spark, load_month, places, days):
    load_ts = datetime(2025, load_month, 1)
    rows = [
        {"city": f"P{place:02}", "obs_date": day, "load_timestamp": load_ts}
        for place in places
        for day in days
    ]
    return {WEATHER: make_df(spark, "bronze_weather", rows)}


def get_weather_input_files(warehouse):
    return [
        set(tables[WEATHER].read().inputFiles())
        for tables in (warehouse.silver, warehouse.facts)
    ]


def test_single_key_upsert_rewrites_one_file_in_year_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=24)
    lookups = Lookups(
        make_df(spark, "city_aliases"), make_df(spark, "governorate_regions")
    )
    transform(
        warehouse,
        make_weather_history(
            spark, 1, range(20), [date(2024, month, 1) for month in range(1, 13)]
        ),
        lookups,
    )
    files_before = get_weather_input_files(warehouse)
    transform(
        warehouse, make_weather_history(spark, 2, [7], [date(2024, 5, 1)]), lookups
    )
    for old_files, new_files in zip(files_before, get_weather_input_files(warehouse)):
        assert (
            len(old_files),
            len(old_files - new_files),
            len(new_files - old_files),
        ) == (10, 1, 1)


def test_file_count_does_not_grow_with_shuffle_partitions(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    warehouse = Warehouse(spark, str(tmp_path))
    days = [date(year, 1, 1) for year in (2022, 2023, 2024)]
    lookups = Lookups(
        make_df(spark, "city_aliases"), make_df(spark, "governorate_regions")
    )
    for load_month, places in ((1, range(60)), (2, range(0, 60, 2))):
        transform(
            warehouse, make_weather_history(spark, load_month, places, days), lookups
        )
        assert list(map(len, get_weather_input_files(warehouse))) == [3, 3]


@pytest.fixture
def written_plans(spark, monkeypatch, plan_of):
    """Record the path and physical plan of every Parquet write."""
    writer_cls, plans = type(spark.range(0).write), []

    def spy_parquet(self, path, original_parquet=writer_cls.parquet, **options):
        plans.append((path, plan_of(self._df)))
        original_parquet(self, path, **options)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize("fits", [True, False])
def test_facts_are_shuffled_only_when_dimension_is_too_large_to_broadcast(
    spark, tmp_path, configure, monkeypatch, written_plans, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if not fits:
        monkeypatch.setattr(facts, "MAX_BROADCAST_BYTES", 0)
    warehouse = Warehouse(spark, str(tmp_path))
    days = [date(2024, 1, 1)]
    lookups = Lookups(
        make_df(spark, "city_aliases"), make_df(spark, "governorate_regions")
    )
    for load_month, places in ((1, range(1, 20)), (2, [0])):
        transform(
            warehouse, make_weather_history(spark, load_month, places, days), lookups
        )
    rebuild_dimensions(warehouse, lookups.regions)
    initial_plan, _, rebuild_plan = (
        plan for path, plan in written_plans if "/fact_weather/" in path
    )
    assert [
        "Exchange hashpartitioning" not in plan for plan in (initial_plan, rebuild_plan)
    ] == [fits, fits]
    assert collect_tuples(warehouse.facts[WEATHER].read(), "governorate_key") == [
        (key,) for key in range(1, 21)
    ]
    assert len(get_weather_input_files(warehouse)[1]) == (2 if fits else 1)


def test_sortable_splits_restores_default_and_respects_explicit_size(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    with sortable_splits(session):
        assert session.conf.get(conf_key) == "16m"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "1g")
    with sortable_splits(session):
        assert session.conf.get(conf_key) == "1g"
    assert session.conf.get(conf_key) == "1g"
