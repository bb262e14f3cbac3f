"""Test every report with exact results against hand-calculated rows, using a few days of data for two locations."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from skyledger.commands import PLANS
from skyledger.plans import reports
from skyledger.plans.inputs import SCHEMAS
from skyledger.plans.sql import list_statement_names
from tests.support import make_arrow_table, assert_same_rows, collect_tuples, utc

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
# Table name -> (column subset, rows). 6 January 2024 and 1 January 2022 are Saturdays.
TABLES = {
    "bronze_weather": (
        "city obs_date t2m rh2m prectotcorr ws10m load_timestamp",
        [
            ("Aber", date(2024, 1, 4), 10, 30, 0, 1, EARLY),
            (" aber ", date(2024, 1, 5), 20, 20, 2.5, 1, EARLY),
            ("Aber", date(2024, 1, 6), 99, 99, 99, 99, EARLY),
            ("Old Aber", date(2024, 1, 6), 30, 10, 10, 1, LATE),
            ("Aber", date(2023, 1, 1), -999, None, 4, None, EARLY),
            ("Dune", date(2022, 1, 1), 6, 60, 1, 3, EARLY),
            ("Dune", date(2024, 1, 1), 8, 60, None, 3, EARLY),
            (None, date(2024, 1, 1), 50, 50, 50, 50, EARLY),
        ],
    ),
    "bronze_air": (
        "city obs_time aqi pm2_5 load_timestamp",
        [
            ("Aber", datetime(2024, 1, 4, 0), 1, 5, EARLY),
            ("Aber", datetime(2024, 1, 4, 1), 2, 15, EARLY),
            ("Aber", datetime(2024, 1, 5), 5, 20, EARLY),
            ("Aber", datetime(2024, 1, 6), -999, 30, EARLY),
            ("Dune", datetime(2024, 7, 1), 3, 1, EARLY),
        ],
    ),
    "bronze_solar": (
        "city yr mo dy hr allsky_sfc_sw_dwn clrsky_sfc_sw_dwn allsky_sfc_uv_index load_timestamp",
        [
            *(("Aber", 2024, 1, 4, hour, 100, 200, hour, EARLY) for hour in range(24)),
            *(("Dune", 2024, 1, 4, hour, 50, 100, 1, EARLY) for hour in range(1, 25)),
        ],
    ),
    "city_aliases": ("dataset raw_name governorate", [("weather", "OLD ABER", "ABER")]),
    "governorate_regions": ("governorate region_name", [("ABER", "North")]),
    "weather_readings": (
        "governorate event_time main_temp",
        [("old Aber", utc("2025-01-09 23:59"), 23), ("Dune", utc("2025-02-01"), 5)],
    ),
}

# Plan name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "climate_performance_overview": (
        "governorate obs_year weather_days air_hours solar_hours avg_temperature total_precipitation avg_aqi",
        [
            ("ABER", 2023, 1, 0, 0, None, 4, None),
            ("ABER", 2024, 3, 4, 24, 20, 12.5, 8 / 3),
            ("DUNE", 2022, 1, 0, 0, 6, 1, None),
            ("DUNE", 2024, 1, 1, 23, 8, None, 3),
        ],
    ),
    "seasonal_analysis": (
        "",
        [
            ("ABER", "Winter", 4, 4, 24, 20, 20, 4.125, 17.5, 100),
            ("DUNE", "Winter", 2, 0, 23, 7, 60, 1, None, 50),
            ("DUNE", "Summer", 0, 1, 0, None, None, None, 1, None),
        ],
    ),
    "location_decision": (
        "",
        [("ABER", 100, 17.5, 2 / 3, 1, 2, 1, 1), ("DUNE", 50, 1, 0, 2, 1, 2, 2)],
    ),
    "weather_air_correlation": ("", [("ABER", 3, 1.0, -1.0, None)]),
    "regional_climate_comparison": (
        "region_name obs_year day_count avg_temperature country_temperature",
        [
            ("North", 2023, 1, None, None),
            ("North", 2024, 3, 20, 17),
            ("Other", 2022, 1, 6, 6),
            ("Other", 2024, 1, 8, 17),
        ],
    ),
    "regional_season_summary": (
        "",
        [
            ("North", "Winter", "Cold", 1, 0, None),
            ("North", "Winter", "Mild", 1, 0, 10),
            ("North", "Winter", "Warm", 1, 0, 20),
            ("North", "Winter", "Hot", 1, 1, 30),
            ("Other", "Winter", "Cold", 2, 1, 7),
        ],
    ),
    "governorate_year_ranking": (
        "",
        [
            ("ABER", 2023, 1, None, 4, None, None, 1, None),
            ("ABER", 2024, 3, 20, 12.5, 1, 1, 1, 2),
            ("DUNE", 2022, 1, 6, 1, 3, 1, 1, 1),
            ("DUNE", 2024, 1, 8, None, 3, 2, None, 1),
        ],
    ),
    "year_over_year_change": (
        "",
        [
            ("ABER", 2023, 1, 1, None, 4, None, None, None, None),
            ("ABER", 2024, 1, 3, 20, 12.5, None, 4, None, 8.5),
            ("DUNE", 2022, 1, 1, 6, 1, None, None, None, None),
            ("DUNE", 2024, 1, 1, 8, None, None, None, None, None),
        ],
    ),
    "weather_category_days": (
        "governorate obs_year category day_share",
        [
            *(
                ("ABER", 2023, category, 1.0)
                for category in ("Cold", "Unknown", "Moderate Rain")
            ),
            *(
                ("ABER", 2024, category, 1 / 3)
                for category in ("Mild", "Warm", "Hot", "Comfortable")
            ),
            *(
                ("ABER", 2024, category, 1 / 3)
                for category in ("No Rain", "Moderate Rain", "Heavy Rain")
            ),
            ("ABER", 2024, "Dry", 2 / 3),
            *(
                ("DUNE", 2022, category, 1.0)
                for category in ("Cold", "Humid", "Light Rain")
            ),
            *(
                ("DUNE", 2024, category, 1.0)
                for category in ("Cold", "Humid", "Unknown")
            ),
        ],
    ),
    "live_versus_history": (
        "",
        [
            ("old Aber", date(2025, 1, 9), 1, 23, 3, 20, 3),
            ("Dune", date(2025, 2, 1), 1, 5, 0, None, None),
        ],
    ),
    "climate_trend": (
        "",
        [
            ("ABER", 3, date(2024, 1, 4), date(2024, 1, 6), 20, None),
            ("DUNE", 2, date(2022, 1, 1), date(2024, 1, 1), 7, 2 / 730 * 3652.5),
        ],
    ),
    "air_quality_monitoring": (
        "governorate hour_count good_hours fair_hours moderate_hours very_poor_hours unknown_hours max_pm2_5 peak_time",
        [
            ("ABER", 4, 1, 1, 0, 1, 1, 30, datetime(2024, 1, 6)),
            ("DUNE", 1, 0, 0, 1, 0, 0, 1, datetime(2024, 7, 1)),
        ],
    ),
    "solar_potential_assessment": ("", [("ABER", 1, 1, 2.4, 2.4, 2.4, 0.5, 16)]),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, (columns, rows) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in list_statement_names()
        if PLANS[name].__module__ == reports.__name__
    ],
)
def test_report_returns_expected_rows(spark, tables, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        collect_tuples(PLANS[name](spark, tables), *columns.split()), expected_rows
    )
