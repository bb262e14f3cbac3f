"""Tests comparing the generic operators with brute-force implementations on random data with a hot key."""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyledger.operators.clustering import cluster
from skyledger.operators.csv_lines import parse_lines
from skyledger.operators.gaps import find_gaps
from skyledger.operators.lags import with_hourly_lags
from skyledger.operators.ranking import add_ranks, number_distinct_rows
from skyledger.operators.regression import fit_per_group
from skyledger.operators.rules import (
    find_failing_rows,
    not_null,
    relationship,
    summarize_rule_results,
    unique,
)
from skyledger.operators.winners import max_row_per_key, min_row_per_key
from tests.support import (
    assert_same_rows,
    assert_clustering_converged,
    make_df,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def many_slices(configure):
    """Prevent AQE from coalescing a test's small shuffle partitions into one."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_min_and_max_row_per_key_select_entire_rows(spark):
    rows = [
        ("a", 1, 9.0, 9.0),
        ("a", 2, None, 5.0),
        ("a", 2, 1.0, None),
        ("a", 2, 1.0, None),
        (None, 1, None, None),
    ]
    df = make_df(spark, "key string, load int, x double, y double", rows)
    assert collect_tuples(max_row_per_key(df, ["key"], ["load"])) == [
        (None, 1, None, None),
        ("a", 2, 1.0, None),
    ]
    assert collect_tuples(min_row_per_key(df, ["key"], ["load"])) == [
        (None, 1, None, None),
        ("a", 1, 9.0, 9.0),
    ]


def test_ranks_across_partitions_match_brute_force(spark, many_slices):
    rng = random.Random(1)
    rows = [
        (n, n % 2, rng.choice([None, 0.0, round(rng.uniform(-5, 5), 1)]), float(n % 50))
        for n in range(400)
    ]

    def compute_rank(row, col_index, sign):
        group_values = [
            other[col_index]
            for other in rows
            if other[1] == row[1] and other[col_index] is not None
        ]
        return (
            None
            if row[col_index] is None
            else 1 + sum(sign * value < sign * row[col_index] for value in group_values)
        )

    df = make_df(spark, "id int, year int, x double, y double", rows)
    ranked_df = add_ranks(df, {"low_x": col("x"), "high_y": -col("y")}, within=["year"])
    assert_same_rows(
        collect_tuples(ranked_df),
        [(*row, compute_rank(row, 2, 1), compute_rank(row, 3, -1)) for row in rows],
    )


def test_values_equal_to_six_decimals_have_same_rank(spark):
    df = make_df(
        spark,
        "x double",
        [(0.1 + 0.2,), (0.3,), (0.300001,), (3.5434374999999996,), (3.5434375,)],
    )
    assert collect_tuples(add_ranks(df, {"place": col("x")}), "place") == [
        (1,),
        (1,),
        (3,),
        (4,),
        (4,),
    ]


def test_distinct_rows_are_numbered_consecutively_in_code_point_order(
    spark, many_slices
):
    names = ["", "Z", "a", "É", "￮", "\U0001f600", *(f"N{n}" for n in range(200))]
    df = make_df(spark, "name string", [(name,) for name in names + ["Z"] * 100])
    assert collect_tuples(number_distinct_rows(df, "position")) == [
        (name, n) for n, name in enumerate(sorted(names), 1)
    ]


def test_find_gaps_matches_brute_force(spark):
    rng = random.Random(2)
    series = {
        "dense": [rng.randrange(-200, 200) for _ in range(900)],
        "borders": [-65, -64, -1, 0, 63, 64, 127, 129, 10**6],
        "whole": list(range(60, 70)),
        "single": [5],
    }
    df = make_df(
        spark,
        "name string, step bigint",
        [(name, step) for name, steps in series.items() for step in steps],
    )
    expected = [
        (name, prev_step + 1, next_step - 1)
        for name, steps in series.items()
        for prev_step, next_step in pairwise(sorted(set(steps)))
        if next_step - prev_step > 1
    ]
    assert_same_rows(collect_tuples(find_gaps(df, ["name"], col("step"))), expected)


def test_hourly_lags_match_exact_timestamps_across_blocks(spark):
    rng = random.Random(3)
    start = datetime(1969, 12, 28)
    offsets = [
        timedelta(),
        timedelta(),
        timedelta(minutes=30),
        timedelta(microseconds=1),
    ]
    series = {
        (
            rng.choice("aab"),
            start + timedelta(hours=rng.randrange(300)) + rng.choice(offsets),
        ): float(n)
        for n in range(900)
    }
    df = make_df(
        spark,
        "name string, at timestamp_ntz, value double",
        [(*key, value) for key, value in series.items()],
    )
    expected = [
        (
            name,
            ts,
            value,
            series.get((name, ts - timedelta(hours=1))),
            series.get((name, ts - timedelta(hours=3))),
        )
        for (name, ts), value in series.items()
    ]
    assert_same_rows(
        collect_tuples(
            with_hourly_lags(df, "name", "at", "value", {"one": 1, "three": 3})
        ),
        expected,
    )


def test_group_models_match_closed_form_ridge_regression(spark):
    rng = np.random.default_rng(4)
    names = np.array(["big"] * 200 + ["small"] * 3)
    features = np.column_stack([np.ones(len(names)), rng.normal(size=(len(names), 2))])
    target = features @ [1, 2, -3] + rng.normal(size=len(names))
    penalties = np.diag([0.1, 5, 50])

    def solve_ridge(mask, prior):
        x, y = features[mask], target[mask]
        return np.linalg.solve(x.T @ x + penalties, x.T @ y + penalties @ prior)

    pooled = solve_ridge(names != "", np.zeros(3))
    weights = {
        name: solve_ridge(names == name, pooled * [1, 1, 0])
        for name in ("big", "small")
    } | {"unseen": pooled}
    schema = "name string, one double, a double, b double, y double"
    invalid_rows = [
        ("big", 1, None, 1, 1),
        ("big", 1, float("nan"), 1, 1),
        ("big", 1, 1, 1, float("inf")),
    ]
    train_df = make_df(
        spark, schema, [*zip(names.tolist(), *features.T, target), *invalid_rows]
    )
    models = fit_per_group(
        train_df, "name", "y", {"one": 0.1, "a": 5, "b": 50}, unshared=["b"]
    )
    predictions_df = models.predict(
        make_df(spark, schema, [(name, 1, 2, 3, None) for name in weights]), "y"
    )
    assert_same_rows(
        collect_tuples(predictions_df, "name", "y"),
        [(name, float(w @ [1, 2, 3])) for name, w in weights.items()],
    )


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    points = np.random.default_rng(5).normal(size=(60, 2)).tolist() + [[0.5, 0.5]] * 30
    df = make_df(
        spark,
        "id int, x double, y double, flat double",
        [(n, *point, 7) for n, point in enumerate(points)],
    )
    features = ["x", "y", "flat"]
    clustered_df = cluster(df, features, 4)
    assert_clustering_converged(
        collect_dicts(clustered_df), features, "group", groups=4
    )
    assert collect_tuples(
        cluster(df.repartition(3), features, 4), "id", "group"
    ) == collect_tuples(clustered_df, "id", "group")


@pytest.mark.parametrize(
    ("values", "groups"), [([], 0), ([2.0] * 3, 1), ([1.0, 1.0, 4.0, 9.0], 3)]
)
def test_clustering_handles_fewer_points_than_clusters(spark, values, groups):
    clustered_rows = collect_dicts(
        cluster(make_df(spark, "x double", [(value,) for value in values]), ["x"], 5)
    )
    assert {row["group"] for row in clustered_rows} == set(range(1, groups + 1))
    assert [row["distance"] for row in clustered_rows] == pytest.approx(
        [0] * len(values), abs=1e-8
    )


def test_csv_parsing_returns_typed_fields_or_rejection_reason(spark):
    # The malformed lines are synthetic test data.
    valid_lines = {
        "Aber,2024-02-29,2024-02-29 23:00:00,7,-1.5": (
            "Aber",
            date(2024, 2, 29),
            datetime(2024, 2, 29, 23),
            7,
            -1.5,
        ),
        '"Aber, East","2024-01-01","","-3","1e3"': (
            "Aber, East",
            date(2024, 1, 1),
            None,
            -3,
            1000.0,
        ),
        " aber ,,,,.5": (" aber ", None, None, None, 0.5),
        '"The ""Old"" Port",,,,': ('The "Old" Port', None, None, None, None),
        "#1\\,,,,": ("#1\\", None, None, None, None),
        ",,,,": (None, None, None, None, None),
    }
    bad_values = [
        "CITY,DATE,TIME,N,X",
        "Aber,2023-02-29,,,",
        "Aber,2024,,,",
        "Aber,,2024-01-01,,",
        "Aber,,2024-01-01 24:00:00,,",
        "Aber,,2024-01-01T10:00:00,,",
        "Aber,,,1.0,",
        "Aber,,,99999999999,",
        *(
            f"Aber,,,,{number}"
            for number in ("n/a", "NaN", "Infinity", "1d", "0x10", " ", '"1,5"')
        ),
    ]
    bad_field_counts = [
        "Aber,,,",
        "Aber,,,,,",
        "Aber,yesterday",
        " ",
        "~" * 50_000,
        "," * 50_000,
    ]
    lines_df = make_df(
        spark,
        "line_text string",
        [(line,) for line in (*valid_lines, *bad_values, *bad_field_counts)],
    )
    field_types = {
        "city": "string",
        "day": "date",
        "at": "timestamp_ntz",
        "n": "int",
        "x": "double",
    }
    parsed_df = parse_lines(lines_df, field_types)
    reasons = (
        dict.fromkeys(valid_lines)
        | dict.fromkeys(bad_values, "bad_value")
        | dict.fromkeys(bad_field_counts, "field_count")
    )
    assert dict(collect_tuples(parsed_df, "line_text", "reason")) == reasons
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            parsed_df.filter("reason IS NULL"), "line_text", *field_types
        )
    } == valid_lines


@pytest.mark.parametrize("length", [3, 100, 21_000, 300_000])
def test_csv_parsing_is_consistent_across_line_lengths(spark, length):
    # The lines with stray quotes are synthetic test data.
    name = "a" * length
    expected = {
        'x"' + "," * length + '"y': ("field_count", None),
        f'1,"{name},b': ("field_count", None),
        f'1,"{name},b"': (None, f"{name},b"),
        '1,"' + '""' * length + '"': (None, '"' * length),
        f'1,{name}"b': (None, f'{name}"b'),
    }
    lines_df = make_df(spark, "line_text string", [(line,) for line in expected])
    parsed_df = parse_lines(lines_df, {"n": "int", "city": "string"})
    actual = collect_tuples(
        parsed_df.selectExpr("line_text", "reason", "IF(reason IS NULL, city, NULL)")
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_random_csv_fields_round_trip(spark):
    rng = random.Random(6)

    def serialize_field(field):
        should_quote = rng.random() < 0.3 or "," in field or '"' in field
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    expected = {}
    for _ in range(5000):
        fields = [
            "".join(rng.choices("a é,\"\\'#\t;", k=rng.randrange(4)))
            for _ in range(rng.choice([2, 3, 3, 4]))
        ]
        expected[",".join(map(serialize_field, fields))] = (
            [field or None for field in fields] if len(fields) == 3 else None
        )
    lines_df = make_df(spark, "line_text string", [(line,) for line in expected])
    parsed_df = parse_lines(lines_df, dict.fromkeys("abc", "string"))
    actual = collect_tuples(
        parsed_df.selectExpr(
            "line_text", "IF(reason IS NULL, array(a, b, c), NULL) AS fields"
        )
    )
    assert [(line, fields) for line, fields in actual if fields != expected[line]] == []


def test_evaluates_all_rules_and_records_failing_rows(spark):
    tables = {
        "parent": make_df(spark, "id int", [(1,), (1,), (1,), (2,), (None,), (None,)]),
        "child": make_df(
            spark,
            "id int, note string",
            [(1, "fine"), (3, "lost"), (3, None), (None, "no key")],
        ),
    }
    rules = [
        unique("parent", "id"),
        not_null("parent", "id"),
        relationship("child", "id", "parent"),
        not_null("child", "note"),
        unique("child", "note"),
    ]
    failures_df = find_failing_rows(tables, rules)
    assert collect_tuples(summarize_rule_results(failures_df, rules)) == [
        ("child", "id", "relationships", 2, False),
        ("child", "note", "not_null", 1, False),
        ("child", "note", "unique", 0, True),
        ("parent", "id", "not_null", 2, False),
        ("parent", "id", "unique", 1, False),
    ]
    orphan_rows = collect_tuples(
        failures_df.filter("rule_name = 'relationships'"), "failing_row"
    )
    assert orphan_rows == [('{"id":3,"note":"lost"}',), ('{"id":3,"note":null}',)]
