"""Tests for CSV file sources, the data lake and the place list."""

import json
from hashlib import md5
from unittest.mock import patch

import pytest

from skyledger.sources import csv_files
from skyledger.sources.csv_files import ArchivedFiles, FolderFiles
from skyledger.sources.place_list import read_place_list
from skyledger.streaming.producer import validate_places
from skyledger.warehouse.lake import Lake, build_file_inventory
from tests.support import SimulatedCrash, make_df, collect_tuples, write_files


def read_all_lines(source):
    return collect_tuples(source.lines(source.names()))


@pytest.mark.parametrize("block_bytes", ["1000", "1m"])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    write_files(tmp_path / "year=2024", {"nested.csv": "x"})
    contents = {
        "long.csv": "".join(f"line {line_no}\n" for line_no in range(500)),
        "odd name [1]+100%.csv": "head\r\n\r\nÉcluse",
        "blank.csv": "\n\n",
        "empty.csv": "",
    }
    source = FolderFiles(spark, write_files(tmp_path, contents | {"_hidden.csv": "x"}))
    assert collect_tuples(source.names()) == sorted((name,) for name in contents)
    assert read_all_lines(source) == sorted(
        (name, line_no, line)
        for name, text in contents.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    )


@pytest.mark.parametrize("more_lines", [0, 200_000])
def test_upload_preserves_bytes_and_text_regardless_of_file_size(
    spark, tmp_path, more_lines
):
    # The invalid UTF-8 byte is synthetic test data.
    content = (
        b"\xef\xbb\xbfhead\r\n\xe9cluse\r\n"
        + (b"x" * 99 + b"\n") * more_lines
        + b"no line end"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "weather 1.csv").write_bytes(content)
    inbox = FolderFiles(spark, f"{tmp_path}/in")
    lake = Lake(spark, f"{tmp_path}/lake")
    manifest_df = lake.manifest(inbox, lake.upload(inbox))
    assert (tmp_path / "lake" / "weather 1.csv").read_bytes() == content
    assert collect_tuples(manifest_df) == [
        ("weather 1.csv", True, len(content), md5(content).hexdigest(), None)
    ]
    first_lines_df = (
        lake.lines(lake.names())
        .filter("line_no < 3")
        .selectExpr("line_no", "binary(line_text)")
    )
    assert collect_tuples(first_lines_df) == [(1, b"head"), (2, b"\xe9cluse")]
    assert spark.read.text(f"{tmp_path}/lake/*.csv").count() == more_lines + 3


def test_upload_adds_new_csv_files_without_overwriting(spark, tmp_path):
    lake_dir = write_files(tmp_path / "lake", {"old.csv": "kept\n"})
    contents = {
        "old.csv": "other\ncontent\n",
        "new +1.csv": "a\n\n\nd\n\n",
        "none.csv": "",
        "notes.CSV": "x\n",
    }
    inbox = FolderFiles(spark, write_files(tmp_path / "inbox", contents))
    outcomes = dict(collect_tuples(Lake(spark, lake_dir).upload(inbox)))
    assert outcomes == {
        "old.csv": "skipped",
        "new +1.csv": "uploaded",
        "none.csv": "uploaded",
        "notes.CSV": "ignored",
    }

    lake = Lake(spark, lake_dir)
    assert "uploaded" not in dict(collect_tuples(lake.upload(inbox))).values()
    uploaded_lines = [
        ("new +1.csv", line_no, line)
        for line_no, line in enumerate(["a", "", "", "d", ""], 1)
    ]
    assert read_all_lines(lake) == [*uploaded_lines, ("old.csv", 1, "kept")]
    assert dict(collect_tuples(lake.line_counts(lake.names()))) == {
        "old.csv": 1,
        "new +1.csv": 5,
        "none.csv": 0,
    }


def test_archive_upload_preserves_line_order_and_special_file_names(spark, tmp_path):
    names = ["Écluse/2024=%.csv", "../above.csv", "_hidden.csv", "%%a.csv", "12:30.csv"]
    listing_df = make_df(spark, "file_id bigint, file_name string", enumerate(names))
    lines = [
        (file_id, line_no, f"line {line_no}")
        for file_id in range(len(names))
        for line_no in (3, 1, 2)
    ]
    inbox = ArchivedFiles(listing_df, make_df(spark, "landing_lines", lines))
    Lake(spark, f"{tmp_path}/lake").upload(inbox)
    assert read_all_lines(Lake(spark, f"{tmp_path}/lake")) == read_all_lines(inbox)
    assert [path.name for path in tmp_path.iterdir()] == ["lake"]


def test_interrupted_upload_is_not_visible_until_retry_completes(spark, tmp_path):
    def copy_one_then_crash(files_df, original_copy_files=csv_files.copy_files):
        original_copy_files(files_df.filter("file_name = 'a.csv'"))
        raise SimulatedCrash

    inbox = FolderFiles(
        spark, write_files(tmp_path / "inbox", {"a.csv": "a\n", "b.csv": "b\n"})
    )
    with patch.object(csv_files, "copy_files", copy_one_then_crash), pytest.raises(
        SimulatedCrash
    ):
        Lake(spark, f"{tmp_path}/lake").upload(inbox)
    lake = Lake(spark, f"{tmp_path}/lake")
    assert lake.names().isEmpty()
    lake.upload(inbox)
    assert read_all_lines(lake) == [("a.csv", 1, "a"), ("b.csv", 1, "b")]


def test_inventory_classifies_by_first_matching_keyword_ignoring_case(spark):
    names = [
        "AIR_POLLUTION_1.csv",
        "weather_solar_energy.csv",
        "export.csv",
        "weather.csv.bak",
    ]
    counts_df = build_file_inventory(
        make_df(spark, "file_name string", [(name,) for name in names])
    )
    assert collect_tuples(counts_df) == [
        ("air_pollution", 1, 3),
        ("other", 1, 3),
        ("solar_energy", 1, 3),
        ("weather", 0, 3),
    ]


def test_inventory_fails_without_csv_files(spark):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        build_file_inventory(make_df(spark, "file_name string", [("weather.CSV",)]))


def test_reads_and_validates_places_from_json_array(spark, tmp_path):
    aber = {"name": "Aber", "lat": 1.5, "lon": 2}
    entries = [
        aber,
        aber,
        {"name": "aber", "lat": 1, "lon": 1},
        {"name": "Dune", "lat": 0, "lon": 1},
        {},
    ]
    places_dir = write_files(tmp_path, {"places.json": json.dumps(entries, indent=2)})
    assignments_df = make_df(spark, "place_partitions", [("Aber", 0), ("Dune", 2)])
    assert collect_tuples(
        validate_places(read_place_list(spark, places_dir), assignments_df)
    ) == [
        (None, None, None, 1, None, "incomplete"),
        ("Aber", 1.5, 2.0, 2, 0, "ready"),
        ("Dune", 0.0, 1.0, 1, 2, "incomplete"),
        ("aber", 1.0, 1.0, 1, None, "unassigned"),
    ]
