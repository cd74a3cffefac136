"""Tests for reading and writing CSV files. All file content is synthetic."""

import gzip
from datetime import datetime

import pytest

from faremill.session import overriding
from faremill.sources import text_lines
from faremill.sources.tables import read_table
from faremill.sources.text_lines import (
    TextFiles,
    text_files,
    text_with_origin,
    write_lines,
)
from faremill.sources.trip_csv import ingest_lines, ingest_trip_files, read_by_header
from faremill.sources.untyped_csv import ingest_untyped
from faremill.spec import TRIP_VALUES
from tests.made_up import HEADER, line, trip

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 3000,
    "spark.sql.files.openCostInBytes": 0,
}


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [HEADER, *(line(trip_id) if trip_id % 9 else "" for trip_id in range(400))]
    (tmp_path / "unix file+1.csv").write_text("\n".join(lines))
    (tmp_path / "windows.csv").write_bytes(("﻿" + "\r\n".join(lines) + "\r\n").encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with overriding(spark, SMALL_SPLITS), text_files(spark, str(tmp_path)) as files:
        actual = files.lines().collect()
        headers = files.headers().collect()
    file_names = sorted(path.name for path in tmp_path.iterdir())
    assert sorted(actual) == [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(headers) == [(name, HEADER) for name in file_names]


@pytest.mark.parametrize(
    "first_scan, second_scan", [(SMALL_SPLITS, {}), ({}, SMALL_SPLITS)]
)
def test_ingestion_fails_instead_of_dropping_lines_when_splits_change(
    spark, warehouse, tmp_path, first_scan, second_scan
):
    (tmp_path / "trips.csv").write_text("\n".join([HEADER, *map(line, range(400))]))
    with overriding(spark, first_scan):
        files = TextFiles.of(
            text_with_origin(spark.read.text(str(tmp_path))), str(tmp_path)
        )
    with overriding(spark, second_scan), pytest.raises(
        Exception, match="split differently"
    ):
        ingest_lines(files, warehouse)


def test_exports_round_trip_through_part_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_lines, "MAX_PIECE_LINES", 40)
    lines = read_table(spark, awkward_dir, "trip_lines")
    write_lines(lines, str(tmp_path / "csv"), HEADER)
    with text_files(spark, str(tmp_path / "csv")) as files:
        actual = files.lines().filter("line_text != ''").collect()
    assert sorted(actual) == sorted(lines.filter("line_text != ''").collect())

    parts = [
        path.read_bytes().split(b"\r\n") for path in (tmp_path / "csv").glob("*/part-*")
    ]
    assert len(parts) > 10
    assert all(part[0].decode() == HEADER and len(part) <= 42 for part in parts)


def test_malformed_lines_are_quarantined_with_text_and_source_location(
    warehouse, tmp_path
):
    malformed_line = line(2, remark='"never closed')
    (tmp_path / "trips.csv").write_text(
        "\n".join([HEADER, line(1), malformed_line, line(3)])
    )
    ingest_trip_files(str(tmp_path / "trips.csv"), warehouse)
    assert warehouse.table("malformed_lines").collect() == [
        ("trips.csv", 3, malformed_line)
    ]
    assert sorted(
        warehouse.table("typed_trips").select("line_no", "trip_id").collect()
    ) == [(2, 1), (4, 3)]


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize(
    "time",
    ["2024-03-10 02:30:00 UTC", "2024-03-10 02:30:00", "2024-03-09T22:30:00-04:00"],
)
def test_alternate_schemas_are_read_by_header(spark, tmp_path, infer_types, time):
    header = "key,passenger_count,pickup_datetime,fare_amount"
    header += ",pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude"
    (tmp_path / "trips.csv").write_text(
        f'{header}\n"a,1",2,{time},4.5,-73.8,40.7,-73.9,40.6\nb,two,,7,,,,\n'
    )
    valid_row, invalid_row = (
        read_by_header(spark, str(tmp_path), infer_types=infer_types)
        .toArrow()
        .to_pylist()
    )
    assert list(valid_row.values()) == [
        "a,1",
        2,
        datetime(2024, 3, 10, 2, 30),
        4.5,
        -73.8,
        40.7,
        -73.9,
        40.6,
    ]
    assert [value for value in invalid_row.values() if value is not None] == ["b", 7.0]


def test_rejects_header_missing_required_columns(spark, tmp_path):
    (tmp_path / "trips.csv").write_text("fare_amount,colour\n1,red\n")
    with pytest.raises(ValueError, match="pickup_datetime"):
        read_by_header(spark, str(tmp_path))


def write_csv(path, columns: list[str], trip_ids: range) -> None:
    rows = (
        [str(trip(trip_id).get(name.lower(), "x")) for name in columns]
        for trip_id in trip_ids
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(",".join, [columns, *rows])))


def test_each_file_in_directory_is_parsed_with_its_own_header(
    spark, warehouse, tmp_path
):
    root = tmp_path / "csv"
    write_csv(
        root / "b" / "ends_exchanged.csv",
        ["trip_id", *sorted(TRIP_VALUES)],
        range(100, 200),
    )
    write_csv(
        root / "c.csv",
        ["key", *map(str.upper, TRIP_VALUES), "TRIP_ID"],
        range(200, 300),
    )
    (root / "a.csv").write_text("\n".join([HEADER, *map(line, range(100))]))
    with overriding(spark, SMALL_SPLITS):
        ingest_trip_files(str(root), warehouse)
    actual = (
        warehouse.table("typed_trips")
        .select("trip_id", *TRIP_VALUES)
        .toArrow()
        .sort_by("trip_id")
        .to_pylist()
    )
    assert actual == [
        {name: trip(trip_id)[name] for name in ("trip_id", *TRIP_VALUES)}
        for trip_id in range(300)
    ]
    assert warehouse.table("malformed_lines").isEmpty()


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (TRIP_VALUES[1:], "lacks the columns fare_amount"),
        (TRIP_VALUES * 2, "does not name distinct"),
    ],
)
def test_invalid_header_raises_error_with_file_name(
    warehouse, tmp_path, columns, fault
):
    write_csv(tmp_path / "csv" / "a.csv", list(TRIP_VALUES), range(3))
    write_csv(tmp_path / "csv" / "late" / "z.csv", list(columns), range(3))
    with pytest.raises(ValueError, match=f"late/z.csv {fault}"):
        ingest_trip_files(str(tmp_path / "csv"), warehouse)
    assert not warehouse.exists("typed_trips")


@pytest.mark.parametrize("root", ["csv", "csv/", "csv/day*"])
def test_files_with_same_name_in_different_subdirectories_are_distinct(
    spark, tmp_path, root
):
    for day in ("day0", "day 1"):
        write_csv(tmp_path / "csv" / day / "trips.csv", ["trip_id"], range(1))
    with text_files(spark, f"{tmp_path}/{root}") as files:
        actual = sorted(files.lines().select("file_name", "line_no").collect())
    assert actual == [
        (f"{day}/trips.csv", line_no) for day in ("day 1", "day0") for line_no in (1, 2)
    ]


def test_untyped_part_files_are_ingested_into_one_typed_table(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_lines, "MAX_PIECE_LINES", 40)
    write_lines(read_table(spark, awkward_dir, "ride_lines"), str(tmp_path / "csv"))
    ingest_untyped(str(tmp_path / "csv"), warehouse, "rides")

    rows = warehouse.table("rides").toArrow().to_pylist()
    rows = (
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    )
    rows_by_location = {
        (row.pop("_file_name"), row.pop("_line_no")): row for row in rows
    }
    assert len(rows_by_location) == 94
    expected_row = {
        "key": "089",
        "fare_amount": 89,
        "pickup_datetime": datetime(2024, 3, 10, 2, 30),
        "tolls": 2.0,
    }
    assert rows_by_location["north/rides.csv", 91] == expected_row
    assert rows_by_location["south [old]/rides.csv", 2] == {
        "key": 'a, "b"',
        "fare_amount": 7,
        "tolls": 1.5,
    }
    assert rows_by_location["odd names.csv", 2]["a.b `c`, d"] == "$5"
    malformed_rows = sorted(warehouse.table("rides_broken").collect())
    assert [row[:2] for row in malformed_rows[:2]] == [
        ("east/rides.csv", 2),
        ("east/rides.csv", 4),
    ]
    assert malformed_rows[2:] == [
        ("south [old]/rides.csv", 5, "1,2"),
        ("south [old]/rides.csv", 6, '1,"open,3'),
    ]
