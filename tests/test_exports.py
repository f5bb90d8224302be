"""Tests for parsing and landing JSON exports. The malformed files are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.builders import build_export_json, collect_rows
from tests.comparing import assert_same_rows
from voltledger.schema import KEY, POINT
from voltledger.sources.exports import export_records, parse_exports
from voltledger.sources.landing import (
    land_exports,
    read_landed_exports,
    read_landed_records,
)

META = '"meta":{"view":{"columns":[{"fieldName":"city"}]}}'


def parse_export_rows(exports_df, *columns):
    records_df = export_records(exports_df).where(col("record_no").isNotNull())
    return collect_rows(records_df.orderBy("file_id", "record_no"), *columns)


def test_fields_map_to_last_visible_column_descriptor(frames):
    fields = [
        {"fieldName": ":sid", "flags": ["hidden"]},
        {"name": "no field name"},
        KEY,
        "county",
        {"fieldName": "city", "flags": ["hidden", "other"]},
        "county",
        {"fieldName": "make", "flags": ["hidden"]},
        "Model",
    ]
    too_long = ["s", "x", "100", "Shadowed", " Birch ", "Ash", "Acme", "One", 9]
    records = [too_long, ["s", "x", 101], None]
    exports_df = frames.exports(
        build_export_json(fields, records),
        build_export_json(["city", KEY], [["Elm", "7"]]),
    )
    assert parse_export_rows(
        exports_df, "record_no", KEY, "county", "city", "make", "model", "misshapen"
    ) == [
        (0, "100", "Ash", " Birch ", None, None, True),
        (1, "101", None, None, None, None, True),
        (2, None, None, None, None, None, True),
        (0, "7", None, "Elm", None, None, False),
    ]


def test_export_must_be_single_strict_json_object_with_columns_and_data(frames):
    valid_json = f'{{{META},"data":[]}}'
    not_json = [
        " ",
        "null",
        "<html>busy</html>",
        valid_json[:-1],
        f"[{valid_json}]",
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f'{valid_json}],"doc":[{{}},{valid_json}',
        f"\N{ZERO WIDTH NO-BREAK SPACE}{valid_json}",
        json.dumps(valid_json),
        valid_json.replace('"', "'"),
        *(
            f'{{{META},"data":[[{cell}]]}}'
            for cell in ("NaN", "01", "1,", '"\\q"', '"a\tb"', "+1")
        ),
    ]
    expected = {
        f" {valid_json}\n": None,
        f'{{"data":[[1]],"other":{{"data":1}},{META}}}': None,
        f'{{{META},"data":1,"data":[]}}': None,
        None: "empty",
        "": "empty",
        **dict.fromkeys(not_json, "not_json"),
        "{}": "no_columns",
        '{"meta":[1],"data":[]}': "no_columns",
        '{"meta":{"view":{"columns":"[]"}},"data":[]}': "no_columns",
        f"{{{META}}}": "no_data",
        **{
            f'{{{META},"data":{data}}}': "no_data"
            for data in ("null", '"[]"', '""', '{"a":[]}')
        },
    }
    errors = collect_rows(
        parse_exports(frames.exports(*expected)).orderBy("file_id"), "file_fault"
    )
    assert {body: error for body, (error,) in zip(expected, errors)} == expected


def test_wrongly_typed_elements_preserve_array_positions(frames):
    city = {"fieldName": "city", "flags": "hidden"}
    columns = [5, '{"fieldName":"make"}', {"fieldName": 7}, None, city]
    data = [
        [0, 1, 2, 3, "Birch"],
        '[0,1,2,3,"text"]',
        {"4": "x"},
        7,
        [0, 1, 2, 3, {"a": [True]}],
    ]
    exports_df = frames.exports(
        json.dumps({"meta": {"view": {"columns": columns}}, "data": data})
    )
    assert collect_rows(parse_exports(exports_df), "layout") == [
        ([None, None, None, None, "city"],)
    ]
    assert parse_export_rows(exports_df, "city") == [
        ("Birch",),
        (None,),
        (None,),
        (None,),
        ('{"a":[true]}',),
    ]


def test_numbers_are_parsed_without_precision_loss(frames):
    long_decimal = "1.00499999999999999999"
    cells = f'12.0, {"9" * 30}, {long_decimal}, {{"coordinates": [1e999, -{long_decimal}]}}, "a\\"{long_decimal},"'
    fields = ["model_year", KEY, "base_msrp", POINT, "city"]
    exports_df = frames.exports(
        build_export_json(fields, [["cells"]]).replace('"cells"', cells)
    )
    assert parse_export_rows(exports_df, *fields) == [
        (
            "12.0",
            "9" * 30,
            long_decimal,
            f'{{"coordinates":[1e999,-{long_decimal}]}}',
            f'a"{long_decimal},',
        )
    ]


def test_large_file_with_malformed_record_is_fully_parsed(frames):
    records = [[f'say "{number}"', 0.1 + 0.2] for number in range(30_000)] + [
        "no array"
    ]
    rows = parse_export_rows(
        frames.exports(build_export_json(["city", "base_msrp"], records)), "city"
    )
    assert len(rows) == 30_001 and rows[-2:] == [('say "29999"',), (None,)]


def test_landed_files_round_trip_byte_for_byte(spark, frames, tmp_path):
    exports_df = frames.exports("{}", "", None, "two\r\nlines\n", "\N{AUTOMOBILE}")
    landing_dir = tmp_path / "odd name 100%"
    for _ in range(2):
        land_exports(exports_df, landing_dir)
    assert sorted(path.stat().st_size for path in landing_dir.iterdir()) == [
        0,
        0,
        2,
        4,
        11,
    ]
    assert_same_rows(
        read_landed_exports(spark, landing_dir).collect(),
        exports_df.fillna("").collect(),
    )


def test_fetch_timestamp_in_dst_gap_is_preserved(spark, frames, settings, tmp_path):
    rows = [(-5, datetime(2025, 3, 9, 2, 30, 0, 7), "{}")]
    with settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        exports_df = frames.of(
            "file_id long, fetched_at timestamp_ntz, body string", rows
        )
        land_exports(exports_df, tmp_path)
        assert collect_rows(read_landed_exports(spark, tmp_path)) == rows


def test_external_file_names_require_only_a_file_id(spark, tmp_path):
    (tmp_path / "7.json").write_bytes(b'{"\xff":1}')
    (tmp_path / "notes.txt").write_text("not an export")
    [file] = parse_exports(read_landed_exports(spark, tmp_path)).collect()
    assert (file.file_id, file.file_fault) == (
        7,
        "not_json",
    ) and file.fetched_at is not None

    (tmp_path / "rows.json").write_text("{}")
    with pytest.raises(SparkRuntimeException, match="expected a name"):
        read_landed_exports(spark, tmp_path).collect()


def test_duplicate_file_ids_are_rejected(spark, tmp_path):
    for name in ("7.json", "7_2025-01-06T03_17_32.json"):
        (tmp_path / name).write_text("{}")
    with pytest.raises(ValueError, match="number 7"):
        read_landed_records(spark, tmp_path)


def test_number_with_over_1000_digits_is_valid_json(frames):
    long_decimal = "1." + "1" * 1100
    fields = ["base_msrp", {"fieldName": "wide"}, {"fieldName": "city", "id": "wide"}]
    bodies = [
        build_export_json(fields, [["wide", 0, "Ash"], *malformed])
        for malformed in ([], ["no array"])
    ]
    exports_df = frames.exports(
        *(body.replace('"wide"', long_decimal) for body in bodies)
    )
    assert (
        collect_rows(parse_exports(exports_df), "layout")
        == [(["base_msrp", None, "city"],)] * 2
    )
    assert (
        parse_export_rows(exports_df, "base_msrp", "city").count((long_decimal, "Ash"))
        == 2
    )
