"""Tests that reading an export in chunks gives the same result as parsing the whole file.

The edge-case and corrupted files are synthetic.
"""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tests.builders import build_export_json, collect_rows
from tests.comparing import assert_matches_definition, assert_same_rows
from voltledger.plans.loading.staging import publish_export_records, stage_exports
from voltledger.schema import KEY, POINT
from voltledger.sources import large_exports
from voltledger.sources.byte_ranges import with_bytes
from voltledger.sources.exports import export_records
from voltledger.sources.landing import land_exports, read_landed_records
from voltledger.sources.tables import read_export_archive

META = {"view": {"columns": [{"fieldName": name} for name in (KEY, "city", POINT)]}}
JSON_EDGE_CASE_STRINGS = [
    '"],["',
    "\\",
    '\\"',
    "\\" * 70,
    "],[" * 40,
    '{"data":[',
    ":",
    "\N{AUTOMOBILE}" * 9,
]


def generate_edge_case_records(rng, count):
    def build_record(number):
        return [
            str(number),
            rng.choice(JSON_EDGE_CASE_STRINGS),
            rng.choice([{"coordinates": [1, 2]}, [[]]]),
        ]

    malformed = [None, [], 7, "a,b", {"a": 1, "b": 2}]
    return [
        rng.choice([build_record(number)] * 6 + malformed) for number in range(count)
    ]


def generate_edge_case_exports():
    rng = random.Random(3)
    data = generate_edge_case_records(rng, 40)
    other = generate_edge_case_records(rng, 90)
    members = {str(number): [number] for number in range(300)}
    documents = [
        {"meta": META, "data": data},
        {"data": data, "meta": META},
        {"other": other, "data": data, "meta": META},
        {
            "meta": {**members, **META, **{f"x{name}": 1 for name in members}},
            "data": data[:3],
        },
        {"meta": META, "data": members},
        {"meta": other, "data": data},
        {"meta": META, "data": [["x" * 5000]]},
        [data],
    ]
    bodies = [json.dumps(document, ensure_ascii=False) for document in documents]
    valid_json = bodies[0]
    bodies += [
        json.dumps(documents[0], indent=2),
        f'{{"data":{json.dumps(other)},{valid_json[1:]}',
    ]
    bodies += [
        valid_json[:-2],
        valid_json + valid_json,
        f'{valid_json[:-2]},{" " * 300},{json.dumps(data)[1:]}}}',
    ]
    for offset in rng.sample(range(len(valid_json)), 40):
        bodies.append(
            valid_json[:offset]
            + rng.choice(["", *'"[]{},:\\x'])
            + valid_json[offset + 1 :]
        )
    return bodies


@pytest.mark.parametrize("chunk_bytes", [7, 150])
def test_chunked_read_matches_whole_file_loads_and_records(
    spark, frames, tmp_path, chunk_bytes
):
    exports_df = frames.exports(*generate_edge_case_exports())
    landing_dir = tmp_path / "odd name 100%"
    land_exports(exports_df, landing_dir)
    whole_file = stage_exports(export_records(exports_df))
    chunked = stage_exports(read_landed_records(spark, landing_dir, chunk_bytes))
    reasons = {reason for (reason,) in collect_rows(chunked.loads, "reason")}
    assert reasons == {None, "not_json", "no_columns", "no_data"}
    assert_same_rows(chunked.loads.collect(), whole_file.loads.collect())
    assert_same_rows(
        chunked.accepted_records().collect(), whole_file.accepted_records().collect()
    )


def test_chunked_read_of_sample_exports_matches_sql_definition(
    spark, small_dir, tmp_path
):
    land_exports(read_export_archive(spark, small_dir), tmp_path / "landing")
    landed_df = read_landed_records(spark, tmp_path / "landing", chunk_bytes=700)
    published_df = publish_export_records(landed_df, tmp_path / "staging")
    assert_matches_definition(published_df, "read_export_records", small_dir)


def test_single_file_with_any_name_is_split_across_partitions(spark, tmp_path):
    export_path = tmp_path / "all rows.json"
    export_path.write_text(
        build_export_json([KEY], [[str(number)] for number in range(5000)])
    )
    records_df = read_landed_records(spark, export_path, chunk_bytes=500)
    rows = collect_rows(records_df, "record_no", KEY, spark_partition_id())
    assert sorted(row[:2] for row in rows) == [
        (number, str(number)) for number in range(5000)
    ]
    partition_sizes = Counter(partition_id for _, _, partition_id in rows)
    assert (
        max(partition_sizes.values())
        < 2 * len(rows) / spark.sparkContext.defaultParallelism
    )


def test_large_file_with_unbalanced_quote_is_rejected_using_bounded_reads(
    spark, tmp_path, monkeypatch
):
    def with_bounded_bytes(ranges_df, name, start, end):
        is_within_limit = assert_true(col(end) - col(start) < 2000).isNull()
        return with_bytes(ranges_df.where(is_within_limit), name, start, end)

    valid_json = build_export_json([KEY], [[str(number)] for number in range(2000)])
    (tmp_path / "1.json").write_text(valid_json.replace('["3"]', '["3""]'))
    (tmp_path / "2.json").write_text(
        valid_json.replace('["999"]', "[oops]").replace("meta", "mate")
    )
    monkeypatch.setattr(large_exports, "with_bytes", with_bounded_bytes)
    staged = stage_exports(read_landed_records(spark, tmp_path, chunk_bytes=500))
    assert collect_rows(staged.loads, "reason") == [("not_json",)] * 2
