"""Tests for the CLI, run in-process against the shared test Spark session."""

import pytest

from tests.builders import build_export_json, record, collect_rows, write_tables
from voltledger.catalog import named_queries
from voltledger.cli import main
from voltledger.plans.loading.importing import import_report
from voltledger.schema import KEY
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable

FIELDS = [KEY, "state", "county", "ev_type"]


def run_cli(*args):
    return main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "flags",
    [
        ["--skip-load", "--skip-reports", "--skip-build"],
        ["--skip-load", "--skip-rep"],
        ["--skip-reports"],
        ["--skip-load"],
        ["--skip-load", "--skip-reports", "--top-counties", "-1"],
    ],
)
def test_invalid_arguments_are_rejected_without_side_effects(tmp_path, flags):
    with pytest.raises(SystemExit) as exc_info:
        run_cli("run", "--table", tmp_path / "table", *flags)
    assert exc_info.value.code == 2 and not (tmp_path / "table").exists()


def test_run_handles_load_reports_failure_and_reset(spark, tmp_path, capsys):
    exports = tmp_path / "exports"
    table = StoredTable(spark, tmp_path / "table")
    exports.mkdir()
    rows = [["1", "WA", "Ash"], ["2", "WA", "Ash"], ["3", "WA", "Elm"]]
    (exports / "1.json").write_text(build_export_json(FIELDS, rows))
    args = [
        "run",
        "--table",
        table.location,
        "--exports",
        exports,
        "--reports",
        tmp_path / "out",
    ]

    assert run_cli(*args, "--top-counties", 1) == 0
    assert collect_rows(
        Snapshot.latest(spark, tmp_path / "out").read("top_counties")
    ) == [("Ash", 2)]
    assert "|Ash   |2       |" in capsys.readouterr().out

    (exports / "2.json").write_text(
        build_export_json(FIELDS, [["4", "WA", "Elm", "Hydrogen"]])
    )
    (exports / "3.json").write_text(build_export_json(FIELDS, [["5", "WA", "Elm"]]))
    assert run_cli(*args) == 1 and table.rows().count() == 3
    assert (
        run_cli(*args, "--skip-rejected", "--skip-reports") == 0
        and table.rows().count() == 4
    )
    assert (
        run_cli("show", table.location) == 0
        and "load_report:" in capsys.readouterr().out
    )
    assert run_cli("show", table.location, "load_report") == 0
    assert "record 0 has invalid ev_type" in capsys.readouterr().out
    assert (
        run_cli(*args, "--reset", "--skip-load", "--skip-reports") == 0
        and table.rows().isEmpty()
    )
    assert Snapshot.latest(spark, tmp_path / "out").version == 1


def test_resume_loads_only_new_files(spark, tmp_path):
    exports = tmp_path / "exports"
    table = StoredTable(spark, tmp_path / "table")
    exports.mkdir()
    args = [
        "run",
        "--table",
        table.location,
        "--exports",
        exports,
        "--skip-reports",
        "--resume",
    ]
    for index in (2, 1):
        (exports / f"{index}.json").write_text(
            build_export_json(FIELDS, [[None, "WA", str(index)]])
        )
        assert run_cli(*args) == 0
    assert sorted(collect_rows(table.rows(), "id", "county")) == [(1, "2"), (2, "1")]


def test_imported_rows_are_available_to_sql_and_reports(spark, small_dir, tmp_path):
    table_args = ["--table", tmp_path / "table"]
    assert run_cli("reports", *table_args, "--reports", tmp_path / "reports") == 1
    assert run_cli("import", f"{small_dir}/registrations.parquet", *table_args) == 0
    assert (
        run_cli("reports", *table_args, "--reports", tmp_path / "reports", "--show", 0)
        == 0
    )
    assert run_cli("cluster", "--by", "city", "make", *table_args) == 0

    statement = (
        "SELECT id FROM ev.ev_registrations JOIN ev_registrations USING (id) LIMIT :n"
    )
    assert (
        run_cli(
            "sql",
            statement,
            "--values",
            '{"n": 3}',
            *table_args,
            "--output",
            tmp_path / "ids",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "ids")).count() == 3


def test_stream_processes_inbox_files(spark, tmp_path):
    write_tables(tmp_path, feed_records=[record(1, "A"), record(2, "B", ev_type="?")])
    (tmp_path / "inbox").mkdir()
    (tmp_path / "feed_records.parquet").rename(tmp_path / "inbox" / "1.parquet")
    path_args = ["--inbox", tmp_path / "inbox", "--output", tmp_path / "o"]
    assert run_cli("stream", "validate", *path_args) == 0
    assert collect_rows(Snapshot.latest(spark, tmp_path / "o").read("clean"), KEY) == [
        ("A",)
    ]


def test_queries_are_listed_and_run_by_name(spark, small_dir, capsys):
    assert run_cli("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *named_queries()
    ]
    assert run_cli("query", "range_by_type", "--data", small_dir) == 0
    assert "median_range" in capsys.readouterr().out


def test_explicit_file_loads_with_any_extension_but_cannot_be_resumed(spark, tmp_path):
    export_path = tmp_path / "download.txt"
    table = StoredTable(spark, tmp_path / "table")
    export_path.write_text(build_export_json(FIELDS, [["1", "WA", "Ash"]]))
    args = ["run", "--table", table.location, "--skip-reports", "--exports"]
    assert run_cli(*args, export_path, "--reset") == 0 and table.rows().count() == 1
    with pytest.raises(SystemExit, match="2"):
        run_cli(*args, export_path, "--resume")

    (tmp_path / "nothing").mkdir()
    assert (
        run_cli(*args, tmp_path / "nothing", "--reset") == 1
        and table.rows().count() == 1
    )


def test_failed_run_saves_all_rejection_reasons(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for index in range(25):
        (tmp_path / "exports" / f"{index}.json").write_text("{")
    table_path = tmp_path / "table"
    assert (
        run_cli(
            "run",
            "--table",
            table_path,
            "--exports",
            tmp_path / "exports",
            "--skip-reports",
        )
        == 1
    )
    assert run_cli("compact", table_path, "load_report") == 0
    assert Snapshot.latest(spark, table_path).read("load_report").count() == 25


def test_import_with_duplicate_id_or_key_is_rejected_and_reported(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")

    def run_import(name, rows, *flags):
        source = write_tables(tmp_path / name, registrations=rows)
        return run_cli(
            "import",
            f"{source}/registrations.parquet",
            "--table",
            table.location,
            *flags,
        )

    assert (
        run_import("twice", [{"id": 4}, {"id": 4}], "--in-place") == 1
        and table.rows().isEmpty()
    )
    assert collect_rows(import_report(table)) == [("id", "4", 0, 2, 4, 4)]
    assert run_import("first", [{"id": 1, KEY: "A"}, {"id": 2}]) == 0
    assert run_import("clash", [{"id": 7, KEY: "A"}, {"id": 8}], "--add") == 1
    assert collect_rows(import_report(table)) == [(KEY, "A", 1, 1, 1, 7)]
    assert run_import("sound", [{"id": 9}], "--add") == 0 and table.rows().count() == 3
    assert table.snapshot().properties["last_id"] == 9
