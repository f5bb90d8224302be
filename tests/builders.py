"""Helpers that build small test tables from dictionaries. Omitted columns default to null."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltledger import schema
from voltledger.session import create_local_df

START = datetime(2025, 1, 6, 3, 0, 0, 123456)

SCHEMAS = {
    "registrations": schema.REGISTRATIONS,
    "feed_records": schema.FEED_RECORDS,
    "export_files": schema.EXPORT_FILES,
    "load_runs": schema.LOAD_RUNS,
    "download_chunks": schema.DOWNLOAD_CHUNKS,
    "pending_records": schema.FEED_RECORDS,
}


def vehicles(*rows):
    """Build registration rows, defaulting to state WA and sequential IDs starting at 1."""
    return [
        {"id": row_id, "state": "WA", **row} for row_id, row in enumerate(rows, start=1)
    ]


def record(seq, key, load_id=1, **fields):
    return {"seq": seq, "load_id": load_id, schema.KEY: key, **fields}


def run(load_id, **flags):
    defaults = {"do_reset": False, "skip_load": False, "skip_reports": False}
    return {
        "load_id": load_id,
        "started_at": START + timedelta(weeks=load_id),
        **defaults,
        **flags,
    }


def build_export_json(fields, records):
    columns = [
        {"fieldName": field} if isinstance(field, str) else field for field in fields
    ]
    return json.dumps({"meta": {"view": {"columns": columns}}, "data": records})


def export_files(*bodies):
    """Build one export file row per body, with IDs starting at 1 and fetch times one day apart."""
    return [
        {
            "file_id": file_id,
            "fetched_at": START + timedelta(days=file_id),
            "body": body,
        }
        for file_id, body in enumerate(bodies, start=1)
    ]


def write_tables(data_dir: Path, **tables) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_rows(df, *columns):
    """Collect the DataFrame's rows as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


class DataFrameFactory:
    """Factory for test DataFrames with explicit schemas."""

    def __init__(self, spark):
        self.spark = spark

    def of(self, ddl, rows):
        table_schema = StructType.fromDDL(ddl)
        return create_local_df(
            self.spark,
            (dict(zip(table_schema.names, row)) for row in rows),
            table_schema,
        )

    def vehicles(self, *rows):
        return create_local_df(self.spark, vehicles(*rows), schema.REGISTRATIONS)

    def feed(self, *records):
        return create_local_df(self.spark, records, schema.FEED_RECORDS)

    def runs(self, *runs):
        return create_local_df(self.spark, runs, schema.LOAD_RUNS)

    def exports(self, *bodies):
        return create_local_df(self.spark, export_files(*bodies), schema.EXPORT_FILES)
