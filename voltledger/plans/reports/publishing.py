"""Run the six reports on one table version, publish them atomically and union their rows."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StringType

from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.plans.reports import business
from voltledger.schema import MONEY
from voltledger.sources.snapshots import Snapshot

_STACKED_TYPES = {
    "label_1": StringType(),
    "label_2": StringType(),
    "label_3": StringType(),
    "n": LongType(),
    "avg_value": MONEY,
    "median_value": MONEY,
    "p90_value": MONEY,
}


@dataclass(frozen=True)
class ReportLimits:
    """Configurable top-N limits for the reports."""

    counties: int = business.TOP_COUNTIES
    models_per_city: int = business.TOP_MODELS_PER_CITY
    utilities: int = business.TOP_UTILITIES


@dataclass(frozen=True)
class _ReportSpec:
    """A report's stacked column names and sort order (section, then measure descending)."""

    columns: tuple[str, ...]
    by_first_label: bool = False
    measure: str = "n"


_REPORT_SPECS = {
    "top_counties": _ReportSpec(("label_1", "n")),
    "top_models_per_city": _ReportSpec(
        ("label_1", "label_2", "label_3", "n"), by_first_label=True
    ),
    "range_by_type": _ReportSpec(
        ("label_1", "n", "avg_value", "median_value"), by_first_label=True
    ),
    "msrp_by_zip": _ReportSpec(
        ("label_1", "n", "avg_value", "median_value", "p90_value"), measure="avg_value"
    ),
    "top_utilities": _ReportSpec(("label_1", "n")),
    "top_counties_per_utility": _ReportSpec(
        ("label_1", "label_2", "n"), by_first_label=True
    ),
}


def publish_reports(
    registrations: DataFrame, location: str, limits: ReportLimits = ReportLimits()
) -> Snapshot:
    """Write each sorted report to its own directory and publish all six atomically."""
    reports = {
        "top_counties": business.top_counties(registrations, limits.counties),
        "top_models_per_city": business.top_models_per_city(
            registrations, limits.models_per_city
        ),
        "range_by_type": business.range_by_type(registrations),
        "msrp_by_zip": business.msrp_by_zip(registrations),
        "top_utilities": business.top_utilities(registrations, limits.utilities),
        "top_counties_per_utility": business.top_counties_per_utility(registrations),
    }
    return (
        Snapshot.latest(registrations.sparkSession, location).write(reports).publish()
    )


def _to_stacked_schema(report: DataFrame, name: str) -> DataFrame:
    spec = _REPORT_SPECS[name]
    return report.toDF(*spec.columns).select(
        lit(name).alias("report"),
        (col("label_1") if spec.by_first_label else lit("")).alias("section"),
        col(spec.measure).alias("measure"),
        *(
            (col(column) if column in spec.columns else lit(None))
            .cast(dtype)
            .alias(column)
            for column, dtype in _STACKED_TYPES.items()
        ),
    )


def stack_reports(snapshot: Snapshot) -> DataFrame:
    """Union all published reports, numbering each report's rows from 1."""
    stacked = reduce(
        DataFrame.union,
        (_to_stacked_schema(snapshot.read(name), name) for name in _REPORT_SPECS),
    )
    sort_keys = ["section", -col("measure"), "label_1", "label_2", "label_3"]
    return ordered_scan(stacked, ["report"], sort_keys, earlier=rows_before()).select(
        "report", (col("earlier") + 1).alias("line_no"), *_STACKED_TYPES
    )


def read_report(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a published report and re-sort it, since a file scan does not guarantee row order."""
    report = snapshot.read(name)
    spec = _REPORT_SPECS[name]
    column_map = dict(zip(spec.columns, report.columns))
    label_cols = [
        original
        for stacked, original in column_map.items()
        if stacked.startswith("label")
    ]
    section_cols = label_cols[:1] if spec.by_first_label else []
    return report.orderBy(*section_cols, desc(column_map[spec.measure]), *label_cols)
