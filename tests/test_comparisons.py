"""Tests that inject data quality issues detectable only by comparing two sources."""

from tests.builders import build_export_json, record, collect_rows
from voltledger.plans.quality.comparisons import load_drift, source_agreement
from voltledger.schema import KEY


def test_detects_drift_from_dropped_field_and_renamed_label(frames):
    stored_df = frames.vehicles(*({"county": "Ash", "make": make} for make in "AAAB"))
    baseline = [
        record(n, "k", 1, state="WA", county="Ash", make=m)
        for n, m in enumerate("AAAB")
    ]
    drifted = [
        record(n, "k", 2, state="WA", make=m) for n, m in enumerate("AAAb", start=4)
    ]
    drift_df = load_drift(
        stored_df, frames.feed(*baseline, baseline[0], *drifted)
    ).where("distance > 0")
    assert sorted(
        collect_rows(drift_df, "load_id", "field_name", "distance", "top_gainer")
    ) == [
        (2, "county", 1.0, None),
        (2, "make", 0.25, "b"),
    ]


def test_source_agreement_compares_latest_cleaned_records(frames):
    fields = [KEY, "base_msrp", "city", "make"]
    exports = frames.exports(
        build_export_json(
            fields, [["A", "1", "Elm", "Old"], [None, "1", "Elm", "Acme"]]
        ),
        build_export_json(
            fields, [["A", 1500, "Birch", "Acme"], ["B", "1", "Elm", "Acme"]]
        ),
    )
    feed = frames.feed(
        record(1, "A", base_msrp="1,500.00", city="Elm", model="X"), record(2, None)
    )
    counts = {
        name: tuple(rest)
        for name, *rest in collect_rows(source_agreement(exports, feed))
    }
    assert [counts[name] for name in ("base_msrp", "city", "make", "model")] == [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
    ]
