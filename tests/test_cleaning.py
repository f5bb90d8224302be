"""Tests for parsing raw strings into typed values. The malformed inputs are synthetic."""

import re
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import record, collect_rows
from voltledger.functions.numbers import exact_mean
from voltledger.functions.text import (
    WHITE_SPACE,
    split_names,
    normalize_whitespace,
    strip,
)
from voltledger.plans.loading.cleaning import validate_records, clean_records
from voltledger.schema import BEV, MONEY, PHEV, POINT

NBSP = "\N{NO-BREAK SPACE}"


def clean_field_values(frames, field, texts, *columns):
    feed = frames.feed(
        *(record(seq, "k", **{field: text}) for seq, text in enumerate(texts))
    )
    cleaned_df = clean_records(validate_records(feed)).orderBy("seq")
    rows = collect_rows(cleaned_df, *(columns or [field]), "faults")
    return dict(zip(texts, rows, strict=True))


def test_parses_integers(frames):
    expected = {
        "\t2021\n": (2021, ""),
        f"{NBSP}12": (12, ""),
        "+7": (7, ""),
        "-0": (0, ""),
        "0" * 40 + "5": (5, ""),
        "-2147483648": (-(2**31), ""),
        "2147483648": (None, "model_year"),
        "9" * 400: (None, "model_year"),
        **dict.fromkeys(
            ["", None, "12.0", "1,000", "1_000", "1e3", "1 2", "-"], (None, "")
        ),
        "\N{ARABIC-INDIC DIGIT ONE}": (None, ""),
    }
    assert clean_field_values(frames, "model_year", expected) == expected


def test_parses_prices(frames):
    valid_prices = {
        " 69,900.50 ": "69900.50",
        "1,5": "15",
        ", 7": "7",
        "1.23456789E7": "12345678.90",
        ".5": "0.50",
        "5.": "5",
        "1.005": "1.01",
        "-0.125": "-0.13",
        "1.00" + "4" + "9" * 60: "1.00",
        "9999999999.994": "9999999999.99",
        "0e999": "0",
        "1e-99999999999": "0",
    }
    expected = {
        **{text: (Decimal(value), "") for text, value in valid_prices.items()},
        **dict.fromkeys(
            ["$100", "1.5d", "0x1p3", "NaN", "inf", ".", "e5", "", None], (None, "")
        ),
        **dict.fromkeys(
            ["9,999,999,999.995", "-1e10", "1e99999999999"], (None, "base_msrp")
        ),
    }
    assert clean_field_values(frames, "base_msrp", expected) == expected


def reference_parse_price(text):
    number = text.replace(",", "").strip(WHITE_SPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number):
        return None, ""
    price = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return (price, "") if abs(price) < 10**10 else (None, "base_msrp")


PRICE_LIKE_STRINGS = st.from_regex(
    r"[ \t]?[+-]?[0459,]{0,12}\.?[0459]{0,24}(e-?[0-9]{1,2})?", fullmatch=True
)


@settings(max_examples=4, deadline=None, database=None)
@given(texts=st.lists(PRICE_LIKE_STRINGS, min_size=30, max_size=60, unique=True))
def test_price_parsing_matches_decimal_reference(frames, texts):
    assert clean_field_values(frames, "base_msrp", texts) == {
        text: reference_parse_price(text) for text in texts
    }


def test_normalizes_vehicle_types(frames):
    expected = {
        BEV: (BEV, ""),
        f"{NBSP}Battery Electric car": (BEV, ""),
        "Plug-in Hybrid": (PHEV, ""),
        "": (None, ""),
        None: (None, ""),
        " battery electric": ("battery electric", "ev_type"),
        "  ": ("", "ev_type"),
    }
    assert clean_field_values(frames, "ev_type", expected) == expected


def test_parses_geojson_points(frames):
    malformed_points = [
        '{"coordinates":[1,2,3]}',
        '{"coordinates":[1,null]}',
        '{"coordinates":[1000,"north"]}',
        '{"coordinates":[true,2]}',
        '{"coordinates":[[1],2]}',
        '{"coordinates":["1,5",2]}',
        '{"coordinates":"[1,2]"}',
        '{"coordinates":[NaN,2]}',
        '{"coordinates":[01,2]}',
        '{"coordinates":[1,2,]}',
        '{"coordinates":[1,2]} x',
        '{"coordinates":[1,2]},{}',
        '{"coordinates":[1,2]',
        '{"Coordinates":[1,2]}',
        "{'coordinates':[1,2]}",
        '[{"coordinates":[1,2]}]',
        "POINT (1 2)",
        None,
    ]
    expected = {
        '{"type":"Point","coordinates":[-122.3,47.6]}': (
            Decimal("47.6"),
            Decimal("-122.3"),
            "",
        ),
        ' {"type":{"a":1},"coordinates":["1"," 2 "]}\n': (2, 1, ""),
        '{"coordinates":[0,5e-7]}': (Decimal("0.000001"), 0, ""),
        '{"coordinates":[0,1.00000049999999999999999]}': (1, 0, ""),
        '{"coordinates":[1,95]}': (95, 1, ""),
        '{"coordinates":[1,999.9999995]}': (None, 1, "latitude"),
        '{"coordinates":[1e999,-1000]}': (None, None, "latitude,longitude"),
        **dict.fromkeys(malformed_points, (None, None, "")),
    }
    assert (
        clean_field_values(frames, POINT, expected, "latitude", "longitude") == expected
    )


def test_other_fields_are_not_trimmed(frames):
    expected = {" Birch\t": (" Birch\t", ""), "": ("", "")}
    assert clean_field_values(frames, "city", expected) == expected


def test_text_functions_handle_whitespace_consistently(frames):
    df = frames.of("text string", [(f"{WHITE_SPACE}a{WHITE_SPACE}|b||a{WHITE_SPACE}",)])
    assert collect_rows(
        df, strip("text"), normalize_whitespace("text"), split_names("text")
    ) == [(f"a{WHITE_SPACE}|b||a", "a |b||a", ["a", "b"])]


def test_exact_mean_avoids_double_rounding(frames):
    cases = [
        ("100", 20001),
        ("10.05", 10),
        ("-10.05", 10),
        ("1e24", 10**15),
        ("1e12", 2),
        ("0", 0),
    ]
    sums = frames.of(
        "total decimal(38, 2), n long", [(Decimal(total), n) for total, n in cases]
    )
    means = [mean for (mean,) in collect_rows(sums, exact_mean("total", "n", MONEY))]
    assert means == [0, Decimal("1.01"), Decimal("-1.01"), 10**9, None, None]
