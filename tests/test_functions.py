"""Column expressions, against values worked out by hand. The damaged texts are made up for the tests."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, year

from homelake.functions import dates, numbers, text
from homelake.operators.frames import create_local_df
from tests.builders import parse_utc
from tests.comparing import values


def check(spark, expression, cases: dict, data_type: str = "string") -> None:
    rows = (
        create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_strip_removes_only_space_tab_cr_and_lf(spark):
    unchanged = ["a b", "\x0ba\x0c", "\u00a0a\u00a0", "", None]
    stripped = {" a\t": "a", "\r\na": "a", "a\n": "a", " \t": ""}
    check(spark, text.strip("x"), {**stripped, **{value: value for value in unchanged}})


def test_null_tokens_are_case_sensitive(spark):
    check(
        spark,
        text.null_if_token("x"),
        {**dict.fromkeys(text.NULL_TOKENS), "na": "na", "Null": "Null", "0": "0"},
    )


def test_normalize_code_strips_float_suffix_from_numeric_codes_only(spark):
    unchanged = ["01004", "2A004.0", "75056.00", "1.5", "-1.0", "NA"]
    check(
        spark,
        text.normalize_code("x"),
        {
            "75056.0": "75056",
            ".0": None,
            "": None,
            **{value: value for value in unchanged},
        },
    )


def test_normalize_category_matches_upper_and_lower_case(spark):
    cases = {
        "Maison": "Maison",
        "MAISON": "Maison",
        "d": "D",
        "Maisonnette": None,
        None: None,
    }
    check(spark, text.normalize_category("x", ["Maison", "D"]), cases)


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    invalid = [
        "1e3",
        "1d",
        "+5",
        "5.",
        ",5",
        "1 000,00",
        "1,000.5",
        "40 m²",
        "NaN",
        "Infinity",
        "0x10",
        "٥",
        "",
        None,
    ]
    valid = {
        "215000,50": 215000.5,
        "61.25": 61.25,
        "-3": -3.0,
        "007": 7.0,
        " \t12\r\n": 12.0,
    }
    valid |= {"215000,00": 215000.0, "9" * 15: 1e15 - 1, "1" + "0" * 30 + ",00": 1e30}
    check(spark, text.parse_decimal("x"), {**valid, **dict.fromkeys(invalid)})


def test_parse_day_first_accepts_only_valid_dates_in_range(spark):
    invalid = [
        "31/02/2020",
        "29/02/2100",
        "0/1/2020",
        "1/13/2020",
        "2020-01-07",
        "07/01/20",
        "31/12/1677",
        "1/1/2262",
    ]
    valid = {
        "1/2/2020": date(2020, 2, 1),
        "29/02/2020": date(2020, 2, 29),
        "01/01/1678": date(1678, 1, 1),
    }
    check(
        spark,
        dates.parse_day_first("x"),
        {**valid, **dict.fromkeys([*invalid, "1/2/2020\n", None])},
    )


def test_parse_iso_day_rejects_timestamps_and_short_formats(spark):
    invalid = [
        "2020-3-5",
        "2020-03-15T10:00:00",
        "2020-03-15 ",
        "2020-03",
        "2020",
        "2021-02-29",
        "0020-03-15",
        None,
    ]
    check(
        spark,
        dates.parse_iso_day("x"),
        {"2261-12-31": date(2261, 12, 31), **dict.fromkeys(invalid)},
    )


def test_accepted_years_match_nanosecond_timestamp_range(spark):
    dates_df = spark.range(10_000).selectExpr("format_string('%04d-06-15', id) AS x")
    assert values(
        dates_df.select(year(dates.parse_iso_day("x")).alias("year")).dropna()
    ) == list(range(1678, 2262))


def test_quarter_label(spark):
    cases = {
        date(2020, 3, 31): "2020Q1",
        date(2020, 4, 1): "2020Q2",
        date(2021, 12, 31): "2021Q4",
        None: "",
    }
    check(spark, dates.quarter_label("x"), cases, "date")


def test_dates_and_formatted_timestamps_use_utc(spark):
    near_midnight = parse_utc("2021-04-12 23:30:59.9")
    pre_epoch = parse_utc("1969-12-31 23:59:59.5")
    check(
        spark,
        dates.utc_date("x"),
        {near_midnight: date(2021, 4, 12), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        spark,
        dates.format_utc_timestamp("x"),
        {near_midnight: "20210412_233059", pre_epoch: "19691231_235959"},
        "timestamp",
    )


def test_build_commune_code_pads_without_truncating(spark):
    rows = [("92", "12"), ("971", "101"), ("1", "1234"), ("2A", None)]
    codes = (
        create_local_df(spark, rows, "dept string, town string")
        .select(text.build_commune_code("dept", "town"))
        .collect()
    )
    assert [row[0] for row in codes] == ["92012", "97101", "11234", None]


@pytest.mark.parametrize("decimals", [0, 1, 2, 3])
def test_round_half_even_matches_numpy(spark, decimals):
    edge_cases = [0.5, 1.5, 2.5, -2.5, 0.25, 0.35, 2.675, 1.005, 0.0125, 1234567.8945]
    cases = {value: float(np.round(value, decimals)) for value in edge_cases}
    check(spark, numbers.round_half_even(col("x"), decimals), cases, "double")


def test_percent_is_null_for_zero_or_null_denominator(spark):
    check(
        spark,
        numbers.percent(lit(1), "x", 1),
        {3: 33.3, 16: 6.2, 0: None, None: None},
        "bigint",
    )


def test_count_pairs_supports_results_beyond_bigint_range(spark):
    check(spark, numbers.count_pairs(col("x"), col("x")), {10**12: 10**24}, "bigint")


def test_correlation_is_zero_where_undefined(spark):
    groups = {
        "single": [(1, 1)],
        "constant": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "constant once paired": [(1, 1), (1, 2), (5, None)],
        "gap": [(1, 1), (2, None), (3, 3), (4, 5)],
    }
    df = create_local_df(
        spark,
        [(key, *pair) for key in groups for pair in groups[key]],
        "k string, x double, y double",
    )
    correlations = dict(
        df.groupBy("k").agg(numbers.correlation(col("x"), col("y"))).collect()
    )
    assert correlations == {
        "single": 0.0,
        "constant": 0.0,
        "constant once paired": 0.0,
        "gap": 0.982,
    }
