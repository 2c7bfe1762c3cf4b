"""Tests for analysis edge cases, the analysis suite runner, and the error bounds of approximate results."""

from collections import Counter
from math import inf
from pathlib import Path

import numpy as np
import pytest

from homelake.catalog import sql_definition
from homelake.operators.frames import cast_counts_to_bigint
from homelake.plans.analyses import (
    anticipation,
    bands,
    discount,
    evolution,
    premium,
    queries,
    ratings,
    sketches,
    spatial,
)
from homelake.plans.analyses.suite import ANALYSES, Analysis, run_analyses
from homelake.plans.silver.cleaning import clean_cert_register
from homelake.sources.registers import CERT_RECORDS
from tests.builders import (
    cert,
    make_cleaned_certs,
    make_cleaned_sales,
    make_df,
    make_gold_df,
    sale,
)
from tests.comparing import assert_same_table, run_sql, values


def test_discount_weights_sales_by_commune_cert_count(spark):
    sales = [
        sale("100", "1", town="1"),
        sale("400", "1", town="2"),
        sale("9999", "1", town=None),
    ]
    ratings_by_commune = {"92001": "DFFF", "92002": "DF", None: "DG"}
    certs = [
        cert(rating, town=commune)
        for commune, commune_ratings in ratings_by_commune.items()
        for rating in commune_ratings
    ]
    result_df = discount.discount_vs_d(
        make_cleaned_sales(spark, sales), make_cleaned_certs(spark, certs)
    )
    assert values(result_df) == [("D", 2, 250.0, None), ("F", 4, 175.0, 30.0)]


@pytest.mark.parametrize(
    "banding, expected",
    [
        (bands.SIZE, {999: "large_homes", 1000: "large_homes", 1001: "small_homes"}),
        (
            bands.PROPERTY_TYPE,
            {899: "houses", 900: "mixed", 1100: "mixed", 1101: "flats"},
        ),
        (
            bands.DENSITY,
            {
                649: "rural",
                900: "rural",
                1050: "suburban",
                1200: "urban",
                1201: "very_urban",
            },
        ),
        (bands.PRICE_SEGMENT, {900: "affordable", 1000: "middle", 1100: "upper"}),
        (bands.PRICE_SEGMENT, {1000: "affordable"}),
    ],
)
def test_band_thresholds_use_strict_comparison(spark, banding, expected):
    gold_df = make_gold_df(spark, {str(price): [price] for price in expected})
    assert (
        dict(values(bands.dept_bands(gold_df, banding), "mean_price", "band"))
        == expected
    )


def test_band_report_handles_no_inefficient_homes_no_certs_and_empty_bands(spark):
    report_df = bands.band_report(
        make_gold_df(spark, {"92": [3000], "59": [1000]}, class_c={"92": 4}),
        bands.PROPERTY_TYPE,
    )
    assert values(report_df, "band", "depts", "n_homes", "efficient_per_leaky") == [
        ("flats", ["92"], 4, inf),
        ("houses", ["59"], 0, None),
        ("mixed", [], 0, None),
    ]


def test_zero_price_returns_null_without_raising(spark):
    gold_df = make_gold_df(
        spark, {"92": [0, 0]}, class_a={"92": 1}, class_b={"92": 1}, class_d={"92": 1}
    )
    assert values(evolution.price_growth(gold_df), "growth_pct") == [None, None]
    assert values(premium.premium_by_dept(gold_df), "mean_premium_pct") == [None, None]
    assert values(
        anticipation.dept_trend_stability(gold_df), "price_trend", "stability"
    ) == [(0.0, None)]


def test_dept_extremes_breaks_ties_by_lowest_code(spark):
    extremes_df = spatial.dept_extremes(
        make_gold_df(spark, {"92": [3], "59": [3], "34": [1], "2A": [1]})
    )
    assert values(extremes_df) == [("59", "2A", None, 4)]


def test_price_trend_is_computed_per_department(spark):
    trends_df = anticipation.dept_trend_stability(
        make_gold_df(spark, {"34": [1, 2, 3], "59": [9, 6, 3, 0], "92": [5]})
    )
    assert values(trends_df, "dept", "price_trend") == [("34", 1.0), ("59", -1.0)]


def test_suite_outputs_match_sql_definitions(spark, odd_dir, tmp_path):
    statuses = {
        row.analysis: row
        for row in queries.business_analyses_run(
            spark, odd_dir, str(tmp_path)
        ).collect()
    }
    assert len(statuses) == 9
    for analysis in ANALYSES:
        expected = {
            name: run_sql(sql_definition(name), odd_dir) for name in analysis.results
        }
        assert statuses[analysis.name][1:] == (
            "ok",
            next(iter(expected.values())).num_rows,
            None,
        )
        for name, expected_table in expected.items():
            assert_same_table(
                spark.read.parquet(f"{tmp_path}/analyses/{name}").toArrow(),
                expected_table,
            )


def test_failed_analysis_does_not_abort_suite(spark, out):
    failing_analysis = Analysis(
        "broken",
        {"gold": ()},
        {"never": lambda gold: gold.selectExpr("int(raise_error('boom')) AS x")},
    )
    gold_df = make_gold_df(spark, {"92": [1000]}).drop("year")
    status_df = run_analyses(
        make_cleaned_sales(spark, []),
        make_cleaned_certs(spark, []),
        gold_df,
        out,
        [failing_analysis, *ANALYSES[:4]],
    )
    statuses = {row.analysis: row for row in status_df.collect()}
    assert [name for name, row in statuses.items() if row.status == "ok"] == ["spatial"]
    assert (
        "boom" in statuses["broken"].message
        and "gold: year" in statuses["evolution"].message
    )
    assert (
        statuses["discount"].n_rows == 0
        and Path(out, "analyses/dept_extremes").is_dir()
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    sales_pdf = run_sql(sql_definition("clean_sales"), tables).to_pandas()
    estimates = queries.approx_price_quantiles(spark, tables).collect()
    assert (
        len(estimates)
        == sales_pdf.groupby(["dept", "year"]).ngroups + sales_pdf.year.nunique()
    )
    for row in estimates:
        prices = np.sort(
            sales_pdf.price_m2[
                (sales_pdf.year == row.year)
                & ((sales_pdf.dept == row.dept) | (row.level == "all"))
            ]
        )
        assert row.n_sales == len(prices)
        for percentile in (10, 25, 50, 75, 90):
            ranks = np.flatnonzero(prices == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(prices)).min()
                <= len(prices) / 1000 + 1
            )


def test_merged_quantile_sketches_stay_within_error_bound_for_large_groups(spark):
    ranks_df = spark.range(1, 600_001, numPartitions=300)
    sales_df = ranks_df.selectExpr(
        "string(id % 3) AS dept", "2020 AS year", "double(id) AS price_m2"
    )
    for row in sketches.price_quantiles(sales_df).collect():
        assert row[4:] == pytest.approx(
            [600_000 * q for q in sketches.QUANTILES.values()], abs=600
        )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    certs_pdf = run_sql(sql_definition("clean_certs"), tables).to_pandas()
    estimates = queries.approx_distinct_certs(spark, tables).collect()
    assert len(estimates) == certs_pdf.dept.nunique() + 1
    for row in estimates:
        group_pdf = (
            certs_pdf if row.level == "all" else certs_pdf[certs_pdf.dept == row.dept]
        )
        assert row.n_rows == len(group_pdf)
        exact_counts = (group_pdf.cert_id.nunique(), group_pdf.commune.nunique())
        assert (row.est_certs, row.est_communes) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_finds_heavy_hitter_communes_with_exact_counts(spark, tables):
    commune_counts = Counter(
        run_sql(sql_definition("clean_sales"), tables)["commune"]
        .drop_null()
        .to_pylist()
    )
    expected = [
        (commune, n, commune_counts.total())
        for commune, n in sorted(commune_counts.items())
        if n >= 0.002 * commune_counts.total()
    ]
    assert values(queries.approx_busy_communes(spark, tables)) == expected


def test_confidence_interval_matches_classical_bootstrap(spark):
    rng = np.random.default_rng(4)
    prices = rng.integers(1000, 5000, 300)
    n_d = rng.integers(1, 5, 300)
    n_f = rng.poisson(4000 / prices)
    sales = [
        sale(str(price), "1", town=str(commune)) for commune, price in enumerate(prices)
    ]
    certs = [
        cert(rating, town=f"92{commune:03d}")
        for commune in range(300)
        for rating in "D" * n_d[commune] + "F" * n_f[commune]
    ]

    def compute_discount(communes: np.ndarray) -> float:
        return 100 - 100 * np.average(
            prices[communes], weights=n_f[communes]
        ) / np.average(prices[communes], weights=n_d[communes])

    bootstrap_discounts = [
        compute_discount(rng.integers(0, 300, 300)) for _ in range(4000)
    ]
    result_df = discount.discount_confidence_interval(
        make_cleaned_sales(spark, sales), make_cleaned_certs(spark, certs)
    )
    f_row, g_row = sorted(result_df.collect())
    assert f_row.discount_pct == pytest.approx(compute_discount(np.arange(300)))
    assert [f_row.ci_low, f_row.ci_high] == pytest.approx(
        np.percentile(bootstrap_discounts, [2.5, 97.5]),
        abs=0.3 * np.std(bootstrap_discounts),
    )
    assert (g_row.discount_pct, g_row.ci_low, g_row.n_resamples) == (None, None, 0)


def test_jackknife_standard_error_is_numerically_stable_with_extreme_outlier(spark):
    communes = {"1": ("100", "DF"), "2": ("300", "D"), "3": ("1" + "0" * 19, "DF")}
    sales = [sale(value, "1", town=commune) for commune, (value, _) in communes.items()]
    certs = [
        cert(rating, town=f"9200{commune}")
        for commune, (_, commune_ratings) in communes.items()
        for rating in commune_ratings
    ]
    f_row, _ = sorted(
        discount.discount_standard_error(
            make_cleaned_sales(spark, sales), make_cleaned_certs(spark, certs)
        ).collect()
    )
    # Leave-one-out F/D price ratios: 2 without commune 1, 1 without commune 2, and 0.5 without commune 3.
    assert (f_row.min_without_one, f_row.max_without_one) == pytest.approx((-100, 50))
    assert f_row.std_error == pytest.approx(np.sqrt(2 * np.var([-100, 0, 50])))


def test_bigint_overflow_returns_null_and_logs_exact_count(spark, caplog):
    counts_df = spark.sql(f"SELECT explode(array({2**63 - 1}BD, {2**63}BD)) AS n_pairs")
    assert values(cast_counts_to_bigint(counts_df, "n_pairs")) == [None, 2**63 - 1]
    assert str(2**63) in caplog.text and str(2**63 - 1) not in caplog.text


def test_construction_eras_include_start_year_and_end_at_cert_issue_year(spark):
    rating_by_construction_year = {
        1948: "G",
        1949: "F",
        1974: "D",
        2020: "A",
        2021: "B",
        1: "B",
        None: "N",
    }
    raw_df = make_df(
        spark,
        CERT_RECORDS,
        [
            cert(rating, annee_construction=year)
            for year, rating in rating_by_construction_year.items()
        ],
    )
    eras_df = ratings.class_mix_by_era(
        clean_cert_register(raw_df, ["annee_construction"])
    )
    assert values(eras_df, "era", "n_certs", "class_f_pct") == [
        ("1949_1974", 2, 50.0),
        ("before_1949", 1, 0.0),
        ("from_2013", 1, 0.0),
        ("unknown", 2, 0.0),
    ]


def test_class_corrections_compare_first_and_latest_rated_versions(spark):
    rating_histories = {"1": "GFE", "2": "GEN", "3": "DF", "4": "CC", "5": "NA"}
    certs = [
        cert(rating, numero_dpe=cert_id)
        for cert_id, history in rating_histories.items()
        for rating in history
    ]
    assert values(
        ratings.class_corrections(make_cleaned_certs(spark, certs + [cert()] * 2))
    ) == [
        ("C", "C", 1, 0, "none"),
        ("D", "F", 1, -2, "in"),
        ("G", "E", 2, 2, "out"),
    ]
