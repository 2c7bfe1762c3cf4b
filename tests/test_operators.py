"""Tests that compare the generic operators with brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from homelake.operators import joins, order_statistics
from homelake.operators.clipping import clip_log_outliers
from homelake.operators.frames import (
    MissingColumnsError,
    evaluate_once,
    create_local_df,
    require_columns,
)
from homelake.operators.least_squares import fit, fit_per_group, solve_levels
from homelake.operators.numbering import number_rows
from homelake.operators.order_statistics import exact_median
from homelake.operators.profiling import profile_columns
from homelake.operators.resampling import poisson_bootstrap
from tests.brute_force import clip_by_brute_force
from tests.comparing import assert_same_rows, values
from tests.settings import session_settings


def make_grouped_df(spark, groups: dict):
    return create_local_df(
        spark,
        [(key, float(x)) for key, group in groups.items() for x in group],
        "k string, x double",
    )


@pytest.fixture
def awkward_groups():
    rng = np.random.default_rng(1)
    return {
        "single": [7],
        "far apart": [-1e300, 1e300],
        "all equal": [3.5] * 500,
        "around zero": [-2, -1e-300, -0.0, 0.0, 0.0, 1e-300, 5, 6],
        "one bin": 1000 + rng.random(2001),
        "neighbouring doubles": 1 + np.arange(300) * 2.0**-52,
        "hot value": [*rng.lognormal(8, 0.4, 1000), *[3000] * 700],
        "ever denser": 1 + 0.5 ** np.arange(8, 50).repeat(10),
    }


@pytest.mark.parametrize(
    "max_sorted_rows, max_broadcast_bytes", [(10**6, 10**6), (20, 10**6), (20, 0)]
)
def test_exact_median_on_all_code_paths(
    spark, monkeypatch, awkward_groups, max_sorted_rows, max_broadcast_bytes
):
    monkeypatch.setattr(order_statistics, "MAX_SORTED_ROWS", max_sorted_rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    actual = exact_median(make_grouped_df(spark, awkward_groups), ["k"], "x")
    assert values(actual, "k", "n", "median") == sorted(
        (k, len(x), np.median(x)) for k, x in awkward_groups.items()
    )


def test_order_statistics_at_first_interior_and_last_ranks(spark, awkward_groups):
    ranks = {"first": "1", "third": "n div 3 + 1", "last": "n"}
    actual = order_statistics.order_statistics(
        make_grouped_df(spark, awkward_groups), ["k"], "x", ranks
    )
    expected = (
        (key, min(x), sorted(x)[len(x) // 3], max(x))
        for key, x in awkward_groups.items()
    )
    assert values(actual, "k", *ranks) == sorted(expected)


def test_mean_is_independent_of_row_order(spark):
    rng = np.random.default_rng(6)
    groups = {f"{key:02d}": rng.integers(500, 5000, 40) * 100 / 61 for key in range(50)}
    actual = exact_median(make_grouped_df(spark, groups).repartition(7), ["k"], "x")
    assert values(actual, "k", "mean") == [
        (key, math.fsum(prices) / 40) for key, prices in groups.items()
    ]


def test_median_ignores_nulls_and_computes_rollups_from_input_rows(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", None), ("b", 100.0), (None, 5.0)]
    actual = exact_median(
        create_local_df(spark, rows, "k string, x double"),
        ["k"],
        "x",
        levels=[["k"], ["'both'"]],
    )
    assert values(actual) == [
        ("a", 3, 2.0, 2.0),
        ("b", 1, 100.0, 100.0),
        ("both", 4, 26.5, 2.5),
    ]


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (1/3 key 0, 1/6 null keys) and a lookup table with some duplicate keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END AS k"
    facts = spark.range(60_000, numPartitions=16).selectExpr("id", key_expr)
    return facts, spark.range(900).selectExpr("id % 800 AS k", "id AS v")


@pytest.mark.parametrize(
    "how, row_id", [("inner", "id"), ("left", None), ("left_semi", "id")]
)
def test_salted_join_matches_unsalted_join(skewed, how, row_id):
    facts, lookup = skewed
    salted = joins.join_salted(facts, lookup, ["k"], how, row_id=row_id)
    assert_same_rows(salted, facts.join(lookup, "k", how).select(*salted.columns))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(skewed, spark):
    facts, lookup = skewed
    with session_settings(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        joined = joins.join_salted(
            facts, lookup.where("v < 800"), ["k"], "left", row_id="id"
        )
        key_partition_counts = joined.groupBy("k", spark_partition_id()).count()
        assert key_partition_counts.agg(F.max("count")).first()[0] < 60_000 / 8


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.join_salted(*skewed, ["k"], "full")


def test_size_estimate_includes_string_byte_length(spark):
    assert (
        joins.estimate_size_in_bytes(
            create_local_df(spark, [(1, "é" * 500), (2, None)], "n int, s string")
        )
        == 2 * 24 + 1000
    )


def test_outlier_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    groups = {
        "single": [5],
        "all equal": [0.1] * 30,
        "equal once clipped": [2500] * 30 + [0.01],
        "heavy tails": np.exp(8 + 0.3 * rng.standard_t(2, 20_000).clip(-200, 200)),
        "inside one bin": 3000 + 0.01 * rng.standard_t(2, 2000),
        "peeled one by one": [
            *(3000 + rng.random(20) / 1000),
            *(3000 * np.exp(1e-5 * 4.0 ** np.arange(12))),
        ],
    }
    for key, *actual in clip_log_outliers(
        make_grouped_df(spark, groups), "k", "x"
    ).collect():
        assert actual == pytest.approx(
            clip_by_brute_force(groups.pop(key)), rel=1e-9
        ), key
    assert not groups


@pytest.fixture
def observations():
    rng = np.random.default_rng(3)
    df = pd.DataFrame({"g": rng.integers(0, 3, 300), "cell": rng.integers(0, 5, 300)})
    df = df.assign(
        a=rng.normal(size=300),
        b=rng.normal(50, 1, size=300),
        never=0.0,
        per_cell=df.cell * 0.1,
    )
    return df.assign(
        twice_a=2 * df.a, y=1.5 * df.a - 0.5 * df.b + df.cell + rng.normal(size=300)
    )


def fit_with_dummies(df: pd.DataFrame) -> tuple[np.ndarray, float]:
    design = np.column_stack([df[["a", "b"]], pd.get_dummies(df.cell, dtype=float)])
    coefficients, (squared_error,), *_ = np.linalg.lstsq(design, df.y)
    return coefficients[:2], np.sqrt(squared_error / len(df))


def test_absorbed_fixed_effects_match_dummy_variable_regression(spark, observations):
    model = fit(spark.createDataFrame(observations), ["a", "b"], "y", absorb=["cell"])
    coefficients, rmse = fit_with_dummies(observations)
    assert (model.n, *model.coefficients, model.rmse) == pytest.approx(
        (300, *coefficients, rmse)
    )


def test_fit_flags_unidentifiable_coefficients(spark, observations):
    model = fit(
        spark.createDataFrame(observations),
        ["a", "twice_a", "b", "never", "per_cell"],
        "y",
        absorb=["cell"],
    )
    assert model.determined.tolist() == [False, False, True, False, False]
    assert model.coefficients[2] == pytest.approx(fit_with_dummies(observations)[0][1])


def test_groups_are_fitted_independently(spark, observations):
    observations.loc[observations.g == 2, "b"] = 50.1
    fits_df = fit_per_group(
        spark.createDataFrame(observations), ["g"], ["a", "b"], "y", absorb=["cell"]
    )
    fits = {row.g: row for row in fits_df.collect()}
    for group in (0, 1):
        coefficients, rmse = fit_with_dummies(observations[observations.g == group])
        assert (*fits[group].coefficients, fits[group].rmse) == pytest.approx(
            (*coefficients, rmse)
        )
    assert fits[2].coefficients is None and fits[2].rmse is None


def test_solves_levels_only_for_nodes_connected_to_anchor():
    adjacency = np.zeros((5, 5))
    for i, j in [(0, 1), (1, 2), (3, 4)]:
        adjacency[i, j] = adjacency[j, i] = 1
    levels = solve_levels(adjacency, np.array([-1.0, 1 - 2, 2, -5, 5]), anchor=0)
    assert levels == pytest.approx([0, 1, 3, np.nan, np.nan], nan_ok=True)


def test_bootstrap_draws_are_poisson_and_deterministic(spark):
    df = spark.range(400).withColumn("one", lit(1))
    sample_sizes = values(poisson_bootstrap(df, "id", ["one"], 500, seed=1), "one")
    assert np.mean(sample_sizes) == pytest.approx(400, rel=0.01) and np.var(
        sample_sizes
    ) == pytest.approx(400, rel=0.2)
    assert (
        values(poisson_bootstrap(df.repartition(3), "id", ["one"], 500, seed=1), "one")
        == sample_sizes
    )


def test_evaluate_once_preserves_all_rows(spark):
    df = create_local_df(
        spark,
        [(1, None, None), (2, "a", 0.5), (2, "a", 0.5)],
        "id int, s string, x double",
    )
    assert_same_rows(evaluate_once(df, "s", "x"), df)


def test_require_columns_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="Missing columns in the input: a, b"):
        require_columns(spark.range(1), ["a", "id", "b"], "the input")


def test_profile_logs_missing_column_without_failing(spark, caplog):
    profile = profile_columns(
        spark.range(1, 4), ["id", "gone"], ["id", "gone"], "the input"
    )
    assert values(profile, "column_name", "n_null", "mean_value") == [
        ("gone", 3, None),
        ("id", 0, 2.0),
    ]
    assert "absent from the input: gone" in caplog.text


def test_row_numbers_are_contiguous_across_blocks(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS g", "id * 7 % 11 AS block"
    )
    expected = df.toPandas().sort_values(["block", "id"])
    numbered = number_rows(df, ["g"], ["id"], "n")
    assert values(numbered, "id", "n") == sorted(
        zip(expected.id, expected.groupby("g").cumcount())
    )
