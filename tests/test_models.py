"""Model tests: compare regressions with dense least squares and evaluate predictive models on held-out rows."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest

from homelake.catalog import sql_definition
from homelake.cli import main
from homelake.plans.lake.queries import lake_models_run
from homelake.plans.linking.matching import match_certificates
from homelake.plans.models import hedonic, indices, queries, renovation
from homelake.plans.models.clusters import FEATURE_COLUMNS, cluster_towns
from homelake.plans.models.renovation import estimate_renovation_effect
from homelake.plans.models.valuation import predict_prices
from homelake.plans.silver.lots import (
    build_whole_sales,
    clean_parcel_lots,
    filter_resale_candidates,
)
from homelake.sources.registers import DEED_RECORDS
from homelake.sources.storage import escape_glob
from tests.brute_force import clip_by_brute_force
from tests.builders import cert, make_cleaned_certs, make_cleaned_sales, make_df, sale
from tests.comparing import assert_same_rows, run_sql, values
from tests.settings import session_settings


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name: str, input_dir: str) -> pd.DataFrame:
    return run_sql(sql_definition(query_name), input_dir).to_pandas()


def fit_fixed_effects(
    target: pd.Series, features: pd.DataFrame, groups: pd.Series | None = None
) -> pd.Series:
    design = (
        features
        if groups is None
        else pd.concat([features, pd.get_dummies(groups)], axis=1)
    )
    return pd.Series(
        np.linalg.lstsq(design.to_numpy(float), target)[0][: features.shape[1]],
        features.columns,
    )


def get_plausible_matches(input_dir: str) -> pd.DataFrame:
    matches = run_reference_sql("sale_cert_match", input_dir).merge(
        run_reference_sql("clean_sales", input_dir)[["row_id", "commune"]]
    )
    return matches[matches.record_id.notna() & matches.price_m2.between(100, 50_000)]


def build_rating_features(matches: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {"efficient": matches.energy_class <= "B", "leaky": matches.energy_class >= "F"}
    ).assign(area=np.log(matches.floor_area))


def test_hedonic_class_effects_match_reference(spark, tables, out):
    matches = get_plausible_matches(tables)
    features = pd.get_dummies("class_" + matches.energy_class.str.lower()).drop(
        columns="class_d"
    )
    features = features.assign(
        house=matches.property_type == "Maison", log_area=np.log(matches.floor_area)
    )
    expected = np.exp(
        fit_fixed_effects(
            np.log(matches.price_m2), features, matches.dept + matches.quarter
        )
    )
    actual = queries.hedonic_class_effects(spark, tables, out)
    assert dict(values(actual, "term", "price_factor")) == pytest.approx(
        expected.to_dict()
    )
    assert set(values(actual, "n_sales")) == {len(matches)}


def test_hedonic_effects_by_department_match_reference(spark, tables):
    actual = {
        dept: stats
        for dept, *stats in queries.hedonic_by_dept(spark, tables)
        .drop("rmse")
        .collect()
    }
    for dept, matches in get_plausible_matches(tables).groupby("dept"):
        if len(matches) >= 30:
            is_full_rank = (
                np.linalg.matrix_rank(
                    build_rating_features(matches).assign(one=1).to_numpy(float)
                )
                == 4
            )
            factors = (
                np.exp(
                    fit_fixed_effects(
                        np.log(matches.price_m2),
                        build_rating_features(matches),
                        matches.dept,
                    )
                )
                if is_full_rank
                else [None] * 3
            )
            assert actual.pop(dept) == pytest.approx([len(matches), *factors])
    assert not actual


def test_hedonic_effects_by_quarter_match_reference(spark, odd_dir):
    actual = {
        quarter: stats
        for quarter, *stats in queries.hedonic_by_quarter(spark, odd_dir)
        .drop("rmse")
        .collect()
    }
    for quarter, matches in get_plausible_matches(odd_dir).groupby("quarter"):
        if len(matches) >= 30:
            factors = np.exp(
                fit_fixed_effects(
                    np.log(matches.price_m2),
                    build_rating_features(matches),
                    matches.commune + matches.property_type,
                )
            )
            assert actual[quarter] == pytest.approx([len(matches), *factors])
        assert actual.pop(quarter)[0] == len(matches)
    assert not actual


def test_estimates_leaky_factor_for_small_quarter_without_efficient_homes(spark):
    homes = [
        ("1", "50", "D", "100000"),
        ("1", "100", "D", "200000"),
        ("1", "80", "F", "128000"),
    ]
    sales = make_cleaned_sales(
        spark, [sale(price, area, town=town) for town, area, _, price in homes]
    )
    certs = make_cleaned_certs(
        spark,
        [cert(rating, town="92001", area=float(area)) for _, area, rating, _ in homes],
    )
    (actual,) = hedonic.fit_effects_by_quarter(
        match_certificates(sales, certs)
    ).collect()
    assert actual[:5] == pytest.approx(("2020Q2", 3, None, 0.8, 1.0))


def test_lake_models_match_models_fitted_on_source_registers(spark, odd_dir, out):
    published = lake_models_run(spark, odd_dir, out).collect()
    assert main(["fit-models", "--lake", out]) == 0
    model_queries = {
        "effects": queries.hedonic_class_effects,
        "by_dept": queries.hedonic_by_dept,
    }
    for name, query in (
        model_queries | {"by_quarter": queries.hedonic_by_quarter}
    ).items():
        assert_same_rows(
            spark.read.parquet(escape_glob(f"{out}/gold/hedonic_{name}")),
            query(spark, odd_dir),
        )

    expected = {
        ("national", "all", term): (f, n)
        for term, f, n in model_queries["effects"](spark, odd_dir).collect()
    }
    for dept, n, *factors, _ in model_queries["by_dept"](spark, odd_dir).collect():
        expected |= {
            ("by_dept", dept, term): (f, n)
            for term, f in zip(("efficient", "leaky", "log_area"), factors)
        }
    assert len(published) == len(expected) and all(
        row[3:] == pytest.approx(expected[row[:3]]) for row in published
    )


def test_renovation_effect_matches_hand_computed_values(spark):
    parcels = [
        ("FC", "150000"),
        ("DD", "110000"),
        ("EE", "130000"),
        ("BG", "90000"),
        ("DN", "900000"),
    ]
    sales, certs = [], []
    for town, (ratings, resale_price) in enumerate(parcels, 1):
        for price, day in (("100000", "1/2/2020"), (resale_price, "1/9/2021")):
            sales.append(sale(price, day=day, town=str(town), parcelle="A1"))
        certs += [
            cert(rating, day, town=f"9200{town}")
            for rating, day in zip(ratings, ("2020-01-01", "2021-08-01"))
        ]
    sales[7]["date_mutation"] = "1/12/2021"
    actual = estimate_renovation_effect(
        clean_parcel_lots(make_df(spark, DEED_RECORDS, sales)),
        make_cleaned_certs(spark, certs),
    )
    expected = [
        ("improved", 1, 1.5, 1, 1.25),
        ("unchanged", 2, 1.2, 2, 1.0),
        ("worsened", 1, 0.9, 0, None),
    ]
    assert values(actual) == list(map(pytest.approx, expected))


def test_matches_certificates_only_for_lots_of_resold_parcels(spark, monkeypatch):
    q1_kwargs = {"value": "100000", "day": "31/3/2020"}
    q2_kwargs = {"value": "600000", "day": "1/4/2020"}
    duplicate = sale(**q2_kwargs, parcelle="A1")
    resold = [
        sale(**q1_kwargs, parcelle="A1"),
        duplicate,
        duplicate,
        sale(**q2_kwargs, parcelle="A1", kind=None),
    ]
    # The middle sale has no energy class, but still prevents the other two from forming a resale pair.
    resold += [
        sale(**q1_kwargs, parcelle="A2"),
        sale(**q2_kwargs, parcelle="A2", kind=None),
    ]
    resold += [sale(day="1/7/2020", parcelle="A2")]
    unpaired = [
        sale(day="1/4/2020", parcelle="A3"),
        sale(day="30/6/2020", parcelle="A3"),
    ]
    unpaired += [
        sale(**q1_kwargs),
        sale(**q2_kwargs),
        sale(**q2_kwargs, parcelle="A1", town="13"),
    ]
    unpaired += [
        sale(**kwargs, parcelle="A1", town=None) for kwargs in (q1_kwargs, q2_kwargs)
    ]
    certs = make_cleaned_certs(
        spark, [cert("F", "2020-01-01"), cert("C", "2020-04-01"), cert(town=None)]
    )
    input_row_ids = []

    def spy_match_certificates(lots, *args, **kwargs):
        input_row_ids.extend(values(lots, "row_id"))
        return match_certificates(lots, *args, **kwargs)

    def get_resale_pairs(sales: list[dict]) -> list[tuple]:
        return values(
            renovation.get_rated_resales(
                clean_parcel_lots(make_df(spark, DEED_RECORDS, sales)), certs
            )
        )

    monkeypatch.setattr(renovation, "match_certificates", spy_match_certificates)
    assert get_resale_pairs([]) == []
    assert get_resale_pairs(resold + unpaired) == [("2020Q12020Q2", "improved", 2.0)]
    assert input_row_ids == sorted(row["row_id"] for row in resold)


def test_resale_filter_keeps_all_lots_of_skewed_parcel_and_spreads_them_across_partitions(
    spark,
):
    lots = spark.range(40_000).selectExpr(
        "id AS row_id",
        "'92012' AS commune",
        "if(id < 10000, 'hot', string(id)) AS parcel",
        "if(id = 0, DATE '2020-01-01', DATE '2021-01-01') AS sale_date",
    )
    with session_settings(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = filter_resale_candidates(lots).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            row["count"] for row in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_000


def test_certificate_pruning_preserves_matches(spark, odd_dir):
    sales = queries.clean_sales(spark, odd_dir).where("row_id % 2 = 0")
    certs = queries.clean_certs(spark, odd_dir)
    assert_same_rows(
        match_certificates(sales, certs, prune_certs=True),
        match_certificates(sales, certs),
    )


def test_constant_mix_index_matches_reference(spark, tables):
    sales = run_reference_sql("clean_sales", tables).query(
        "commune.notna() and price_m2 > 0"
    )
    levels = fit_fixed_effects(
        np.log(sales.price_m2),
        pd.get_dummies(sales.quarter).drop(columns="2020Q1"),
        sales.commune,
    )
    actual = queries.constant_mix_price_index(spark, tables)
    assert dict(values(actual, "quarter", "price_index")) == pytest.approx(
        {"2020Q1": 100, **(100 * np.exp(levels))}
    )
    assert (
        dict(values(actual, "quarter", "n_sales"))
        == sales.quarter.value_counts().to_dict()
    )


def test_repeat_sales_index_matches_reference(spark, tables):
    sales = (
        run_reference_sql("multi_lot_sales", tables)
        .dropna()
        .query("price_m2 > 0")
        .sort_values(["sale_date", "sale_id"])
    )
    prev_sales = sales.groupby(["commune", "parcel"]).shift()
    is_resale = prev_sales.quarter.notna() & (prev_sales.quarter != sales.quarter)
    sales = sales[is_resale]
    prev_sales = prev_sales[is_resale]
    design = pd.get_dummies(sales.quarter, dtype=int).sub(
        pd.get_dummies(prev_sales.quarter, dtype=int), fill_value=0
    )
    levels = fit_fixed_effects(
        np.log(sales.price_m2 / prev_sales.price_m2), design.drop(columns="2020Q1")
    )
    actual = queries.repeat_sales_index(spark, tables)
    assert dict(values(actual, "quarter", "price_index")) == pytest.approx(
        {"2020Q1": 100, **(100 * np.exp(levels))}
    )
    assert dict(values(actual, "quarter", "n_pairs")) == design.abs().sum().to_dict()


def test_index_is_null_for_quarters_disconnected_from_base_quarter(spark):
    history = [
        ("1", "1/1/2020", "100"),
        ("1", "1/4/2020", "150"),
        ("2", "1/1/2021", "10"),
        ("2", "1/4/2021", "20"),
    ]
    rows = [
        sale(price, "1", day, town=town, parcelle="A1") for town, day, price in history
    ]
    sales = build_whole_sales(make_df(spark, DEED_RECORDS, rows))
    for index in (
        indices.fit_constant_mix_index(sales),
        indices.fit_repeat_sales_index(sales),
    ):
        assert [
            level for _, level in values(index, "quarter", "price_index")
        ] == pytest.approx([100, 150, None, None])


def test_price_clipping_matches_brute_force(spark, tables):
    actual = {
        dept: stats
        for dept, *stats in queries.price_outlier_clipping(spark, tables).collect()
    }
    for dept, prices in (
        run_reference_sql("clean_sales", tables)
        .query("price_m2 > 0")
        .groupby("dept")
        .price_m2
    ):
        assert actual.pop(dept) == pytest.approx(clip_by_brute_force(prices))
    assert not actual


def test_price_model_outperforms_department_median_baseline(spark, tables, caplog):
    caplog.set_level(logging.INFO, "homelake")
    homes = run_reference_sql("clean_sales", tables).query(
        "property_type in ('Maison', 'Appartement') and price_m2 > 0"
    )
    is_test = homes.sale_date >= date(2021, 7, 1)
    train_df = homes[~is_test]
    test_df = homes[is_test].set_index("row_id").sort_index()
    predictions = (
        queries.price_prediction(spark, tables)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )

    baseline = test_df.dept.map(train_df.groupby("dept").price_m2.median()).fillna(
        train_df.price_m2.median()
    )
    assert predictions.baseline_price_m2.to_dict() == pytest.approx(baseline.to_dict())
    errors = np.log(
        predictions[["predicted_price_m2", "baseline_price_m2"]].div(
            predictions.price_m2, axis=0
        )
    ).abs()
    assert np.isfinite(errors).all(axis=None)
    assert errors.predicted_price_m2.median() <= 0.9 * errors.baseline_price_m2.median()
    expected_metrics = dict(
        zip(("n_sales", "model", "baseline"), (len(predictions), *errors.median()))
    )
    assert caplog.records[-1].args == pytest.approx(expected_metrics, rel=0.02)


def test_predictions_do_not_leak_future_data(spark):
    train_sales = [
        sale(str(1000 * n), str(20 + n), town=str(n % 3)) for n in range(100, 130)
    ]

    def predict(test_price: str, future_certs: list[dict]) -> list[float]:
        test_sales = [
            sale(test_price, day="1/7/2021", town=town) for town in ("1", None)
        ]
        certs = make_cleaned_certs(spark, [cert("G", town="92001"), *future_certs])
        return values(
            predict_prices(make_cleaned_sales(spark, train_sales + test_sales), certs),
            "predicted_price_m2",
        )

    assert predict("1", []) == pytest.approx(
        predict("900000", [cert("G", "2021-07-02", town="92001")] * 9)
    )


def test_class_imputation_outperforms_most_frequent_class_baseline(
    spark, data_dir, caplog
):
    caplog.set_level(logging.INFO, "homelake")
    certs = run_reference_sql("clean_certs", data_dir).drop_duplicates("record_id")
    is_train = certs.energy_class.isin(list("ABCDEFG")) & (
        certs.issued_on < date(2021, 4, 1)
    )
    actual = queries.energy_class_imputation(spark, data_dir).toPandas()
    assert sorted(actual.record_id) == sorted(certs.record_id[~is_train])

    y_true, y_pred = (
        actual[column][actual.role == "test"].map(ord)
        for column in ("known_class", "predicted_class")
    )
    most_frequent_class = ord(certs.energy_class[is_train].mode()[0])
    model_mae = (y_pred - y_true).abs().mean()
    baseline_mae = (most_frequent_class - y_true).abs().mean()
    assert model_mae <= 0.8 * baseline_mae
    assert caplog.records[-1].args == pytest.approx(
        {"n_records": len(y_true), "model": model_mae, "baseline": baseline_mae}
    )


def test_imputes_valid_class_on_edge_case_data(spark, odd_dir):
    actual = queries.energy_class_imputation(spark, odd_dir).toPandas()
    assert (
        actual.record_id.is_unique
        and actual.predicted_class.isin(list("ABCDEFG")).all()
    )
    assert (actual.known_class.isna() == (actual.role == "imputed")).all()


def test_market_clusters_are_compact_converged_and_ordered_by_price(spark, data_dir):
    towns = queries.commune_market_clusters(spark, data_dir).toPandas()
    prices_by_town = (
        run_reference_sql("clean_sales", data_dir)
        .query("price_m2 > 0")
        .groupby("commune")
        .price_m2
    )
    ratings_by_town = (
        run_reference_sql("clean_certs", data_dir)
        .query(f"energy_class in {list('ABCDEFG')}")
        .groupby("commune")
        .energy_class
    )
    shares = (
        ratings_by_town.agg(lambda ratings: ratings.isin(list(group)).mean())
        for group in ("AB", "FG")
    )
    town_stats = pd.concat(
        [
            prices_by_town.agg(lambda prices: np.log(prices).mean()),
            *shares,
            prices_by_town.size(),
            ratings_by_town.size(),
        ],
        axis=1,
    )
    expected = town_stats[(town_stats.iloc[:, 3:] >= 5).all(axis=1)].iloc[:, :3]
    assert sorted(towns.commune) == sorted(expected.index)
    assert towns[list(FEATURE_COLUMNS)].to_numpy() == pytest.approx(
        expected.loc[towns.commune].to_numpy(float)
    )

    scaled_features = towns[list(FEATURE_COLUMNS)].apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    centroids = scaled_features.groupby(towns.segment).mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.mean_log_price.is_monotonic_increasing
    )

    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(towns)), towns.segment - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_features.to_numpy() ** 2).sum()


def test_identical_towns_form_single_cluster(spark):
    sales = [sale(town=town) for town in "12" for _ in range(5)]
    certs = [cert(town=f"9200{town}") for town in "123" for _ in range(5)]
    segments = cluster_towns(
        make_cleaned_sales(spark, sales), make_cleaned_certs(spark, certs)
    )
    assert values(segments, "commune", "segment") == [("92001", 1), ("92002", 1)]
