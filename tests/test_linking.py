"""Tests for sale-to-certificate linkage: matching rule edge cases and probabilistic linkage accuracy."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest

from homelake.catalog import sql_definition
from homelake.plans.linking import learned
from homelake.plans.linking.learned import link_sales
from homelake.plans.linking.matching import match_certificates, with_town_energy_profile
from homelake.plans.linking.queries import sale_cert_learned_linkage
from homelake.plans.silver.lots import clean_parcel_lots
from homelake.session import new_scratch_path
from homelake.sources.registers import DEED_RECORDS
from homelake.sources.storage import Folder
from tests.builders import (
    cert,
    make_cleaned_certs,
    make_cleaned_sales,
    make_df,
    sale,
    parse_utc,
)
from tests.comparing import run_sql, values

ONE_YEAR_BOUNDARY_DATES = ["31/12/2020", "1/1/2021", "1/1/2022", "2/1/2022"]


def test_certificate_is_valid_for_365_days_from_issue_date(spark):
    sales = make_cleaned_sales(
        spark, [sale(day=day) for day in ONE_YEAR_BOUNDARY_DATES]
    )
    certs = make_cleaned_certs(spark, [cert("F", "2021-01-01", area=50.9)] * 2)
    matched = values(match_certificates(sales, certs), "sale_date", "energy_class")
    assert [energy_class for _, energy_class in matched] == [None, "F", "F", None]
    assert [
        n
        for _, n in values(
            with_town_energy_profile(sales, certs), "sale_date", "n_leaky"
        )
    ] == [0, 2, 2, 0]


def test_matches_latest_eligible_certificate_and_breaks_ties_by_last_stored(spark):
    eligible = [
        cert("B", "2020-03-01"),
        cert("C", "2020-03-01"),
        cert("A", "2020-02-01"),
    ]
    ineligible = [
        cert("N"),
        cert("G", area=51.0),
        cert("G", kind="Maison"),
        cert("G", town="92013"),
    ]
    matched = match_certificates(
        make_cleaned_sales(spark, [sale()]),
        make_cleaned_certs(spark, eligible + ineligible),
    )
    assert values(matched, "energy_class") == ["C"]


@pytest.fixture(scope="module")
def linked(spark):
    """Return learned links for synthetic sales, with the ground-truth certificate ID (if any) in ``truth``."""
    rng = Random(5)
    sales, certs, ground_truth = [], [], {}
    for _ in range(4000):
        town = rng.choice([777, *[rng.randrange(400)] * 4])
        property_type = rng.choice(["Maison", "Appartement"])
        area = rng.randrange(20, 160)
        sold_on = date(2020, 6, 1) + timedelta(rng.randrange(540))
        issued_on = sold_on - timedelta(rng.randrange(30, 180))
        town_code = rng.choice(
            [f"01{town:03d}"] * 17 + [f"1{town:03d}", f"1{town:03d}.0", None]
        )
        true_cert = cert(
            "D",
            issued_on.isoformat(),
            "01",
            town_code,
            property_type,
            area + rng.choice([0.0] * 7 + [0.6, -2.0, 3.0]),
        )
        if is_certified := rng.random() < 0.7:
            certs += [true_cert] * rng.choice([1, 1, 2])
        if rng.random() < 0.8:
            sales.append(
                sale(
                    "100000",
                    str(area),
                    sold_on.strftime("%d/%m/%Y"),
                    "01",
                    str(town),
                    property_type,
                )
            )
            ground_truth[sales[-1]["row_id"]] = (
                true_cert["record_id"] if is_certified else None
            )
    links = link_sales(
        make_cleaned_sales(spark, sales), make_cleaned_certs(spark, certs)
    ).toPandas()
    return links.assign(truth=links.row_id.map(ground_truth))


def test_learned_links_meet_precision_and_recall_thresholds(linked):
    is_true_positive = linked.is_linked & (linked.record_id == linked.truth)
    assert is_true_positive.sum() / linked.is_linked.sum() > 0.9
    assert is_true_positive.sum() / linked.truth.notna().sum() > 0.7


def test_match_probabilities_are_calibrated(linked):
    for _, bucket in linked.groupby((linked.match_probability * 3).astype(int)):
        assert (bucket.record_id == bucket.truth).mean() == pytest.approx(
            bucket.match_probability.mean(), abs=0.1
        )


def test_each_home_sale_has_one_match_probability_on_edge_case_data(spark, odd_dir):
    links = sale_cert_learned_linkage(spark, odd_dir).toPandas()
    assert sorted(links.row_id) == sorted(
        run_sql(sql_definition("sale_cert_match"), odd_dir)["row_id"].to_pylist()
    )
    assert links.match_probability.between(0, 1).all()
    assert (links.record_id.isna() == (links.n_candidates == 0)).all()


def test_competing_parcels_split_match_probability_of_latest_certificate_version(
    spark, caplog
):
    background_homes = [(str(town), 20 + town % 150) for town in range(100, 500)]
    sales = [sale(area=str(area), town=town) for town, area in background_homes]
    certs = [
        cert(area=float(area), town=f"92{town}") for town, area in background_homes
    ]
    sales += [
        sale(town="1", parcelle=parcel, row_id=-1 - i)
        for i, parcel in enumerate(["rival", "other"])
    ]
    sales += [
        sale(town="2", parcelle="resold", day=f"1/{month}/2020", row_id=-month)
        for month in (5, 6)
    ]
    sales += [sale(area="3000", town="3", row_id=-7)]
    corrected_cert = cert(
        "B",
        town="92002",
        numero_dpe="N",
        record_id=-2,
        updated_at=parse_utc("2021-01-01"),
    )
    certs += [
        cert(town="92001", record_id=-1),
        corrected_cert,
        cert("G", town="92002", numero_dpe="N"),
    ]
    certs += [cert(day="2011-01-01", town="92003", area=3000.0, record_id=-3)]

    lots, certs = clean_parcel_lots(
        make_df(spark, DEED_RECORDS, sales)
    ), make_cleaned_certs(spark, certs)
    links = {
        -row.row_id: row
        for row in link_sales(lots, certs, max_passes=1).where("row_id < 0").collect()
    }
    assert "not converged" in caplog.text
    assert {row_id: -row.record_id for row_id, row in links.items()} == {
        1: 1,
        2: 1,
        5: 2,
        6: 2,
        7: 3,
    }
    assert 0.9 < links[1].match_probability + links[2].match_probability <= 1
    assert [links[row_id].is_linked for row_id in (1, 2, 5, 6)] == [
        False,
        False,
        True,
        True,
    ]


def test_linked_certificates_are_latest_version_and_map_to_one_parcel(spark, data_dir):
    links = sale_cert_learned_linkage(spark, data_dir).where("is_linked").toPandas()
    links = links.merge(
        clean_parcel_lots(DEED_RECORDS.read(spark, data_dir)).toPandas(), on="row_id"
    )
    certs = (
        run_sql(sql_definition("clean_certs"), data_dir)
        .to_pandas()
        .sort_values(["updated_at", "record_id"])
    )
    latest_certs = certs[
        certs.cert_id.isna() | ~certs.duplicated("cert_id", keep="last")
    ]
    assert len(links) > 1000 and links.record_id.isin(latest_certs.record_id).all()
    assert links.groupby("record_id").parcel.nunique().max() == 1
    assert (links.issued_on > links.sale_date).mean() < 0.005


def _make_dense_town_data(spark, n_sales):
    """Generate sales and half as many certificates, dense enough that a sale has candidates in every month."""
    rng = Random(7)

    def random_date():
        return date(2020, 1, 1) + timedelta(rng.randrange(700))

    def random_area():
        return rng.randrange(40, 70)

    sales = [
        sale(
            "90000",
            str(random_area()),
            f"{random_date():%d/%m/%Y}",
            "92",
            rng.choice(["12"] * 9 + [None]),
            parcelle=str(i % 90),
        )
        for i in range(n_sales)
    ]
    certs = [
        cert(
            "D",
            str(random_date()),
            "92",
            rng.choice(["92012"] * 3 + [None]),
            area=rng.choice([random_area() + 0.5, None]),
        )
        for _ in range(n_sales // 2)
    ]
    return clean_parcel_lots(make_df(spark, DEED_RECORDS, sales)), make_cleaned_certs(
        spark, certs
    )


def test_scratch_bytes_per_sale_are_bounded_with_many_candidates(spark, monkeypatch):
    scratch_dir = Path(Folder(spark, new_scratch_path(spark, "unused")).absolute).parent
    existing_dirs = set(scratch_dir.iterdir())
    scratch_sizes = []
    original_learn = learned._learn_pattern_shares

    def learn_and_record_scratch_size(*args):
        shares = original_learn(*args)
        files = (
            file
            for folder in set(scratch_dir.iterdir()) - existing_dirs
            for file in folder.rglob("part-*")
        )
        scratch_sizes.append(sum(file.stat().st_size for file in files))
        return shares

    monkeypatch.setattr(learned, "_learn_pattern_shares", learn_and_record_scratch_size)
    links = link_sales(*_make_dense_town_data(spark, 8000)).toPandas()
    assert len(links) == 8000 and links.n_candidates.median() > 1000
    assert 0 < scratch_sizes[0] / len(links) < 150


def test_links_are_unchanged_when_bands_and_competing_matches_exceed_group_size(
    spark, monkeypatch
):
    sales, certs = _make_dense_town_data(spark, 600)
    expected = link_sales(sales, certs, max_passes=2).orderBy("row_id").toPandas()
    monkeypatch.setattr(learned, "_GROUP_SIZE", 8)
    actual = link_sales(sales, certs, max_passes=2).orderBy("row_id").toPandas()
    assert (
        expected.record_id.value_counts().min()
        < 8
        < expected.record_id.value_counts().max()
    )
    assert actual.drop(columns="match_probability").equals(
        expected.drop(columns="match_probability")
    )
    assert list(actual.match_probability) == pytest.approx(
        list(expected.match_probability), rel=1e-9
    )
