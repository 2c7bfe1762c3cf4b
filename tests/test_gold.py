"""Tests for publishing, incrementally refreshing and exporting the gold layer."""

import csv
import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from homelake.operators.frames import MissingColumnsError
from homelake.plans.gold.indicators import market_indicators, compute_trimmed_indicators
from homelake.plans.gold.store import GoldStore, export_csv
from homelake.plans.gold.variants import compute_lot_price_bias, compute_revisions
from homelake.plans.lake.stages import Lake
from homelake.plans.quality.published import profile_measures
from homelake.plans.silver.lots import build_whole_sales, clean_parcel_lots
from homelake.plans.silver.national import load_national
from homelake.sources.registers import CERT_RECORDS, DEED_RECORDS
from homelake.sources.tables import NotAnOutputFolderError, Table
from tests.builders import (
    cert,
    make_cleaned_certs,
    make_cleaned_sales,
    make_df,
    make_gold_df,
    sale,
    parse_utc,
)
from tests.comparing import assert_same_rows, list_parquet_files, values


def test_market_indicators_match_hand_computed_values(spark):
    sales = [
        *(sale(value, area="1") for value in ("1", "2", "3", "100")),
        sale(dept="59"),
    ]
    certs = [
        cert("A"),
        cert("G"),
        cert("G"),
        cert("N"),
        cert("g"),
        cert("A", dept="34"),
        cert("N", dept="59"),
    ]
    gold_df = market_indicators(
        make_cleaned_sales(spark, sales), make_cleaned_certs(spark, certs)
    )
    assert values(
        gold_df,
        "dept",
        "n_sales",
        "median_price_m2",
        "mean_price_m2",
        "n_certs",
        "class_b",
        "class_g_pct",
    ) == [
        ("59", 1, 4000.0, 4000.0, None, None, None),
        ("92", 4, 2.0, 26.0, 3, 0, 66.7),
    ]


def test_republish_overwrites_both_gold_tables(spark, out):
    store = GoldStore(spark, out)
    certs_df = make_cleaned_certs(spark, [cert(dept="01")])
    store.publish(make_cleaned_sales(spark, [sale(), sale(dept="01")]), certs_df)
    store.publish(make_cleaned_sales(spark, [sale(dept="01")]), certs_df)
    assert values(store.read(), "dept", "n_sales", "n_certs") == [("01", 1, 1)]
    assert_same_rows(store.partitioned.read(), store.complete.read())
    assert Path(out, "market_indicators/dept=01/quarter=2020Q2").is_dir()


def test_publish_fails_on_missing_column_before_writing(spark, out):
    with pytest.raises(MissingColumnsError, match="sales: price_m2"):
        GoldStore(spark, out).publish(
            make_cleaned_sales(spark, [sale()]).drop("price_m2"),
            make_cleaned_certs(spark, []),
        )
    assert not Path(out).exists()


def test_refresh_rewrites_only_affected_partitions(spark, out):
    old_sales = [sale(dept=dept) for dept in ("01", "34", "59")]
    old_certs = [cert(dept="92")]
    since = parse_utc("2021-10-01")
    new_sales = [
        sale("100000", dept="34", loaded_at=since),
        sale(dept="92", loaded_at=since),
    ]
    new_certs = [
        cert(dept="59", updated_at=since),
        cert("N", dept="01", updated_at=since),
    ]
    lake = Lake.at(spark, out)
    load_national(
        make_df(spark, DEED_RECORDS, old_sales),
        make_df(spark, CERT_RECORDS, old_certs),
        lake.silver,
    )
    lake.publish_gold()
    unaffected_files = {
        name
        for name in list_parquet_files(out)
        if name.startswith("silver") or "dept=01" in name
    }

    sales_df = make_cleaned_sales(spark, new_sales)
    certs_df = make_cleaned_certs(spark, new_certs)
    for _ in range(2):
        refreshed_df = lake.store.refresh(sales_df, certs_df, lake.silver)
        assert values(refreshed_df, "dept", "median_price_m2", "n_certs", "action") == [
            ("01", 4000.0, None, "kept"),
            ("34", 3000.0, None, "updated"),
            ("59", 4000.0, 1, "updated"),
            ("92", 4000.0, 1, "inserted"),
        ]
    assert unaffected_files < list_parquet_files(out) and (
        lake.sales().count(),
        lake.certs().count(),
    ) == (5, 3)
    with pytest.raises(NotAnOutputFolderError, match="earlier sales are not in"):
        lake.store.refresh(sales_df, certs_df, f"{out}/mistyped")


def test_edge_case_dept_values_round_trip_through_silver_and_both_gold_tables(
    spark, out
):
    depts = ["92", "__HIVE_DEFAULT_PARTITION__", "x" * 300]
    lake = Lake.at(spark, out)
    sales = [sale(dept=dept) for dept in depts]
    certs = [cert(dept=dept) for dept in depts]
    load_national(
        make_df(spark, DEED_RECORDS, sales),
        make_df(spark, CERT_RECORDS, certs),
        lake.silver,
    )
    assert values(lake.publish_gold(), "dept", "n_certs") == [
        (dept, 1) for dept in depts
    ]
    lake.store.refresh(
        make_cleaned_sales(spark, [sale(dept=depts[2])]),
        make_cleaned_certs(spark, []),
        lake.silver,
    )
    assert values(lake.store.read(), "dept", "n_sales") == list(zip(depts, [1, 1, 2]))
    assert_same_rows(lake.store.partitioned.read(), lake.store.read())


@pytest.mark.parametrize("failing", ["market_indicators", "market_indicators_complete"])
def test_failed_write_leaves_both_gold_tables_unchanged(
    spark, out, monkeypatch, failing
):
    store = GoldStore(spark, out)
    original_write = Table._write
    store.replace(make_gold_df(spark, {"92": [1]}))

    def write_or_fail(self, *args):
        original_write(self, *args)
        if self.path.endswith(failing):
            raise ConnectionError("the cluster went away")

    monkeypatch.setattr(Table, "_write", write_or_fail)
    with pytest.raises(ConnectionError):
        store.replace(make_gold_df(spark, {"59": [1]}))
    assert (
        values(store.partitioned.read(), "dept")
        == values(store.complete.read(), "dept")
        == ["92"]
    )


def test_failed_refresh_leaves_gold_readable_and_can_be_retried(
    spark, out, monkeypatch
):
    lake = Lake.at(spark, out)
    original_write = Table._write
    load_national(
        make_df(spark, DEED_RECORDS, [sale()]),
        make_df(spark, CERT_RECORDS, [cert()]),
        lake.silver,
    )
    lake.publish_gold()
    refresh_args = (
        make_cleaned_sales(spark, [sale(dept="59")]),
        make_cleaned_certs(spark, []),
        lake.silver,
    )

    def fail_unpartitioned_write(self, df, *args):
        original_write(
            self,
            (
                df
                if self.partition_by
                else df.withColumn("dept", raise_error("boom").cast("string"))
            ),
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="boom"):
        patch.setattr(Table, "_write", fail_unpartitioned_write)
        lake.store.refresh(*refresh_args)
    assert values(lake.store.read(), "dept") == ["92"]
    assert values(lake.store.refresh(*refresh_args), "dept", "n_sales") == [
        ("59", 1),
        ("92", 1),
    ]


def test_failed_export_preserves_previous_export(spark, out):
    gold_df = make_gold_df(spark, {"75": [1]})
    export_csv(gold_df, out)
    exported_files = list(Path(out).glob("market_indicators_csv/*.csv"))
    with pytest.raises(PySparkException, match="boom"):
        export_csv(
            gold_df.coalesce(1).withColumn(
                "n_sales", raise_error("boom").cast("bigint")
            ),
            out,
        )
    assert (
        exported_files
        and list(Path(out).glob("market_indicators_csv/*.csv")) == exported_files
    )


def test_export_writes_plain_csv_and_replaces_previous_export(spark, out):
    export_csv(make_gold_df(spark, {"75": [1]}), out)
    gold_df = make_gold_df(spark, {"2A": [2500], "01": [1800]})
    assert_same_rows(export_csv(gold_df, out), gold_df)

    archived_file, exported_file = sorted(Path(out).rglob("*.csv"))
    assert archived_file.is_relative_to(
        f"{out}/_retired"
    ) and exported_file.parent == Path(out, "market_indicators_csv")
    header, *rows = csv.reader(exported_file.read_text(encoding="utf-8").splitlines())
    assert header == gold_df.columns
    assert [row[:7] for row in rows] == [
        ["01", "2020", "2020Q1", "1", "1800.0", "1800.0", ""],
        ["2A", "2020", "2020Q1", "1", "2500.0", "2500.0", ""],
    ]


def test_outlier_trimming_keeps_ties_and_can_empty_a_quarter(spark):
    rows = [
        sale("1", "1", day="1/1/2020"),
        *(sale(str(min(price, 95)), "1") for price in range(2, 101)),
    ]
    actual = values(
        compute_trimmed_indicators(make_cleaned_sales(spark, rows)),
        "quarter",
        "n_kept",
        "n_trimmed",
        "median_price_m2",
    )
    assert actual == [("2020Q1", 0, 1, None), ("2020Q2", 99, 0, 51.0)]


def test_profile_measures_warns_on_missing_columns_and_logs_coverage(spark, caplog):
    caplog.set_level(logging.INFO, "homelake")
    report_df = profile_measures(
        make_gold_df(spark, {"92": [1, 2], "34": [3]}).drop("n_certs")
    )
    assert values(report_df.filter("measure = 'n_certs'"), "n_null", "total") == [
        (3, 0)
    ]
    for expected in (
        "lacks the core columns n_certs",
        "['34', '92']",
        "['2020Q1', '2020Q2']",
        "First gold rows",
    ):
        assert expected in caplog.text


def test_lot_level_aggregation_overstates_price(spark):
    raw_df = make_df(
        spark,
        DEED_RECORDS,
        [sale(parcelle="A1"), sale(parcelle="A1"), sale("150000", parcelle="A2")],
    )
    assert values(
        compute_lot_price_bias(build_whole_sales(raw_df), clean_parcel_lots(raw_df))
    ) == [("92", "2020Q2", 2, 2500.0, 3, 4000.0, 60.0)]


def test_release_includes_sales_loaded_within_45_days_of_quarter_end(spark):
    rows = [
        sale("100000", loaded_at=parse_utc("2020-08-14 23:59")),
        sale(loaded_at=parse_utc("2020-08-15")),
    ]
    revisions_df = compute_revisions(
        make_cleaned_sales(spark, [*rows, sale(day="1/1/2020")], keep=["loaded_at"])
    )
    assert values(
        revisions_df, "quarter", "n_sales_at_release", "coverage_pct", "revision_pct"
    ) == [
        ("2020Q1", 0, 0.0, None),
        ("2020Q2", 1, 50.0, 50.0),
    ]
