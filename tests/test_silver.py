"""Tests for silver cleaning and table consistency across reruns, restatements, merges and interruptions."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from homelake.plans.bronze.sales import catalog_uploads
from homelake.plans.lake.stages import Lake
from homelake.plans.silver.certs import get_invalid_pages_table, load_certs
from homelake.plans.silver.layout import read_silver_certs, read_silver_sales
from homelake.plans.silver.lots import build_whole_sales
from homelake.plans.silver.national import load_national
from homelake.plans.silver.sales import (
    load_sales,
    select_uploads,
    quarantine_sales,
    get_rejected_lines_table,
    restate_sales,
    get_sales_table,
)
from homelake.plans.silver.versions import (
    get_current_certs_table,
    merge_certs,
    with_merge_action,
)
from homelake.sources.registers import CERT_PAGES, CERT_RECORDS, DEED_RECORDS
from homelake.sources.tables import NotAnOutputFolderError, Table
from tests import builders
from tests.builders import (
    cert,
    make_cleaned_certs,
    make_cleaned_sales,
    make_df,
    line,
    make_page,
    page_body,
    sale,
    upload,
    parse_utc,
)
from tests.comparing import list_parquet_files, values
from tests.settings import stopped_after_renames


def test_sales_cleaning_trims_and_casts_fields(spark):
    rows = [sale(" 100000,50", "40.0\t", "1/10/2021 ", " 2A", "4 ", "NA", row_id=1)]
    assert values(make_cleaned_sales(spark, rows)) == [
        (
            1,
            date(2021, 10, 1),
            100000.5,
            40.0,
            2500.0125,
            "2A004",
            None,
            "2A",
            2021,
            "2021Q4",
        )
    ]


def test_cert_cleaning_preserves_values_counted_by_reports(spark):
    rows = [
        cert("NA", dept=" 1.0", town="1004.0", area=float("nan")),
        cert(day="2020-04-15 10:00"),
        cert(dept=""),
    ]
    actual = values(
        make_cleaned_certs(spark, rows),
        "energy_class",
        "dept",
        "commune",
        "heated_area",
    )
    assert actual == [("NA", "1", "1004", None)]


def test_quarantine_records_first_matching_reason(spark, out):
    rejected_by_reason = {
        "missing_value": sale(value=" NULL ", area=None),
        "missing_area": sale(value="n.c.", area=""),
        "bad_number": sale(value="1 000", area="0"),
        "area_not_positive": sale(area="-1", day=None),
        "bad_date": sale(day="31/02/2020", dept=None),
        "missing_dept": sale(dept="N/A"),
    }
    quarantined_df = quarantine_sales(
        make_df(spark, DEED_RECORDS, [sale(value="0"), *rejected_by_reason.values()]),
        out,
    ).read()
    expected = [
        (row["row_id"], reason, row["valeur_fonciere"])
        for reason, row in rejected_by_reason.items()
    ]
    assert values(quarantined_df, "row_id", "reason", "valeur_fonciere") == expected


def test_lots_are_aggregated_only_when_commune_and_parcel_are_known(spark):
    lots = [
        sale(parcelle="A1"),
        sale(parcelle=" A1"),
        sale(parcelle="NA"),
        sale(parcelle="NA"),
    ]
    actual = values(
        build_whole_sales(make_df(spark, DEED_RECORDS, lots)),
        "parcel",
        "n_lots",
        "price_m2",
    )
    assert actual == [(None, 1, 4000.0), (None, 1, 4000.0), ("A1", 2, 2000.0)]


def load_uploads(spark, out, *uploads):
    files_df, lines_df = builders.make_upload_dfs(spark, *uploads)
    return (
        load_sales(select_uploads(catalog_uploads(files_df)), lines_df, out),
        catalog_uploads(files_df),
        lines_df,
    )


def test_sales_load_overwrites_table_unless_no_rows_are_valid(spark, out, caplog):
    load_uploads(spark, out, upload(1, "2020.txt", [line(), line(dept="59")]))
    lines = [
        line(),
        line(),
        line(dept="75"),
        line(dept=" 92"),
        line(area="0"),
        line() + "|more",
    ]
    table, *_ = load_uploads(spark, out, upload(1, "2020.txt", lines))
    assert values(table.read(), "line_no", "dept") == [(2, "92"), (3, "92")]
    assert values(get_rejected_lines_table(spark, out).read()) == [
        (1, 6, "area_not_positive"),
        (1, 7, "too_many_fields"),
    ]
    assert {str(Path(name).parent) for name in list_parquet_files(table.path)} == {
        "dept=92/year=2020/quarter=2020Q2"
    }

    files_before = list_parquet_files(out)
    load_uploads(spark, out, upload(1, "2020.txt", [line(area="0")]))
    assert list_parquet_files(out) == files_before and "No sale survived" in caplog.text


def test_restatement_replaces_only_rows_from_restated_files(spark, out):
    table, uploads_df, lines_df = load_uploads(
        spark,
        out,
        upload(1, "2020.txt", [line(value="1"), line(value="2", dept="34")]),
        upload(
            2,
            "2020 bis.txt",
            [line(value="4"), line(value="8", dept="59")],
            received="2021-10-01",
        ),
        upload(3, "2021.txt", [line(value="16"), line(value="32", day="1/1/2021")]),
    )
    unaffected_files = {
        name for name in list_parquet_files(table.path) if "2021Q1" in name
    }
    latest_uploads = select_uploads(uploads_df, which="newest")

    assert values(restate_sales(table, latest_uploads, uploads_df, lines_df)) == [
        ("34", "2020Q2", 1, 0, 2.0, 0.0),
        ("59", "2020Q2", 0, 1, 0.0, 8.0),
        ("92", "2020Q2", 2, 2, 17.0, 20.0),
        ("92", "2021Q1", 1, 1, 32.0, 32.0),
    ]
    files_after = list_parquet_files(table.path)
    assert unaffected_files < files_after
    assert not Path(table.path, "dept=34/year=2020/quarter=2020Q2").exists()

    restate_sales(table, latest_uploads, uploads_df, lines_df)
    assert list_parquet_files(table.path) == files_after


def test_restatement_rejects_table_loaded_from_register(spark, out):
    load_national(
        make_df(spark, DEED_RECORDS, [sale()]), make_df(spark, CERT_RECORDS, []), out
    )
    files_df, lines_df = builders.make_upload_dfs(
        spark, upload(1, "2020.txt", [line()])
    )
    with pytest.raises(NotAnOutputFolderError, match="not loaded from sales files"):
        restate_sales(
            get_sales_table(spark, out),
            select_uploads(catalog_uploads(files_df)),
            catalog_uploads(files_df),
            lines_df,
        )


def test_cert_load_reports_invalid_pages_and_is_idempotent(spark, out, caplog):
    valid_body = page_body(cert(), cert(dept="59.0"), cert(dept="75"))
    pages = [
        make_page(valid_body),
        make_page(valid_body),
        make_page(valid_body, dept="75"),
        make_page(valid_body[:-5]),
        make_page('[{"numero_dpe": "1"}]'),
    ]
    for _ in range(2):
        table = load_certs(make_df(spark, CERT_PAGES, pages), out)
        assert values(table.read(), "dept") == ["59", "59", "92", "92"]
    assert values(get_invalid_pages_table(spark, out).read(), "status") == [
        "partial",
        "unreadable",
    ]

    files_before = list_parquet_files(out)
    unusable_bodies = [
        "[]",
        "<html>",
        '[{"numero_dpe": "1"}]',
        page_body(cert(dept="75"), cert(day="never")),
    ]
    load_certs(
        make_df(spark, CERT_PAGES, [make_page(body) for body in unusable_bodies]), out
    )
    assert (
        list_parquet_files(out) == files_before
        and "No certificate page is usable" in caplog.text
    )


def test_national_rebuild_returns_partition_sizes(spark, out):
    certs_df = make_df(spark, CERT_RECORDS, [cert(dept="2A")] * 2)
    load_national(make_df(spark, DEED_RECORDS, [sale(dept="75")]), certs_df, out)
    sizes_df = load_national(
        make_df(spark, DEED_RECORDS, [sale(dept="01"), sale(dept="1")]), certs_df, out
    )
    assert values(
        sizes_df, "dataset", "dept", "year", "quarter", "n_rows", "n_files"
    ) == [
        ("certs", "2A", 2020, "2020Q2", 2, 1),
        ("sales", "01", 2020, "2020Q2", 1, 1),
        ("sales", "1", 2020, "2020Q2", 1, 1),
    ]
    assert sum(values(sizes_df, "n_bytes")) == sum(
        Path(out, name).stat().st_size for name in list_parquet_files(out)
    )


@pytest.fixture
def merge_case(spark, out):
    """Return a preloaded target table, a batch to merge into it, and the expected rows."""
    update_time = parse_utc("2021-02-01")
    redelivered_cert = cert("B", day="2020-08-01", numero_dpe="again")
    initial_rows = [
        cert("G", "2020-01-10", numero_dpe="moved"),
        cert("A", "2020-08-01", numero_dpe="bystander"),
        redelivered_cert,
    ]
    batch_rows = [
        redelivered_cert,
        cert("F", numero_dpe="moved", updated_at=update_time),
        cert("E", numero_dpe="moved", updated_at=update_time),
        cert("C", numero_dpe="new"),
        cert("G", day="never", numero_dpe="bystander", updated_at=update_time),
        cert(numero_dpe=None),
    ]
    table = get_current_certs_table(spark, out)
    merge_certs(table, make_cleaned_certs(spark, initial_rows), 1)
    expected = [
        ("again", "B", "2020Q3", "updated"),
        ("bystander", "A", "2020Q3", "kept"),
        ("moved", "E", "2020Q2", "updated"),
        ("new", "C", "2020Q2", "inserted"),
    ]
    return table, make_cleaned_certs(spark, batch_rows), expected


def read_merged_rows(table: Table) -> list:
    return values(
        with_merge_action(table.read(), 2),
        "cert_id",
        "energy_class",
        "quarter",
        "action",
    )


def test_merge_is_idempotent(merge_case):
    table, batch_df, expected = merge_case
    for _ in range(2):
        merge_certs(table, batch_df, 2)
        assert read_merged_rows(table) == expected


@pytest.mark.parametrize("n_renames", [1, 2, 3])
def test_interrupted_merge_recovers_without_data_loss(merge_case, n_renames):
    table, batch_df, expected = merge_case
    with stopped_after_renames(n_renames):
        merge_certs(table, batch_df, 2)
    merge_certs(table, batch_df, 2)
    assert read_merged_rows(table) == expected


def test_merge_rewrites_only_affected_partition(spark, out):
    table = get_current_certs_table(spark, out)
    merge_certs(
        table,
        make_cleaned_certs(
            spark,
            [cert(numero_dpe="1"), cert(), cert(dept="59"), cert(day="2020-01-01")],
        ),
        1,
    )
    files_before = list_parquet_files(table.path)
    merge_certs(table, make_cleaned_certs(spark, [cert("A", numero_dpe="1")]), 2)
    assert {
        str(Path(name).parent) for name in files_before ^ list_parquet_files(table.path)
    } == {"dept=92/year=2020/quarter=2020Q2"}
    assert values(table.read(), "energy_class") == ["A", "D", "D", "D"]


def test_raw_column_names_are_mapped_to_silver_schema(spark, tmp_path, out):
    period = {"annee": 2020, "trimestre": "2020Q1"}
    sale_row = {
        "Date mutation": "07/01/2020",
        "Valeur fonciere": 9e4,
        "Code commune": "4",
        "Type local": "Maison",
    }
    sale_row |= {
        "Surface reelle bati": 30.0,
        "prix_m2": 3e3,
        "date_mutation": pd.Timestamp("2020-01-07"),
    }
    cert_row = {
        "date_etablissement_dpe": pd.Timestamp("2020-01-02"),
        "classe_consommation_energie": "F",
    }
    for folder, row, dept_col in (
        ("dvf", sale_row, "code_departement"),
        ("dpe", cert_row, "tv016_departement_code"),
    ):
        pd.DataFrame([{**row, dept_col: "01", **period}]).to_parquet(
            tmp_path / folder, partition_cols=[dept_col, *period]
        )

    assert values(read_silver_sales(spark, str(tmp_path))) == [
        (date(2020, 1, 7), 9e4, 30.0, 3e3, "01004", "Maison", "01", 2020, "2020Q1")
    ]
    assert values(read_silver_certs(spark, str(tmp_path))) == [
        ("F", "01", 2020, "2020Q1")
    ]
    gold_df = Lake(spark, f"{out}/bronze", str(tmp_path), f"{out}/gold").publish_gold()
    assert values(gold_df, "dept", "median_price_m2", "class_f") == [("01", 3e3, 1)]
