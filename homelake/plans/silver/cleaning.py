"""Parsing and validation rules for raw sales and certificates, shared by batch and streaming jobs.

An invalid value rejects its row without failing the job. Duplicates and outliers are retained so that
each analysis can decide how to handle them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, try_divide, when, year

from homelake.domain import CERT_FIELDS, SALES_HEADERS
from homelake.functions.dates import parse_day_first, parse_iso_day, quarter_label
from homelake.functions.text import (
    is_missing,
    null_if_token,
    parse_decimal,
    normalize_code,
    strip,
    build_commune_code,
)
from homelake.operators.frames import column_names, evaluate_once, require_columns

SALE_SCHEMA = """sale_date date, sale_value double, floor_area double, price_m2 double, commune string,
    property_type string, dept string, year int, quarter string"""
CERT_SCHEMA = """cert_id string, issued_on date, commune string, energy_class string, ghg_class string,
    building_type string, dept string, year int, quarter string"""

VALID_SALE_CONDITION = "sale_value IS NOT NULL AND floor_area > 0 AND sale_date IS NOT NULL AND dept IS NOT NULL"
VALID_CERT_CONDITION = "issued_on IS NOT NULL AND dept IS NOT NULL"


def _derive_period_columns(date_col: str) -> dict[str, Column]:
    return {"year": year(date_col), "quarter": quarter_label(date_col)}


def parse_sales(raw: DataFrame) -> DataFrame:
    """Add the ``SALE_SCHEMA`` columns, with null for unparseable values. No rows are dropped."""
    require_columns(raw, SALES_HEADERS, "raw sales")
    stripped_cols = {
        "sale_date": strip("date_mutation"),
        "dept": strip("code_departement"),
        "commune": strip("code_commune"),
        "property_type": strip("type_local"),
    }
    typed_cols = {
        "sale_value": parse_decimal("valeur_fonciere"),
        "floor_area": parse_decimal("surface_reelle_bati"),
        "sale_date": parse_day_first("sale_date"),
        **{name: null_if_token(name) for name in ("dept", "commune", "property_type")},
    }
    parsed = (
        raw.withColumns(stripped_cols)
        .withColumns(typed_cols)
        .withColumn("commune", build_commune_code("dept", "commune"))
    )
    derived_cols = {
        "price_m2": try_divide("sale_value", "floor_area"),
        **_derive_period_columns("sale_date"),
    }
    return evaluate_once(parsed, *typed_cols).withColumns(derived_cols)


def rejection_reason() -> Column:
    """Return the rejection reason for a row from ``parse_sales``, or null if the row is valid."""
    return (
        when(expr(VALID_SALE_CONDITION), None)
        .when(is_missing("valeur_fonciere"), "missing_value")
        .when(is_missing("surface_reelle_bati"), "missing_area")
        .when(isnull("sale_value") | isnull("floor_area"), "bad_number")
        .when(col("floor_area") <= 0, "area_not_positive")
        .when(isnull("sale_date"), "bad_date")
        .otherwise("missing_dept")
    )


def clean_sales(raw: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return sales with a price, positive floor area, date and department, passing through the ``keep`` columns."""
    # Implied by the validity condition, but pushed down to the scan to avoid parsing land and outbuilding rows.
    pushdown_filter = "valeur_fonciere IS NOT NULL AND surface_reelle_bati != '0'"
    return (
        parse_sales(raw)
        .filter(f"{pushdown_filter} AND {VALID_SALE_CONDITION}")
        .select(*keep, *column_names(SALE_SCHEMA))
    )


def parse_certs(raw: DataFrame) -> DataFrame:
    """Add the ``CERT_SCHEMA`` columns, with null for unparseable values. No rows are dropped."""
    require_columns(raw, CERT_FIELDS, "raw certificates")
    stripped_cols = {column: strip(field) for field, column in CERT_FIELDS.items()}
    typed_cols = {
        name: parse_iso_day(name) if name == "issued_on" else normalize_code(name)
        for name in stripped_cols
    }
    return evaluate_once(
        raw.withColumns(stripped_cols).withColumns(typed_cols), *typed_cols
    ).withColumns(_derive_period_columns("issued_on"))


def clean_certs(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return certificates with an issue date and department, selecting the ``keep`` and ``CERT_SCHEMA`` columns.

    Classes outside A to G are retained so that the quality reports can count them.
    """
    return (
        parse_certs(raw)
        .filter(VALID_CERT_CONDITION)
        .select(*keep, *column_names(CERT_SCHEMA))
    )


def clean_cert_register(register: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the ``clean_certs`` rules to the register, also returning each record's heated area and version."""
    require_columns(
        register,
        ["record_id", "surface_thermique_lot", "updated_at"],
        "the certificate register",
    )
    # NaN sorts above infinity in Spark, so one comparison excludes both.
    heated_area = "if(abs(surface_thermique_lot) < double('inf'), surface_thermique_lot, NULL) AS heated_area"
    valid_certs = parse_certs(register).filter(VALID_CERT_CONDITION)
    return valid_certs.selectExpr(
        "record_id", *column_names(CERT_SCHEMA), heated_area, "updated_at", *keep
    )
