"""Builders for small synthetic input rows and tables. Tests override only the fields they exercise."""

import json
import os
import time
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from homelake.domain import CERT_FIELDS, CLASS_COLUMNS, SALES_HEADERS
from homelake.operators.frames import column_names, create_local_df
from homelake.plans.gold.indicators import GOLD_SCHEMA
from homelake.plans.silver.cleaning import clean_cert_register, clean_sales
from homelake.sources.registers import (
    CERT_RECORDS,
    DEED_FILES,
    DEED_LINES,
    DEED_RECORDS,
    Register,
)

HEADER = "|".join(SALES_HEADERS.values())

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def sale(
    value="200000,00",
    area="50",
    day="15/05/2020",
    dept="92",
    town="12",
    kind="Appartement",
    **overrides,
) -> dict:
    """Build a sales register row."""
    fields = dict(zip(SALES_HEADERS, (day, value, dept, town, kind, area)))
    return {
        "row_id": next(_id_counter),
        "parcelle": None,
        "loaded_at": parse_utc("2020-07-01"),
        **fields,
        **overrides,
    }


def cert(
    rating="D",
    day="2020-04-15",
    dept="92",
    town="92012",
    kind="Appartement",
    area=50.0,
    **overrides,
) -> dict:
    """Build a certificate register row."""
    record_id = next(_id_counter)
    fields = dict(
        zip(CERT_FIELDS, (f"N{record_id}", day, town, rating, "C", kind, dept))
    )
    defaults = {
        "surface_thermique_lot": area,
        "annee_construction": 1980,
        "updated_at": parse_utc("2020-05-01"),
    }
    return {"record_id": record_id, **fields, **defaults, **overrides}


def page_body(*certs: dict) -> str:
    return json.dumps(
        [{field: row[field] for field in CERT_FIELDS} for row in certs], indent=1
    )


def make_page(body: str, dept="92", **overrides) -> dict:
    """Build a row for the raw certificate pages table."""
    key = f"dpe/{dept}/dpe_batch_{next(_id_counter):04d}_20210101_000000.json"
    return {
        "page_key": key,
        "landed_at": parse_utc("2021-01-01"),
        "page_body": body,
        **overrides,
    }


def line(**overrides) -> str:
    """Build a sales file line that matches the default header."""
    row = sale(**overrides)
    return "|".join(row[column] or "" for column in SALES_HEADERS)


def upload(
    file_id: int, name: str, lines=(), header=HEADER, received="2021-04-12 18:30:59"
) -> tuple[dict, list[dict]]:
    """Build the metadata row and line rows for one sales file."""
    timestamps = {
        "modified_at": parse_utc("2019-12-31 23:30"),
        "received_at": parse_utc(received),
    }
    line_rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 2)
    ]
    return {
        "file_id": file_id,
        "file_name": name,
        "header_line": header,
        **timestamps,
    }, line_rows


def make_df(spark: SparkSession, table: Register, rows: list[dict]) -> DataFrame:
    return create_local_df(
        spark, ([row[name] for name in table.columns] for row in rows), table.schema
    )


def make_upload_dfs(
    spark: SparkSession, *uploads: tuple[dict, list[dict]]
) -> tuple[DataFrame, DataFrame]:
    files = [file for file, _ in uploads]
    lines = [row for _, rows in uploads for row in rows]
    return make_df(spark, DEED_FILES, files), make_df(spark, DEED_LINES, lines)


def make_cleaned_sales(
    spark: SparkSession, rows: list[dict], keep=("row_id",)
) -> DataFrame:
    return clean_sales(make_df(spark, DEED_RECORDS, rows), keep)


def make_cleaned_certs(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_cert_register(make_df(spark, CERT_RECORDS, rows))


def make_gold_df(
    spark: SparkSession, prices: dict[str, list[float]], **class_counts: dict[str, int]
) -> DataFrame:
    """Build gold from quarterly median prices starting in 2020Q1. ``class_a={"92": 3}`` sets a department's class A count."""
    rows = []
    for dept, series in prices.items():
        counts = {
            name: class_counts.get(name, {}).get(dept, 0) for name in CLASS_COLUMNS
        }
        class_mix = (
            {"n_certs": sum(counts.values()), **counts} if any(counts.values()) else {}
        )
        for quarter_index, price in enumerate(series):
            year = str(2020 + quarter_index // 4)
            cell = {
                "dept": dept,
                "year": year,
                "quarter": f"{year}Q{quarter_index % 4 + 1}",
                "n_sales": 1,
            }
            rows.append(
                {
                    **cell,
                    "median_price_m2": float(price),
                    "mean_price_m2": float(price),
                    **class_mix,
                }
            )
    return create_local_df(
        spark,
        ([row.get(name) for name in column_names(GOLD_SCHEMA)] for row in rows),
        GOLD_SCHEMA,
    )


def add_input_file(
    data_dir: Path, table: Register, rows: list[dict], days_old: int = 0
) -> None:
    """Atomically add a Parquet file of ``rows`` to an input table, so a running stream never sees a partial file."""
    fields = (field.split() for field in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    temp_file = data_dir / f"{table.name}.parquet" / ".draft"
    temp_file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
    os.utime(temp_file, (time.time() - days_old * 86400,) * 2)
    temp_file.rename(temp_file.with_name(f"part-{next(_id_counter):06d}.parquet"))
