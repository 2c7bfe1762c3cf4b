"""Tests for bronze ingestion: content preservation, idempotency and per-file failure isolation."""

import json
import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from homelake.domain import CERT_FIELDS
from homelake.plans.bronze import sales as bronze_sales
from homelake.plans.bronze.certs import land_pages, failed_pages_table, ingest_certs
from homelake.plans.bronze.sales import (
    catalog_uploads,
    land_sales_files,
    read_landed_lines,
    read_landed_uploads,
)
from homelake.plans.lake.stages import Lake
from homelake.plans.quality.raw_certs import discover_fields
from homelake.plans.silver.certs import get_invalid_pages_table, load_certs
from homelake.sources.registers import CERT_PAGES, CERT_RECORDS
from tests.builders import (
    HEADER,
    cert,
    make_df,
    make_page,
    page_body,
    upload,
    make_upload_dfs,
    parse_utc,
)
from tests.comparing import assert_same_rows, values


def read_bronze_bytes(bronze_dir: str, landing_key: str) -> bytes:
    return b"".join(
        part_file.read_bytes()
        for part_file in sorted(Path(bronze_dir, landing_key).rglob("part-*"))
    )


def test_upload_year_comes_from_file_name_with_utc_timestamp_fallback(spark):
    file_names = ["2023 sur 2022.csv", "actes-2019.TXT", "2020.Txt", "2020.txt.bak"]
    files_df, _ = make_upload_dfs(
        spark, *(upload(file_id, name) for file_id, name in enumerate(file_names))
    )
    assert values(catalog_uploads(files_df), "landing_key") == [
        "dvf/2019/dvf_2019_20210412_183059_actes-2019.TXT",
        "dvf/2022/dvf_2022_20210412_183059_2023 sur 2022.csv",
    ]


def test_landing_preserves_content_and_is_idempotent(spark, out):
    lines = [f'{i}|é "x"\r' if i % 5 else "" for i in range(500)]
    uploads = [
        upload(1, "2020 {révisé}.txt", lines),
        upload(2, "2021 12:30.txt", ["a"]),
    ]
    files_df, lines_df = make_upload_dfs(
        spark, *uploads, upload(3, "2021.csv", header=None)
    )

    for status in ("landed", "present"):
        report = {
            row.file_id: row
            for row in land_sales_files(
                files_df, lines_df.repartition(4), out
            ).collect()
        }
        assert {row.status for row in report.values()} == {status}
        content = "".join(f"{line}\n" for line in lines).encode()
        assert (
            read_bronze_bytes(out, report[1].landing_key)
            == f"{HEADER}\n".encode() + content
        )
        assert (report[1].n_lines, report[1].n_bytes, report[3].n_lines) == (
            500,
            len(content),
            0,
        )

    landed_df = read_landed_uploads(spark, out, [2020, 2021])
    assert values(landed_df, "file_id", "header_line") == [
        (1, HEADER),
        (2, HEADER),
        (3, None),
    ]
    assert values(read_landed_lines(spark, out, landed_df.collect())) == values(
        lines_df
    )


def test_landing_reads_each_line_once(spark, out):
    files_df, lines_df = make_upload_dfs(
        spark, upload(1, "2020.txt", map(str, range(300)))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report_df = land_sales_files(
        files_df, lines_df.mapInArrow(count_rows, lines_df.schema), out
    )
    assert (
        report_df.filter("status = 'failed'").collect() == [] and rows_read.value == 300
    )


def test_chunking_preserves_order_with_sparse_duplicate_and_extreme_line_numbers(
    spark, out, monkeypatch
):
    monkeypatch.setattr(bronze_sales, "LINES_PER_PIECE", 2000)
    line_numbers = [
        None,
        -5000,
        2,
        1999,
        2000,
        2000,
        *range(2001, 30_000, 100),
        2**40,
        2**63 - 1,
    ]
    file, _ = upload(1, "2020.txt")
    lines = [
        {"file_id": 1, "line_no": line_no, "line_text": f"line {line_no}"}
        for line_no in line_numbers
    ]
    (report,) = land_sales_files(
        *make_upload_dfs(spark, (file, lines[::-1])), out
    ).collect()
    expected_lines = [row["line_text"] for row in lines]
    assert read_bronze_bytes(out, report.landing_key).decode().splitlines() == [
        HEADER,
        *expected_lines,
    ]
    assert values(
        read_landed_lines(spark, out, [report]), "line_no", "line_text"
    ) == list(enumerate(expected_lines, 2))


def test_reads_legacy_layout_without_chunk_partitions(spark, out):
    for section, text in (("header", f"{HEADER}\n"), ("lines", "a\nb\n")):
        partition_dir = Path(
            out,
            f"dvf/2020/dvf_2020_20210412_183059_2020.txt/file_id=7/section={section}",
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-00000.txt").write_text(text)
    (landed_upload,) = read_landed_uploads(spark, out, [2020]).collect()
    assert landed_upload.header_line == HEADER and values(
        read_landed_lines(spark, out, [landed_upload])
    ) == [(7, 2, "a"), (7, 3, "b")]


def test_landing_failure_does_not_block_other_files(spark, out, caplog):
    caplog.set_level(logging.INFO, "homelake")
    file_names = ["2020.txt", "x" * 300 + ".txt", "/../../../../2020.txt"]
    report_df = land_sales_files(
        *make_upload_dfs(
            spark,
            *(upload(file_id, name, ["a"]) for file_id, name in enumerate(file_names)),
        ),
        out,
    )
    assert values(report_df, "file_id", "status", "n_lines") == [
        (0, "landed", 1),
        (1, "failed", 0),
        (2, "failed", 0),
    ]
    assert "1 landed, 0 present, 2 failed" in caplog.text


def read_bronze_pages(bronze_dir: str) -> dict[Path, list[dict]]:
    return {
        path: json.loads(path.read_text(encoding="utf-8"))
        for path in sorted(Path(bronze_dir).rglob("*.json"))
    }


def to_multiset(records) -> Counter:
    return Counter(tuple(record[field] for field in CERT_FIELDS) for record in records)


def test_ingest_certs_lands_in_scope_records_exactly_once_across_retries(spark, out):
    in_scope = [
        cert(day="2020-01-01"),
        cert(day="2021-06-30", rating=None, town=' "é"\n'),
        cert(dept="59"),
    ]
    in_scope += [cert()] * 12 + [cert() for _ in range(10)]
    out_of_scope = [
        cert(day="2019-12-31"),
        cert(day="2021-07-01"),
        cert(day="2020-02-30"),
        cert(dept=" 92"),
        cert(dept=None),
    ]
    register_df = make_df(spark, CERT_RECORDS, in_scope + out_of_scope)

    def ingest_and_verify() -> dict[Path, list[dict]]:
        report_df = ingest_certs(register_df, out, page_size=2)
        pages = read_bronze_pages(out)
        assert to_multiset(
            record for records in pages.values() for record in records
        ) == to_multiset(in_scope)
        assert values(
            report_df, "dept", "n_records", "first_issued", "last_issued"
        ) == [
            ("34", 0, None, None),
            ("59", 1, date(2020, 4, 15), date(2020, 4, 15)),
            ("92", 24, date(2020, 1, 1), date(2021, 6, 30)),
        ]
        assert sum(values(report_df, "n_pages")) == len(pages)
        return pages

    pages = ingest_and_verify()
    page_numbers = [
        int(path.name.split("_")[2]) for path in pages if path.parent.name == "92"
    ]
    assert page_numbers == list(range(1, len(pages)))
    for path, records in pages.items():
        assert 1 <= len(records) <= 2
        assert all(list(record) == list(CERT_FIELDS) for record in records)
        assert {record["tv016_departement_code"] for record in records} == {
            path.parent.name
        }

    assert ingest_and_verify() == pages
    for page_path in list(pages)[1::2]:
        page_path.unlink()
    ingest_and_verify()


def test_ingest_certs_rejects_page_size_above_limit(spark, out):
    with pytest.raises(ValueError, match="page_size"):
        ingest_certs(make_df(spark, CERT_RECORDS, []), out, page_size=10_001)


def test_pages_round_trip_through_bronze_regardless_of_name_or_size(spark, out):
    file_names = ["1.json", "_2.json", ".3.json", "18:30:59.json", "x" * 400]
    rows = [
        make_page(page_body(cert()), page_key=f"dpe/92/{name}") for name in file_names
    ] + [make_page(""), make_page("[{")]
    pages_df = make_df(
        spark, CERT_PAGES, [*rows, make_page("[]", page_key="../up.json")]
    )
    lake = Lake.at(spark, out)
    assert land_pages(pages_df, lake.bronze) == 1
    assert values(
        failed_pages_table(spark, lake.bronze).read(), "page_key", "outcome"
    ) == [("../up.json", "refused")]

    expected_df = load_certs(pages_df, f"{out}/direct").read()
    assert expected_df.count() == len(file_names)
    assert_same_rows(lake.load_certs().read(), expected_df)
    assert (
        values(get_invalid_pages_table(spark, lake.silver).read(), "status")
        == ["unreadable"] * 2
    )
    file_paths = (
        str(path.relative_to(out)) for path in Path(out).rglob("*") if path.is_file()
    )
    assert values(lake.objects(), "object_path") == sorted(
        path for path in file_paths if not path.startswith("direct")
    )


def test_discover_fields_reports_every_field(spark, caplog):
    pages = [
        make_page(
            '[{"numero_dpe": "1", "new": 1, "new": "NA"}, {"New": {"x": null}}, {}]',
            page_key="b",
        ),
        make_page('[{"numero_dpe": null}, {"numero_dpe": " NA"}]', page_key="a"),
        make_page(
            '[{"numero_dpe": ""}]', page_key="0", landed_at=parse_utc("2022-01-01")
        ),
        make_page('[{"cut": ', page_key="c"),
        make_page("[]"),
    ]
    fields_df = discover_fields(make_df(spark, CERT_PAGES, pages))
    assert values(
        fields_df.selectExpr(
            "* EXCEPT (first_seen, last_seen)", "first_seen < last_seen"
        )
    ) == [
        ("New", False, 1, 1, 0, "b", False),
        ("new", False, 1, 1, 1, "b", False),
        ("numero_dpe", True, 3, 4, 2, "a", True),
    ]
    assert "1 certificate pages are unreadable, such as c" in caplog.text
