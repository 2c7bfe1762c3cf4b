"""End-to-end CLI tests covering individual stages and full pipeline runs."""

from pathlib import Path

import pytest

from homelake.catalog import all_queries
from homelake.cli import main
from homelake.plans.lake.stages import Lake
from homelake.sources.registers import CERT_RECORDS, DEED_RECORDS
from homelake.sources.storage import Folder
from tests.builders import HEADER, add_input_file, cert, line, sale, parse_utc
from tests.comparing import list_parquet_files, values

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        output_line.split(maxsplit=1)
        for output_line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_query_writes_result_to_parquet(odd_dir, out):
    assert main(["query", "lake_layout_check", "--data", odd_dir, "--output", out]) == 0
    assert list_parquet_files(f"{out}/lake_layout_check")


def test_builds_lake_stage_by_stage_from_drop_folder(spark, tmp_path, out, caplog):
    def run_cli(*args: str) -> int:
        return main(
            [
                *args,
                "--lake",
                out,
                "--gold",
                f"{tmp_path}/published",
                "--depts",
                "01",
                "--years",
                "2020",
            ]
        )

    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name, value in {
        "actes-2020-a.txt": "100000",
        "actes-2020-b.txt": "150000",
    }.items():
        (drop_dir / name).write_text(
            f"{HEADER}\n{line(dept='01', value=value)}\n", encoding="utf-8"
        )
    add_input_file(
        tmp_path,
        CERT_RECORDS,
        [cert(rating, dept="01", town="01012") for rating in "ABD"],
    )
    lake = Lake(spark, f"{out}/bronze", f"{out}/silver", f"{tmp_path}/published")

    assert run_cli("check") == 1 and "Folder bronze/dvf/2020/ is missing" in caplog.text
    assert run_cli("land-folder", "--folder", str(drop_dir)) == 0
    assert run_cli("pull-certs", "--data", str(tmp_path)) == 0
    assert run_cli("load-sales") == 0
    assert values(lake.sales(), "price_m2") == [2000.0]
    for command in (
        "restate-sales",
        "load-certs",
        "publish-gold",
        "analyse",
        "dashboard",
        "report",
        "check",
    ):
        assert run_cli(command) == 0, command

    assert values(lake.store.read(), "dept", "median_price_m2", "n_certs") == [
        ("01", 3000.0, 3)
    ]
    for output_path in (
        "analyses/discount_vs_d",
        "dashboard/kpis",
        "reports/bronze/upload_diff",
        "market_indicators_csv",
    ):
        assert Path(lake.gold, output_path).is_dir()
    cert_files_df = spark.read.parquet(f"{lake.gold}/reports/storage/dpe_files")
    assert values(cert_files_df, "dept", "n_files", "n_rows", "n_sample_rows") == [
        ("01", 1, 3, 3)
    ]


def test_builds_national_lake_from_registers(spark, tmp_path, out):
    add_input_file(tmp_path, DEED_RECORDS, [sale(dept="971"), sale(area="0")])
    add_input_file(tmp_path, CERT_RECORDS, [cert()])
    for command in (
        ["load-national"],
        ["merge-certs", "--batch", "1"],
        ["stream", "arrivals"],
    ):
        assert main([*command, "--data", str(tmp_path), "--lake", out]) == 0
    assert main(["publish-gold", "--lake", out]) == 0
    assert values(Lake.at(spark, out).store.read(), "dept") == ["971"]

    add_input_file(
        tmp_path, DEED_RECORDS, [sale(dept="2B", loaded_at=parse_utc("2022-01-01"))]
    )
    assert (
        main(
            [
                "refresh-gold",
                "--since",
                "2022-01-01",
                "--data",
                str(tmp_path),
                "--lake",
                out,
            ]
        )
        == 0
    )
    assert values(Lake.at(spark, out).store.read(), "dept") == ["2B", "971"]
    main(["publish-gold", "--lake", out, "--silver", f"{out}/mistyped"])
    assert Lake.at(spark, out).store.read().count() == 2
    for table in (
        "silver/rejected/sales",
        "silver/current_certs",
        "gold/sales_arrivals",
    ):
        assert list_parquet_files(f"{out}/{table}")


def test_run_fails_and_logs_department_missing_from_gold(empty_dir, out, caplog):
    assert main(["run", "--data", empty_dir, "--lake", out]) == 1
    assert "Department 34 is missing in gold" in caplog.text
