"""Taking over layers that were made with pandas. The files are made up for the tests."""

from pathlib import Path

import pandas as pd
import pytest

from homelake.cli import main
from homelake.operators.frames import MissingColumnsError
from homelake.plans.gold.dashboard import compute_kpis
from homelake.plans.gold.legacy import read_legacy_gold
from homelake.plans.lake.reports import write_reports
from homelake.plans.lake.stages import Lake
from homelake.plans.quality.inventory import audit_schema
from homelake.plans.quality.published import profile_measures
from homelake.sources.compaction import compact
from homelake.sources.footers import UnreadableFileError
from homelake.sources.storage import Folder
from tests.comparing import assert_same_rows, list_parquet_files, values


def store(silver_path: str, dept_folder: str, quarter: str, **columns: list) -> None:
    folder = Path(
        silver_path, dept_folder, f"annee={quarter[:4]}", f"trimestre={quarter}"
    )
    folder.mkdir(parents=True)
    pd.DataFrame(columns).to_parquet(folder / "0.parquet")


@pytest.fixture
def lake(spark, out):
    lake = Lake.at(spark, out)
    store(lake.silver, "dvf/Code departement=01", "2020Q1", prix_m2=[1000.0, 3000.0])
    store(
        lake.silver, "dvf/code_departement=01", "2020Q1", prix_m2=[8000], note=["kept"]
    )
    store(lake.silver, "dvf/code_departement=1", "2020Q2", prix_m2=[500.0], note=[None])
    store(
        lake.silver,
        "dpe/tv016_departement_code=01",
        "2020Q1",
        classe_consommation_enerrgie=["F", "F", None],
    )
    store(
        lake.silver,
        "dpe/tv016_departement_code=1",
        "2020Q2",
        classe_consommation_ennergie=["A"],
    )
    return lake


def test_publish_gold_handles_all_column_name_variants(lake):
    files_before = list_parquet_files(lake.silver)
    assert values(
        lake.publish_gold(), "dept", "n_sales", "median_price_m2", "class_a", "class_f"
    ) == [
        ("01", 3, 3000.0, 0, 2),
        ("1", 1, 500.0, 1, 0),
    ]
    assert list_parquet_files(lake.silver) == files_before


def test_missing_column_or_corrupt_file_in_silver_leaves_gold_unchanged(lake):
    lake.publish_gold()
    files_before = list_parquet_files(lake.gold)
    with pytest.raises(MissingColumnsError, match="sale_date, commune"):
        lake.publish_models()
    store(lake.silver, "dvf/code_departement=92", "2020Q1", prix=[1.0])
    with pytest.raises(MissingColumnsError, match="code_departement=92.*: price_m2"):
        lake.publish_gold()
    Path(lake.silver, "dvf/cut off.parquet").write_bytes(b"PAR1")
    with pytest.raises(UnreadableFileError, match="cut off.parquet"):
        lake.publish_gold()
    assert list_parquet_files(lake.gold) == files_before


def test_schema_audit_reports_actual_file_columns(spark, lake, caplog):
    Path(lake.silver, "dvf/cut off.parquet").touch()
    audit_df = audit_schema(
        Folder(spark, lake.silver) / "dvf",
        ["prix_m2", "code_departement", "annee", "Type local"],
    )
    assert values(audit_df) == [
        ("Code departement", "unexpected", 2, True, []),
        ("Type local", "missing", 0, False, []),
        ("annee", "complete", 4, True, []),
        ("code_departement", "partial", 2, True, []),
        ("note", "unexpected", 2, False, ["null", "string"]),
        ("prix_m2", "complete", 4, False, ["bigint", "double"]),
        ("trimestre", "unexpected", 4, True, []),
    ]
    assert "such as cut off.parquet" in caplog.text


def test_compaction_preserves_legacy_file_schemas(spark, lake):
    table_dir = Folder(spark, lake.silver) / "dvf"
    partition_dir = Path(
        table_dir.path, "Code departement=01/annee=2020/trimestre=2020Q1"
    )
    for name in ("us-1", "us-2", "ns-1", "ns-2"):
        sale_dates = pd.to_datetime(["2020-01-07"]).as_unit(name[:2])
        pd.DataFrame({"prix_m2": 1.0, "date_mutation": sale_dates}).to_parquet(
            partition_dir / f"{name}.parquet"
        )
    before = values(audit_schema(table_dir, [])), values(lake.sales())
    compact(table_dir)
    assert (values(audit_schema(table_dir, [])), values(lake.sales())) == before
    assert len(list_parquet_files(partition_dir)) == 4 and {
        "0.parquet",
        "ns-1.parquet",
        "ns-2.parquet",
    } < list_parquet_files(partition_dir)


def test_reports_flag_missing_columns_in_legacy_lake(lake, caplog):
    reports = write_reports(lake, ["silver", "storage"])
    assert "Columns absent from silver sales: sale_date" in caplog.text
    assert ("Type local", "missing") in values(
        reports["storage/dvf_columns"].read(), "column_name", "status"
    )


def test_legacy_gold_file_supports_dashboard_and_reports(spark, tmp_path, out, caplog):
    nan = float("nan")
    columns = {
        "classe_F_pct": [100.0, nan],
        "classe_F": [2.0, nan],
        "dpe_total": [2.0, nan],
        "nb_ventes": [3, 4],
    }
    columns |= {
        "departement": ["01", "2A"],
        "annee": "2020",
        "trimestre": "2020Q1",
        "prix_m2_median": [1e3, 3e3],
    }
    (tmp_path / "market_indicators").mkdir()
    gold_file = tmp_path / "market_indicators/gold_complete.parquet"
    pd.DataFrame(columns).to_parquet(gold_file)
    pd.DataFrame(columns).to_parquet(
        gold_file.parent, partition_cols=["departement", "trimestre"]
    )

    gold_df = read_legacy_gold(spark, str(gold_file.parent))
    assert "lacks the core columns prix_m2_mean" in caplog.text
    assert values(
        gold_df, "dept", "mean_price_m2", "n_certs", "class_a", "class_a_pct", "class_f"
    ) == [
        ("01", None, 2, 0, 0.0, 2),
        ("2A", None, None, None, None, None),
    ]
    assert values(
        compute_kpis(gold_df).where("level = 'all'"), "n_sales", "n_certs", "mean_price"
    ) == [(7, 2, 2e3)]
    assert values(
        profile_measures(gold_df).where("measure = 'n_certs'"), "n_null", "total"
    ) == [(1, 2)]

    legacy_lake = Lake(spark, out, out, str(tmp_path))
    assert legacy_lake.publish_dashboard().count() == 3
    assert "nb_ventes" in values(
        write_reports(legacy_lake, ["gold"])["gold/structure"].read(), "column_name"
    )
    assert main(["import-gold", "--file", str(gold_file), "--lake", out]) == 0
    assert_same_rows(Lake.at(spark, out).store.partitioned.read(), gold_df)
