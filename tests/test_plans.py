"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from homelake.catalog import all_queries
from homelake.operators import joins
from homelake.plans.analyses.discount import class_gap_by_dept_quarter, discount_vs_d
from homelake.plans.quality.cleaned import join_coverage
from homelake.plans.silver.layout import read_silver_sales
from homelake.plans.silver.national import (
    read_arrivals,
    get_national_tables,
    read_cells,
)
from homelake.plans.silver.queries import clean_certs, clean_sales
from homelake.session import materialize, new_scratch_path
from tests.builders import make_cleaned_sales, sale, parse_utc
from tests.settings import session_settings

# Queries that return with their row-level transformations unevaluated, so these appear in the plan.
LAZY_QUERIES = [
    "approx_distinct_certs",
    "bronze_sales_probe",
    "cert_consistency_report",
    "clean_certs",
    "clean_sales",
    "layer_reconciliation",
    "multi_lot_sales",
    "read_cert_pages",
    "sale_cert_match",
    "sale_leaky_exposure",
    "sales_file_audit",
    "upload_diff",
]
PAIR_COUNT_JOBS = {
    job.__name__: job
    for job in (class_gap_by_dept_quarter, discount_vs_d, join_coverage)
}


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's explain output. Disables AQE, which hides the generated code."""

    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(spark, {"adaptive.enabled": "false"}):
        yield explain


@pytest.mark.parametrize("name", [*LAZY_QUERIES, *PAIR_COUNT_JOBS])
def test_plan_avoids_non_equi_joins_python_udfs_and_oversized_methods(
    spark, data_dir, plan, name
):
    if name in PAIR_COUNT_JOBS:
        result = PAIR_COUNT_JOBS[name](
            clean_sales(spark, data_dir),
            clean_certs(spark, data_dir),
            exact_counts=True,
        )
    else:
        result = all_queries()[name](spark, data_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(result))
    # The JVM does not JIT-compile methods over 8,000 bytes, which makes a stage several times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(result, "codegen"))))
        < 8000
    )


def test_cleaning_prunes_columns_pushes_down_filters_and_parses_once(
    spark, data_dir, plan
):
    plan_text = plan(
        clean_sales(spark, data_dir)
        .filter("quarter = '2020Q1' AND price_m2 > 0")
        .select("dept")
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan_text).group(1)
    )
    assert scanned_columns == [
        "date_mutation",
        "valeur_fonciere",
        "code_departement",
        "surface_reelle_bati",
    ]
    assert "Not(EqualTo(surface_reelle_bati,0))" in plan_text
    rlike_exprs = re.findall(r"RLIKE\(\w+#\d+, \S+", plan_text)
    assert rlike_exprs and len(rlike_exprs) == len(set(rlike_exprs))


def test_page_json_is_parsed_once(spark, data_dir, plan):
    assert (
        plan(all_queries()["read_cert_pages"](spark, data_dir)).count("from_json(") == 1
    )


def test_probe_applies_per_file_limit_before_shuffle(spark, data_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        all_queries()["bronze_sales_probe"](spark, data_dir)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1600)
    facts = spark.range(1000)
    assert "BroadcastHashJoin" in plan(
        joins.join_lookup(facts, spark.range(100), ["id"])
    )
    assert "BroadcastHashJoin" not in plan(
        joins.join_lookup(facts, spark.range(101), ["id"])
    )


def test_filtered_reads_use_partition_pruning(spark, out, plan):
    table, _ = get_national_tables(spark, out)
    table.overwrite(make_cleaned_sales(spark, [sale(dept="01"), sale(dept="92")]))
    pruned_df = read_cells(table, table.read().filter("dept = '01'").collect())
    assert re.search(
        r"PartitionFilters: \[.*\(dept#\d+ = 01\).*\(quarter#\d+ = 2020Q2\)",
        plan(pruned_df),
    )
    assert len(pruned_df.inputFiles()) == 1
    dept_df = read_silver_sales(spark, out).filter("dept = '92'")
    assert re.search(r"PartitionFilters: \[.*\(dept#\d+ = 92\)", plan(dept_df))


def test_incremental_refresh_pushes_down_arrival_time_filter(spark, data_dir, plan):
    for df in read_arrivals(
        spark, data_dir, lambda arrived_at: arrived_at >= parse_utc("2021-10-01")
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\((loaded|updated)_at", plan(df)
        )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    materialize(spark.range(1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir in spark.sparkContext.getCheckpointDir()
        and checkpoint_dir in new_scratch_path(spark, "test")
    )
