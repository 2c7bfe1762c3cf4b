"""Tests that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from homelake.catalog import sql_definition
from homelake.plans.gold import store
from homelake.plans.gold.indicators import market_indicators
from homelake.plans.silver.certs import get_invalid_pages_table
from homelake.sources.registers import CERT_PAGES, CERT_RECORDS, DEED_RECORDS
from homelake.sources.storage import Folder
from homelake.streaming.pages import load_arriving_pages, load_distinct_certs
from homelake.streaming.queries import stream_gold_refresh, stream_pages_to_silver
from homelake.streaming.registers import (
    keep_gold_current,
    monitor_arrivals,
    track_class_counts,
)
from homelake.streaming.sinks import Streams
from tests.builders import add_input_file, cert, make_page, page_body, sale
from tests.comparing import assert_same_table, list_parquet_files, run_sql, values


class FailBeforeCommit(Streams):
    """Stream runner that fails after a micro-batch is written and compacted, but before it is committed."""

    def start(self, rows, write_batch, *args):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise ConnectionError("the cluster went away")

        return super().start(rows, write_and_fail, *args)


@pytest.mark.parametrize(
    "name, start, inputs",
    [
        ("stream_pages_to_silver", load_arriving_pages, [CERT_PAGES]),
        ("stream_cert_dedup", load_distinct_certs, [CERT_PAGES]),
        ("stream_class_counts", track_class_counts, [CERT_RECORDS]),
        ("stream_arrival_monitor", monitor_arrivals, [DEED_RECORDS]),
        ("stream_gold_refresh", keep_gold_current, [DEED_RECORDS, CERT_RECORDS]),
    ],
)
def test_interrupted_stream_recovers_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, out, name, start, inputs
):
    landing_dir = tmp_path / "arrived"

    def copy_input_part(part_index: int) -> None:
        for table in inputs:
            folder = landing_dir / f"{table.name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            shutil.copy(
                sorted(Path(odd_dir, folder.name).iterdir())[part_index], folder
            )

    def run_stream(runner_cls: type[Streams]):
        input_streams = (table.stream(spark, str(landing_dir)) for table in inputs)
        return start(
            *input_streams, runner_cls(f"{out}/silver", f"{out}/gold", compact_every=2)
        ).wait()

    copy_input_part(0)
    run_stream(Streams)
    copy_input_part(1)
    with pytest.raises(StreamingQueryException, match="went away"):
        run_stream(FailBeforeCommit)
    assert_same_table(
        run_stream(Streams).toArrow(), run_sql(sql_definition(name), odd_dir)
    )
    files = list_parquet_files(f"{out}/silver")
    assert len(files) == len({Path(file).parent for file in files})


def test_running_stream_updates_gold_when_certs_arrive_before_sales(
    spark, tmp_path, out
):
    add_input_file(tmp_path, DEED_RECORDS, [])
    add_input_file(tmp_path, CERT_RECORDS, [cert("F")])
    sales_df = DEED_RECORDS.stream(spark, str(tmp_path))
    certs_df = CERT_RECORDS.stream(spark, str(tmp_path))
    stream = keep_gold_current(
        sales_df,
        certs_df,
        Streams(f"{out}/silver", f"{out}/gold", interval="200 milliseconds"),
    )
    try:
        stream.query.processAllAvailable()
        assert stream.table.read().isEmpty()
        add_input_file(tmp_path, DEED_RECORDS, [sale()])
        stream.query.processAllAvailable()
        assert values(stream.table.read(), "n_sales", "class_f") == [(1, 1)]
    finally:
        stream.query.stop()


def test_gold_batch_reads_only_prior_silver_files_of_affected_partitions(
    spark, tmp_path, out, monkeypatch
):
    n_files_read = []

    def spy_market_indicators(*input_dfs):
        n_files_read.append(
            tuple(
                sum("/silver/" in path for path in df.inputFiles()) for df in input_dfs
            )
        )
        return market_indicators(*input_dfs)

    def run_stream(sales: list[dict], certs: list[dict]) -> list[tuple]:
        add_input_file(tmp_path, DEED_RECORDS, sales)
        add_input_file(tmp_path, CERT_RECORDS, certs)
        return values(
            stream_gold_refresh(spark, str(tmp_path), out),
            "dept",
            "n_sales",
            "median_price_m2",
            "n_certs",
        )

    monkeypatch.setattr(store, "market_indicators", spy_market_indicators)
    long_dept = "x" * 300
    sales = [sale()] * 2 + [
        sale(dept="01"),
        sale(dept=long_dept),
        sale(dept=None),
        sale(value=None),
    ]
    certs = [cert()] * 2 + [
        cert(None),
        cert(dept=None),
        cert(dept="34"),
        cert("N", dept="59"),
    ]
    expected_initial_rows = [
        ("01", 1, 4000.0, None),
        ("92", 2, 4000.0, 2),
        (long_dept, 1, 4000.0, None),
    ]
    assert run_stream(sales, certs) == run_stream([], []) == expected_initial_rows
    updated_rows = run_stream([sale("100000", dept=long_dept)], [cert()])
    assert updated_rows == [
        ("01", 1, 4000.0, None),
        ("92", 2, 4000.0, 3),
        (long_dept, 2, 3000.0, None),
    ]
    assert n_files_read == [(0, 0), (2, 1)]


def test_gold_batch_interrupted_before_silver_commit_is_counted_once(
    spark, tmp_path, out, monkeypatch
):
    add_input_file(tmp_path, DEED_RECORDS, [sale()])
    add_input_file(tmp_path, CERT_RECORDS, [cert()])
    original_mark = Folder.mark

    def fail_on_batch_marker(self, name, *args):
        if name == "_last_batch":
            raise ConnectionError("the cluster went away")
        original_mark(self, name, *args)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patched.setattr(Folder, "mark", fail_on_batch_marker)
        stream_gold_refresh(spark, str(tmp_path), out)
    assert values(
        stream_gold_refresh(spark, str(tmp_path), out), "n_sales", "n_certs"
    ) == [(1, 1)]


def test_stream_quarantines_unreadable_pages_and_ingests_old_files(
    spark, tmp_path, out
):
    def run_stream():
        return stream_pages_to_silver(spark, str(tmp_path), out)

    add_input_file(tmp_path, CERT_PAGES, [make_page("[{")])
    assert run_stream().isEmpty()
    add_input_file(tmp_path, CERT_PAGES, [make_page(page_body(cert()))], days_old=400)
    assert run_stream().count() == 1
    assert values(get_invalid_pages_table(spark, f"{out}/silver").read(), "status") == [
        "unreadable"
    ]


def test_batch_replay_preserves_deduplication_state(spark, tmp_path, out):
    def run_stream(runner_cls: type[Streams]):
        add_input_file(tmp_path, CERT_PAGES, [make_page(body)])
        return load_distinct_certs(
            CERT_PAGES.stream(spark, str(tmp_path)), runner_cls(out, out)
        ).wait()

    body = page_body(cert())
    with pytest.raises(StreamingQueryException, match="went away"):
        run_stream(FailBeforeCommit)
    assert run_stream(Streams).count() == run_stream(Streams).count() == 1
