"""Streaming jobs for the sales and certificate registers.

None uses a watermark: rows can arrive years late and must still be counted. State stays small because it holds
at most one row per cell (department and quarter) or per day.
"""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from homelake.functions.dates import quarter_label, utc_date
from homelake.plans.gold.indicators import compute_class_mix
from homelake.plans.gold.store import GoldStore, get_affected_cells
from homelake.plans.silver.cleaning import (
    VALID_SALE_CONDITION,
    clean_cert_register,
    clean_certs,
    clean_sales,
    parse_sales,
)
from homelake.plans.silver.national import get_national_tables, read_cells
from homelake.session import cached, run_concurrently
from homelake.sources.tables import Table
from homelake.streaming.sinks import StreamHandle, Streams

LATE_AFTER_DAYS = 90


def track_class_counts(raw_certs: DataFrame, streams: Streams) -> StreamHandle:
    """Maintain the energy class distribution per department and quarter in ``class_counts``."""
    return streams.mirror(compute_class_mix(clean_certs(raw_certs)), "class_counts")


def summarize_daily_arrivals(
    raw_sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return total, rejected and late row counts per load date, with the maximum delay and oldest sale quarter."""
    arrivals = parse_sales(raw_sales).select(
        utc_date("loaded_at").alias("load_day"),
        when(expr(VALID_SALE_CONDITION), col("sale_date")).alias("sold_on"),
    )
    daily_stats = arrivals.groupBy("load_day").agg(
        count("*").alias("n_rows"),
        count_if(isnull("sold_on")).alias("n_rejected"),
        count_if(datediff("load_day", "sold_on") > late_after_days).alias("n_late"),
        F.min("sold_on").alias("oldest"),
    )
    return daily_stats.withColumns(
        {
            "max_delay_days": datediff("load_day", "oldest"),
            "oldest_quarter": when(isnotnull("oldest"), quarter_label("oldest")),
        }
    ).drop("oldest")


def monitor_arrivals(raw_sales: DataFrame, streams: Streams) -> StreamHandle:
    """Write ``summarize_daily_arrivals`` to ``sales_arrivals`` to detect feed gaps and quarters receiving late data."""
    return streams.mirror(summarize_daily_arrivals(raw_sales), "sales_arrivals")


def _append_and_read_cells(
    streams: Streams, cells: list[Row], batch_id: int, table: Table, rows: DataFrame
) -> DataFrame:
    """Append a micro-batch's ``rows`` to ``table`` and return their union with the existing rows of ``cells``."""
    table.recover()
    if table.has_batch(batch_id) or streams.compacts_after(batch_id):
        # After a replay or compaction, existing rows cannot be read separately from this batch's rows.
        streams.append(table, rows, batch_id)
        return read_cells(table, cells)
    # A DataFrame's file listing is fixed when it is created, so the appended files are not read back.
    existing_df = read_cells(table, cells)
    streams.append(table, rows, batch_id)
    return existing_df.unionByName(rows.select(*table.columns))


def keep_gold_current(
    raw_sales: DataFrame, raw_certs: DataFrame, streams: Streams
) -> StreamHandle:
    """Append both feeds to silver and recompute the affected gold cells.

    A single query consumes both feeds to avoid races on a cell. Each batch reads only the partitions of its own cells.
    """
    spark = raw_sales.sparkSession
    sales_table, certs_table = get_national_tables(spark, streams.silver_dir)
    store = GoldStore(spark, streams.gold_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache first; otherwise concurrent scans would each parse the feeds.
            batch_df.count()
            new_sales = batch_df.filter("is_sale")
            new_certs = batch_df.filter("NOT is_sale")
            cells = get_affected_cells(new_sales, new_certs).collect()
            append_and_read = partial(_append_and_read_cells, streams, cells, batch_id)
            tasks = [
                partial(append_and_read, sales_table, new_sales),
                partial(append_and_read, certs_table, new_certs),
            ]
            store.recompute(cells, *run_concurrently(spark, tasks))

    sales = clean_sales(raw_sales).withColumn("is_sale", lit(True))
    certs = clean_cert_register(raw_certs).withColumn("is_sale", lit(False))
    return StreamHandle(
        streams.start(
            sales.unionByName(certs, allowMissingColumns=True), write_batch, "gold"
        ),
        store.complete,
    )
