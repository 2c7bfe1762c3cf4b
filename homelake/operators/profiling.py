"""Single-pass column profiling."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline, lit

from homelake.operators.frames import missing_columns

log = logging.getLogger(__name__)


def profile_columns(
    df: DataFrame, columns: Sequence[str], measures: Sequence[str], dataset_name: str
) -> DataFrame:
    """Return one row per column with ``n_rows`` and ``n_null``, plus the min, max, mean and sum for ``measures``.

    Columns missing from ``df`` are logged and reported as all null, so the remaining columns are still profiled.
    """
    if missing := missing_columns(df, columns):
        log.warning("Columns absent from %s: %s", dataset_name, ", ".join(missing))
        df = df.withColumns(dict.fromkeys(missing, lit(None).cast("double")))

    def build_profile_sql(name: str) -> str:
        statistics = (
            f"double({f'{function}({name})' if name in measures else 'NULL'}) AS {function}_value"
            for function in ("min", "max", "mean", "sum")
        )
        return f"struct('{name}' AS column_name, count(*) - count({name}) AS n_null, {', '.join(statistics)})"

    profiles = expr(f"array({', '.join(map(build_profile_sql, columns))})")
    return df.agg(count("*").alias("n_rows"), profiles.alias("columns")).select(
        "n_rows", inline("columns")
    )
