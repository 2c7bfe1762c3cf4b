"""Exact medians and other order statistics for groups of any size.

Spark's ``median`` collects all of a group's values in one task. Here, a first pass builds a log-scale histogram
per group to locate the *bracket*, a narrow value range, that contains each requested position. Brackets with too
many rows are subdivided in the same way. Only the rows inside the final brackets are shuffled and sorted, so a
task never needs more than a histogram or a bracket, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homelake.operators.joins import join_lookup
from homelake.session import cached, materialize

MAX_SORTED_ROWS = 1_000_000

# Monotonically non-decreasing in the value. Bins have a relative width of 1.6%, so 91,000 of them cover all doubles.
_BIN_SQL = "floor(signum(value) * log1p(abs(value)) * 64)"
_SLICES_PER_BRACKET = 4096
_EXTENT_AGGREGATES = (
    "count(*) AS size",
    "min(value) AS lowest",
    "max(value) AS highest",
)
# The target value is the bracket's min or max, so its rows do not need to be read.
_IS_RESOLVED_SQL = "(lowest = highest OR rank IN (1, size))"

GroupingSets = Sequence[Sequence[str]]


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, str],
    levels: GroupingSets = (),
) -> DataFrame:
    """Compute each group's row count ``n``, the ``mean`` of ``value``, and its values at the given ascending positions.

    ``positions`` maps each output column to a SQL expression in ``n`` that evaluates to between 1 and ``n``. Rows
    with a null key or a missing value are ignored. The result is computed eagerly.

    With ``levels``, each row contributes to one group per level, as in a rollup. A level defines its grouping keys
    as SQL expressions over the row's keys.
    """
    with cached(rows.selectExpr(*keys, f"{value} AS value").dropna()) as values_df:
        binned_df = values_df.selectExpr("*", f"{_BIN_SQL} AS bin")
        brackets_df = materialize(
            _find_initial_brackets(_histogram(binned_df, keys, levels), keys, positions)
        )
        expanded_df = _expand_grouping_sets(binned_df, keys, levels)
        is_too_large = f"size > {MAX_SORTED_ROWS} AND NOT {_IS_RESOLVED_SQL}"
        while not brackets_df.filter(is_too_large).isEmpty():
            narrowed_df = _narrow_brackets(
                _values_in_brackets(
                    expanded_df, brackets_df.filter(is_too_large), keys
                ),
                keys,
            )
            brackets_df = materialize(
                brackets_df.filter(f"NOT ({is_too_large})").unionByName(narrowed_df)
            )
        return materialize(_select_at_rank(expanded_df, brackets_df, keys, positions))


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, levels: GroupingSets = ()
) -> DataFrame:
    """Compute ``n``, ``mean`` and the exact ``median`` per group, averaging the middle two values for even counts."""
    middle_values_df = order_statistics(
        rows, keys, value, {"low": "(n + 1) div 2", "high": "n div 2 + 1"}, levels
    )
    return middle_values_df.selectExpr(
        *keys, "n", "mean", "low / 2 + high / 2 AS median"
    )


def _expand_grouping_sets(
    df: DataFrame, keys: Sequence[str], levels: GroupingSets
) -> DataFrame:
    if not levels:
        return df
    keys_sql = ", ".join(keys)
    levels_sql = ", ".join(", ".join(level) for level in levels)
    return df.selectExpr(
        f"stack({len(levels)}, {levels_sql}) AS ({keys_sql})", f"* EXCEPT ({keys_sql})"
    )


def _histogram(
    binned_df: DataFrame, keys: Sequence[str], levels: GroupingSets
) -> DataFrame:
    """Build per-group histograms in one pass, then roll them up to the coarser ``levels``."""
    # Sum integer and fractional parts separately so that order-dependent rounding errors cannot shift a mean like 12.5.
    sum_exprs = ("sum(rint(value)) AS wholes", "sum(value - rint(value)) AS fractions")
    histogram_df = binned_df.groupBy(*keys, "bin").agg(
        *map(expr, _EXTENT_AGGREGATES + sum_exprs)
    )
    if not levels:
        return histogram_df
    merge_functions = {
        "size": "sum",
        "lowest": "min",
        "highest": "max",
        "wholes": "sum",
        "fractions": "sum",
    }
    merge_exprs = (
        expr(f"{function}({name}) AS {name}")
        for name, function in merge_functions.items()
    )
    return (
        _expand_grouping_sets(histogram_df, keys, levels)
        .groupBy(*keys, "bin")
        .agg(*merge_exprs)
    )


def _window_sum_sql(column: str, partition_cols: Sequence[str], up_to: str) -> str:
    frame = f"ORDER BY lowest ROWS BETWEEN UNBOUNDED PRECEDING AND {up_to}"
    return f"sum({column}) OVER (PARTITION BY {', '.join(partition_cols)} {frame})"


def _find_initial_brackets(
    histogram_df: DataFrame, keys: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Find the ``bin`` containing each ``position`` per group, with its min, max, ``size`` and the in-bin ``rank``."""
    n, integer_sum, fractional_sum = (
        _window_sum_sql(name, keys, "UNBOUNDED FOLLOWING")
        for name in ("size", "wholes", "fractions")
    )
    cumulative_df = histogram_df.selectExpr(
        "* EXCEPT (wholes, fractions)",
        f"{_window_sum_sql('size', keys, 'CURRENT ROW')} - size AS below",
        f"{n} AS n",
        f"({integer_sum} + nanvl({fractional_sum}, 0)) / {n} AS mean",
    )
    ranks_sql = ", ".join(
        f"'{name}', ({position}) - below" for name, position in positions.items()
    )
    ranked_df = cumulative_df.selectExpr(
        "* EXCEPT (below)", f"stack({len(positions)}, {ranks_sql}) AS (position, rank)"
    )
    return ranked_df.filter("rank BETWEEN 1 AND size")


def _values_in_brackets(
    binned_df: DataFrame, brackets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values that fall inside a bracket, joined with that bracket's columns."""
    return join_lookup(binned_df, brackets_df, [*keys, "bin"]).filter(
        "value BETWEEN lowest AND highest"
    )


def _narrow_brackets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each bracket into equal-width slices and keep the slice that contains the target rank."""
    bracket_keys = [*keys, "position"]
    sliced_df = values_df.selectExpr(
        "*", f"width_bucket(value, lowest, highest, {_SLICES_PER_BRACKET}) AS slice"
    )
    slice_stats_df = sliced_df.groupBy(
        *bracket_keys, "bin", "n", "mean", "rank", "slice"
    ).agg(*map(expr, _EXTENT_AGGREGATES))
    rank_sql = (
        f"rank - {_window_sum_sql('size', bracket_keys, 'CURRENT ROW')} + size AS rank"
    )
    return slice_stats_df.selectExpr("* EXCEPT (rank, slice)", rank_sql).filter(
        "rank BETWEEN 1 AND size"
    )


def _select_at_rank(
    binned_df: DataFrame,
    brackets_df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, str],
) -> DataFrame:
    """Sort each bracket and select the value at the target rank."""
    common_cols = [*keys, "position", "n", "mean"]
    resolved_df = brackets_df.filter(_IS_RESOLVED_SQL).selectExpr(
        *common_cols, "if(rank = 1, lowest, highest) AS value", "1L AS rank"
    )
    unresolved_df = _values_in_brackets(
        binned_df, brackets_df.filter(f"NOT {_IS_RESOLVED_SQL}"), keys
    ).select(*resolved_df.columns)
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)}, position ORDER BY value) AS place"
    return (
        unresolved_df.union(resolved_df)
        # Repartition by group so the window and the aggregation share a single shuffle.
        .repartition(*keys)
        .selectExpr("*", row_number_sql)
        .filter("place = rank")
        .groupBy(*keys, "n", "mean")
        .agg(
            *(
                expr(f"max(value) FILTER (WHERE position = '{name}') AS {name}")
                for name in positions
            )
        )
    )
