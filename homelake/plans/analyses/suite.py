"""Run all nine business analyses in one job and write their results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from homelake.domain import CLASS_COLUMNS
from homelake.operators.frames import create_local_df, require_columns
from homelake.plans.analyses import (
    anticipation,
    bands,
    discount,
    evolution,
    premium,
    spatial,
)
from homelake.plans.analyses.measures import PRICE
from homelake.session import run_concurrently
from homelake.sources.tables import write_result

log = logging.getLogger(__name__)

STATUS_SCHEMA = "analysis string, status string, n_rows bigint, message string"


@dataclass(frozen=True)
class Analysis:
    """Definition of an analysis and its inputs and outputs.

    ``needs`` maps input names, in argument order, to their required columns. The first entry in ``results`` is
    the main result.
    """

    name: str
    needs: Mapping[str, Sequence[str]]
    results: Mapping[str, Callable[..., DataFrame]]


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


def _band_analysis(
    name: str, banding: bands.Banding, depts_table: str, report_table: str
) -> Analysis:
    return Analysis(
        name,
        {"gold": ("dept", PRICE, "n_sales", "n_certs", *CLASS_COLUMNS)},
        {
            depts_table: partial(bands.dept_bands, banding=banding),
            report_table: partial(bands.band_report, banding=banding),
        },
    )


ANALYSES = (
    Analysis(
        "discount",
        {"sales": ("commune", "price_m2"), "certs": ("commune", "energy_class")},
        _index_by_name(discount.discount_vs_d),
    ),
    Analysis(
        "premium",
        {"gold": ("dept", "quarter", PRICE, "class_a", "class_b", "class_d")},
        _index_by_name(
            premium.premium_by_period, premium.premium_by_dept, premium.premium_totals
        ),
    ),
    Analysis(
        "evolution",
        {"gold": ("dept", "year", "quarter", PRICE, "n_certs", *CLASS_COLUMNS)},
        _index_by_name(
            evolution.period_profile,
            evolution.class_by_period,
            evolution.price_growth,
            evolution.growth_summary,
        ),
    ),
    Analysis(
        "spatial",
        {"gold": ("dept", PRICE, "n_sales", "n_certs", *CLASS_COLUMNS)},
        _index_by_name(spatial.dept_profile, spatial.dept_extremes),
    ),
    _band_analysis("size", bands.SIZE, "size_bands", "size_band_report"),
    _band_analysis("type", bands.PROPERTY_TYPE, "type_bands", "type_band_report"),
    _band_analysis("density", bands.DENSITY, "density_bands", "density_band_report"),
    _band_analysis(
        "segments", bands.PRICE_SEGMENT, "price_segments", "price_segment_report"
    ),
    Analysis(
        "anticipation",
        {
            "gold": (
                "dept",
                "year",
                "quarter",
                PRICE,
                "n_sales",
                "n_certs",
                "class_a",
                "class_b",
                "class_f",
                "class_g",
            )
        },
        _index_by_name(
            anticipation.anticipation_by_period,
            anticipation.dept_trend_stability,
            anticipation.anticipation_shift,
        ),
    ),
)


def run_analyses(
    sales: DataFrame,
    certs: DataFrame,
    gold: DataFrame,
    gold_dir: str,
    analyses: Sequence[Analysis] = ANALYSES,
) -> DataFrame:
    """Write each result to ``analyses/NAME`` under ``gold_dir`` and return one status row per analysis.

    An analysis that fails, or whose main result is empty, gets the status ``error`` and does not stop the
    others. ``gold`` is read many times, so pass a stored or materialized table.
    """
    inputs = {"sales": sales, "certs": certs, "gold": gold}

    def run_analysis(analysis: Analysis) -> tuple[str, str, int, str | None]:
        try:
            for name, columns in analysis.needs.items():
                require_columns(inputs[name], columns, name)
            input_dfs = [inputs[name] for name in analysis.needs]
            output_tables = [
                write_result(compute(*input_dfs), f"{gold_dir}/analyses/{name}")
                for name, compute in analysis.results.items()
            ]
            n_rows = output_tables[0].read().count()
        except Exception as error:
            log.exception("Analysis %s failed", analysis.name)
            return analysis.name, "error", 0, f"{type(error).__name__}: {error}"
        return (
            (analysis.name, "ok", n_rows, None)
            if n_rows
            else (analysis.name, "error", 0, "No data to analyse")
        )

    statuses = run_concurrently(
        gold.sparkSession,
        [partial(run_analysis, analysis) for analysis in analyses],
        len(analyses),
    )
    return create_local_df(gold.sparkSession, statuses, STATUS_SCHEMA)
