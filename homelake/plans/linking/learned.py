"""Unsupervised probabilistic record linkage between sold homes and their certificates.

A candidate is the latest version of a certificate with a compatible location and home type, issued in or before the
month of the sale. Its comparison *pattern* combines the level of area agreement with the lag from issue to sale.
Following Fellegi-Sunter, expectation-maximisation (EM) estimates how often a true match shows each pattern. This is
weighed against the number of non-matches expected to show it by chance, so the same agreement is strong evidence in a
village and weak evidence in a city. Homes that match the same certificate then share its probability.

Individual sale-certificate pairs are never enumerated. Certificates with identical features are aggregated into a pool,
and such sales into a profile. Every candidate still contributes through its pool size. Since a sale has dozens of
pools, even sale-pool pairs are never shuffled or stored: sales are partitioned into slices of bounded size, each slice
is cogrouped with its potential candidates, and only one row is emitted per profile or sale.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    char,
    coalesce,
    col,
    concat,
    conv,
    count,
    dayofmonth,
    desc,
    expr,
    first,
    floor,
    greatest,
    isnull,
    lit,
    lpad,
    max_by,
    regexp_extract,
    row_number,
    struct,
    substring,
    when,
    year,
    zeroifnull,
)

from homelake.domain import HOME_TYPES
from homelake.functions.ratings import is_rated
from homelake.functions.text import normalize_category
from homelake.operators.joins import join_lookup
from homelake.plans.linking import pools
from homelake.plans.linking.pools import (
    AREA_BAND,
    AREA_LEVELS,
    DAMAGED,
    LAG_BANDS,
    MONTH_STEP,
    MISSING_AREA,
)
from homelake.session import materialize_summary, run_concurrently
from homelake.sources.scratch import store, stored

log = logging.getLogger(__name__)

_N_BANDS = len(LAG_BANDS)
_N_PATTERNS = len(AREA_LEVELS) * _N_BANDS

# The register's sentinel for an unknown area. Values of 0 or less also mean unknown.
_AREA_PLACEHOLDER = 9999
# Approximate number of sales per group processed by one task. Does not affect the results.
_GROUP_SIZE = 100_000

_PROFILE_KEYS = ["dept", "town", "kind", "area", "day"]
_SLICE_KEYS = ["dept", "kind", "slice"]
_EVIDENCE_SCHEMA = ", ".join(
    ["n_sales bigint", *(f"evidence_{k} double" for k in range(_N_PATTERNS))]
)


def _encode_date(date_col: str) -> Column:
    return (year(date_col) * 12 + F.month(date_col) - 1) * MONTH_STEP + dayofmonth(
        date_col
    )


def _decode_date(day: str) -> Column:
    month = f"{day} div {MONTH_STEP}"
    return expr(f"make_date({month} div 12, {month} % 12 + 1, {day} % {MONTH_STEP})")


def _encode_home_type(word: Column) -> Column:
    return array_position(lit(sorted(HOME_TYPES)), word).cast("int")


def _normalize_town_code() -> Column:
    """Encode the town code as an integer, repairing a missing leading zero or a trailing ``.0``.

    Codes that are invalid or outside the department become ``DAMAGED``.
    """
    code = lpad(
        regexp_extract("commune", r"^([0-9]?[0-9AB][0-9]{3})(?:\.0)?\z", 1), 5, "0"
    )
    return when(
        code.startswith(substring("dept", 1, 2)), conv(code, 12, 10).cast("int")
    ).otherwise(DAMAGED)


def _extract_sale_features(sales: DataFrame) -> DataFrame:
    """Extract the linkage features of each sold house or flat. ``home`` is null if no parcel identifies it."""
    parcel_key = (
        concat("commune", lit("/"), "parcel")
        if "parcel" in sales.columns
        else lit(None)
    )
    return sales.filter(col("property_type").isin(*HOME_TYPES)).select(
        "row_id",
        parcel_key.cast("string").alias("home"),
        "dept",
        _normalize_town_code().alias("town"),
        _encode_home_type(col("property_type")).alias("kind"),
        floor("floor_area").alias("area"),
        _encode_date("sale_date").alias("day"),
    )


def _aggregate_cert_profiles(certs: DataFrame) -> DataFrame:
    """Deduplicate certificates to their latest version, then return the count and last stored record per profile."""
    has_area = (col("heated_area") > 0) & (col("heated_area") != _AREA_PLACEHOLDER)
    version = struct(
        "updated_at",
        "record_id",
        "dept",
        _normalize_town_code().alias("town"),
        _encode_home_type(normalize_category("building_type", HOME_TYPES)).alias(
            "kind"
        ),
        when(has_area, floor("heated_area")).otherwise(MISSING_AREA).alias("area"),
        _encode_date("issued_on").alias("day"),
        when(is_rated(), F.ascii("energy_class")).alias("letter"),
    )
    fallback_id = when(isnull("cert_id"), col("record_id"))
    versions = certs.select(
        "cert_id", fallback_id.alias("unnumbered"), version.alias("version")
    )
    latest = (
        versions.groupBy("cert_id", "unnumbered")
        .agg(F.max("version").alias("version"))
        .select("version.*")
    )
    # All aggregated values are numeric, which avoids a sort-based aggregation.
    return latest.groupBy("dept", "town", "kind", "area", "day").agg(
        count("*").alias("n"),
        F.max("record_id").alias("record_id"),
        max_by("letter", "record_id").alias("letter"),
    )


def _explode_by_home_type(cert_profiles: DataFrame) -> DataFrame:
    """Explode certificates that are neither house nor flat into both types, and add ``lower_band``.

    A certificate's area counts as near both ``lower_band`` and the next band.
    """
    home_types = expr(
        f"explode(if(kind IS NULL, sequence(1, {len(HOME_TYPES)}), array(kind)))"
    )
    lower_band = expr(
        f"area div {AREA_BAND} - int(area != {MISSING_AREA} AND area % {AREA_BAND} < {AREA_BAND // 2})"
    )
    return cert_profiles.withColumn("kind", home_types).withColumn(
        "lower_band", lower_band
    )


def _count_certs_by_area(cert_profiles: DataFrame) -> DataFrame:
    """Count certificates nationwide per home type and area, and in each of the two bands near that area."""
    band_window = Window.partitionBy("kind").orderBy("lower_band")
    counts = (
        _explode_by_home_type(cert_profiles)
        .groupBy("kind", "area", "lower_band")
        .agg(F.sum("n").alias("n_alike"))
    )
    return counts.select(
        "kind",
        "area",
        "n_alike",
        F.sum("n_alike").over(band_window.rangeBetween(-1, 0)).alias("n_lower"),
        F.sum("n_alike").over(band_window.rangeBetween(0, 1)).alias("n_upper"),
    )


def _count_certs_by_location(cert_profiles: DataFrame) -> DataFrame:
    """Count certificates per town and department.

    An invalid town code could refer to any town in the department, so it gets the department's count.
    """
    town_counts = cert_profiles.groupBy("dept", "town").agg(F.sum("n").alias("n"))
    return town_counts.withColumn(
        "dept_size", F.sum("n").over(Window.partitionBy("dept"))
    ).selectExpr(
        "dept", "town", f"if(town = {DAMAGED}, dept_size, n) AS town_size", "dept_size"
    )


def _with_area_band(homes: DataFrame) -> DataFrame:
    return homes.withColumn("band", expr(f"area div {AREA_BAND}"))


def _count_sales_by_band(homes: DataFrame) -> DataFrame:
    """Count sales per department, home type and area band, with a running total of the preceding bands."""
    n_before = F.sum("n_band").over(
        Window.partitionBy("dept", "kind").orderBy("band")
    ) - col("n_band")
    band_counts = (
        _with_area_band(homes)
        .groupBy("dept", "kind", "band")
        .agg(count("*").alias("n_band"))
    )
    return band_counts.withColumn("n_before", n_before)


def _assign_slices(
    homes: DataFrame, cert_profiles: DataFrame
) -> tuple[DataFrame, DataFrame, dict[int, int]]:
    """Assign each sale to one slice and replicate each certificate to every slice where it may be a candidate.

    Within a department and home type, sales are range-partitioned by area, so most certificates go to only one slice.
    A band too large for one slice is hashed across several. Also returns the certificate counts by month.
    """
    area_counts, location_counts, band_counts, monthly_counts = run_concurrently(
        homes.sparkSession,
        [
            lambda: materialize_summary(_count_certs_by_area(cert_profiles)),
            lambda: materialize_summary(_count_certs_by_location(cert_profiles)),
            lambda: materialize_summary(_count_sales_by_band(homes)),
            lambda: dict(
                cert_profiles.groupBy(expr(f"day div {MONTH_STEP}")).sum("n").collect()
            ),
        ],
    )
    sales = join_lookup(
        _with_area_band(homes), band_counts, ["dept", "kind", "band"]
    ).selectExpr(
        *homes.columns,
        f"(n_before + pmod(xxhash64(row_id), n_band)) div {_GROUP_SIZE} AS slice",
    )
    sale_ranges = (
        band_counts.withColumn(
            "lower_band",
            expr(f"explode(array(band - 1, band, {MISSING_AREA // AREA_BAND}))"),
        )
        .groupBy("dept", "kind", "lower_band")
        .agg(
            F.min("n_before").alias("first_sale"),
            expr("max(n_before + n_band - 1) AS last_sale"),
        )
    )
    certs = join_lookup(
        _explode_by_home_type(cert_profiles),
        materialize_summary(sale_ranges),
        ["dept", "kind", "lower_band"],
    )
    certs = join_lookup(
        join_lookup(certs, area_counts, ["kind", "area"]),
        location_counts,
        ["dept", "town"],
    )
    slices = expr(
        f"explode(sequence(first_sale div {_GROUP_SIZE}, last_sale div {_GROUP_SIZE}))"
    )
    return (
        sales,
        certs.withColumn("slice", slices).drop("first_sale", "last_sale"),
        monthly_counts,
    )


def _compute_evidence(
    sales: DataFrame, certs: DataFrame, monthly_counts: dict[int, int]
) -> DataFrame:
    sales = sales.drop("row_id", "home")
    certs = certs.drop("record_id", "letter")
    slices = sales.groupBy(*_SLICE_KEYS).cogroup(certs.groupBy(*_SLICE_KEYS))
    return slices.applyInArrow(
        lambda left, right: pools.compute_evidence(left, right, monthly_counts),
        _EVIDENCE_SCHEMA,
    )


def _learn_pattern_shares(
    evidence: DataFrame, tolerance: float, max_passes: int
) -> np.ndarray:
    """Estimate by EM the share of sales whose true match shows each pattern. The remainder have no match."""
    patterns = range(_N_PATTERNS)
    n_sales = evidence.agg(zeroifnull(F.sum("n_sales"))).first()[0]
    shares = np.full(_N_PATTERNS, 0.5 / _N_PATTERNS)
    for _ in range(max_passes):
        odds = " + ".join(f"{share}D * evidence_{k}" for k, share in enumerate(shares))
        weighted = evidence.selectExpr(
            "*", f"n_sales / ({1 - shares.sum()}D + {odds}) AS weight"
        )
        support = weighted.selectExpr(
            *(f"zeroifnull(sum(weight * evidence_{k}))" for k in patterns)
        ).first()
        # Laplace smoothing: one pseudocount per outcome keeps every share, and their complement, above 0.
        previous, shares = shares, (shares * np.array(support) + 1) / (
            n_sales + _N_PATTERNS + 1
        )
        if np.abs(shares - previous).max() < tolerance:
            break
    else:
        log.warning("Learning the links has not converged in %d passes", max_passes)
    return shares


def _find_best_matches(
    sales: DataFrame,
    certs: DataFrame,
    monthly_counts: dict[int, int],
    shares: np.ndarray,
) -> DataFrame:
    schema = f"""{sales.schema.toDDL()}, record_id {dict(certs.dtypes)["record_id"]}, issue_day int, letter int,
        n_candidates bigint, weight double, other_weight double"""
    slices = sales.groupBy(*_SLICE_KEYS).cogroup(certs.groupBy(*_SLICE_KEYS))
    return slices.applyInArrow(
        lambda left, right: pools.find_best_matches(
            left, right, monthly_counts, shares
        ),
        schema,
    )


def _with_competing_odds(matches: DataFrame) -> DataFrame:
    """Add the total odds of other homes matched to the same certificate, using each home's highest odds."""
    home_window = (
        Window.partitionBy("record_id", "home")
        .orderBy(desc("odds"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = matches.repartition("record_id").select(
        "*",
        first("odds").over(home_window).alias("own"),
        row_number().over(home_window).alias("nth"),
    )
    total_odds = F.sum(when(col("nth") == 1, col("own"))).over(
        Window.partitionBy("record_id")
    )
    return ranked.select(
        *matches.columns, greatest(total_odds - col("own"), lit(0)).alias("rival_odds")
    )


def _with_competing_odds_skewed(matches: DataFrame) -> DataFrame:
    """Like ``_with_competing_odds``, for certificates with too many matches to sort in one task. Needs extra passes."""
    per_home = store(
        matches.groupBy("record_id", "home").agg(F.max("odds").alias("own")), "crowds"
    )
    per_cert = materialize_summary(
        per_home.groupBy("record_id").agg(F.sum("own").alias("all"))
    )
    competing_odds = join_lookup(per_home, per_cert, ["record_id"]).selectExpr(
        "record_id", "home", "greatest(`all` - own, 0) AS rival_odds"
    )
    return join_lookup(matches, competing_odds, ["record_id", "home"], "left")


def _with_match_odds(
    matches: DataFrame, uncertified_share: float, n_certs: int
) -> DataFrame:
    """Add each match's ``odds``, assuming no competing home, and the ``rival_odds`` of the competing homes."""

    def compute_odds(unmatched_cert_share: float) -> Column:
        return col("weight") / (
            col("other_weight") + uncertified_share * unmatched_cert_share
        )

    # A chance match with another sold home's certificate shows up as a competing match. If there is none, a chance
    # match can only come from the certificates that are not matched to any home.
    matched = matches.filter("record_id IS NOT NULL")
    per_profile = matched.groupBy("record_id", *_PROFILE_KEYS).agg(
        F.max(compute_odds(1.0)).alias("odds"), count("*").alias("n")
    )
    per_cert = per_profile.groupBy("record_id").agg(
        F.sum("odds").alias("odds"), F.sum("n").alias("n")
    )
    with stored(per_cert, "claimed") as cert_totals:
        n_matched_certs, max_matches = cert_totals.selectExpr(
            "zeroifnull(sum(odds / (1 + odds)))", "zeroifnull(max(n))"
        ).first()
        skewed_keys = (
            materialize_summary(
                cert_totals.filter(f"n > {_GROUP_SIZE}").select("record_id")
            )
            if max_matches > _GROUP_SIZE
            else None
        )

    home_key = coalesce("home", col("row_id").cast("string"))
    matched = matched.withColumns(
        {"home": home_key, "odds": compute_odds(1 - n_matched_certs / (n_certs + 1))}
    )
    if skewed_keys is None:
        scored = _with_competing_odds(matched)
    else:
        non_skewed, skewed = (
            join_lookup(matched, skewed_keys, ["record_id"], how)
            for how in ("left_anti", "left_semi")
        )
        scored = _with_competing_odds(non_skewed).unionByName(
            _with_competing_odds_skewed(skewed)
        )
    unmatched = matches.filter("record_id IS NULL").select("row_id", "n_candidates")
    return scored.unionByName(unmatched, allowMissingColumns=True)


def link_sales(
    sales: DataFrame,
    certs: DataFrame,
    threshold: float = 0.5,
    tolerance: float = 1e-3,
    max_passes: int = 50,
) -> DataFrame:
    """Return each sold house or flat with its most probable certificate and the ``match_probability``.

    ``is_linked`` is true if the probability exceeds ``threshold``. Without candidates, the certificate columns are null
    and the probability is 0. The energy class is also null if the certificate is unrated.

    Sales of the same ``parcel`` and town may share a certificate; any other sale is treated as a distinct home. A
    certificate's probabilities sum to at most 1 across homes, so at most one is linked to it at the default threshold.
    """
    with stored(_aggregate_cert_profiles(certs), "certs") as cert_profiles, stored(
        _extract_sale_features(sales), "homes"
    ) as homes:
        sliced_sales, sliced_certs, monthly_counts = _assign_slices(
            homes, cert_profiles
        )
        with stored(
            _compute_evidence(sliced_sales, sliced_certs, monthly_counts), "evidence"
        ) as evidence:
            shares = _learn_pattern_shares(evidence, tolerance, max_passes)
        matches = store(
            _find_best_matches(sliced_sales, sliced_certs, monthly_counts, shares),
            "claims",
        )
    by_level = dict(zip(AREA_LEVELS, shares.reshape(-1, _N_BANDS).round(4).tolist()))
    log.info(
        "%.1f%% of the homes have a certificate; by area and lag %s: %s",
        100 * shares.sum(),
        LAG_BANDS,
        by_level,
    )

    probability = zeroifnull(col("odds") / (1 + col("odds") + zeroifnull("rival_odds")))
    return _with_match_odds(
        matches, float(1 - shares.sum()), sum(monthly_counts.values())
    ).select(
        "row_id",
        "record_id",
        _decode_date("issue_day").alias("issued_on"),
        char("letter").alias("energy_class"),
        "n_candidates",
        probability.alias("match_probability"),
        (probability > threshold).alias("is_linked"),
    )
