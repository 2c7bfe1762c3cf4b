"""Count and score the candidate certificates for one slice of sales without enumerating pairs.

A *block* holds the certificates that share a location, area key and area level. Once they are sorted by block and date,
each of a sale's pools is a contiguous range, so its size is the difference of two prefix sums. The arrays for a batch
of sales have the axes (sale, area level, location, pool).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AREA_LEVELS = ("same", "near", "unknown")
_SAME, _NEAR, _UNKNOWN = range(len(AREA_LEVELS))
# Width of an area band. A certificate's area is "near" if it is within half a band of the sale's band.
AREA_BAND = 10
# Sentinel for an unknown area, chosen so that it is never near a real one.
MISSING_AREA = -10 * AREA_BAND

# Issue date of the certificate relative to the sale. The numbers are calendar months before the sale.
LAG_BANDS = (
    "later that month",
    "earlier that month",
    "1-2",
    "3-4",
    "5-6",
    "7-8",
    "9-10",
    "11-12",
    "older",
)
_RECENT_MONTHS = 12
# A block's pools in chronological order: all older months, each recent month, and the two parts of the sale's month.
_POOL_TO_BAND = np.array(
    [*((lag + 3) // 2 for lag in range(_RECENT_MONTHS + 1, 0, -1)), 1, 0]
)
_BAND_START_INDICES = np.flatnonzero(np.diff(_POOL_TO_BAND, prepend=-1))

# A ``day`` is encoded as month index * MONTH_STEP + day of month.
MONTH_STEP = 32
# A location is an encoded town code or one of these sentinels: invalid town code, whole department, or no location.
DAMAGED, _ANYWHERE, _NOWHERE = -1, -2, -3
# Ranges reserved in a sort key for encoded days (up to four-digit years) and for locations.
_DAYS, _PLACES = 2**22, 2**18

_SALES_BATCH_SIZE = 2048


class _CandidatePools(NamedTuple):
    """Each pool's size (``n``), inverse expected count of chance matches (``rare``) and highest row index (``last``)."""

    n: np.ndarray
    rare: np.ndarray
    last: np.ndarray | None


def _to_int64_arrays(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[name].to_numpy().astype(np.int64) for name in columns]


def _encode_block_key(
    area_keys: np.ndarray, area_key: np.ndarray, level: np.ndarray, location: np.ndarray
) -> np.ndarray:
    """Return the sort key for day 0 of a block."""
    return (
        (np.searchsorted(area_keys, area_key) * len(AREA_LEVELS) + level) * _PLACES
        + location
    ) * _DAYS


def _build_block_index(
    certs: pa.Table, area_keys: np.ndarray, n_certs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ascending sort keys, row indices and rarities of the certificates in the blocks of ``area_keys``.

    Each certificate is indexed under its area and the two bands near it, for both its town and its department. Rarity
    assumes that, by chance, a location has a proportional share of the nationwide certificates for that area or band.
    """
    area, band, town, day = _to_int64_arrays(certs, "area", "lower_band", "town", "day")
    n_same_area, n_lower, n_upper, *sizes = _to_int64_arrays(
        certs, "n_alike", "n_lower", "n_upper", "town_size", "dept_size"
    )
    known = np.flatnonzero(area != MISSING_AREA)
    row_idx = np.r_[np.arange(len(area)), known, known]
    area_key = np.r_[area, band[known], band[known] + 1]
    level = np.r_[
        np.where(area == MISSING_AREA, _UNKNOWN, _SAME), np.full(2 * len(known), _NEAR)
    ]
    keys = (
        _encode_block_key(
            area_keys,
            area_key,
            level,
            np.stack([town[row_idx], np.full(len(row_idx), _ANYWHERE)]),
        )
        + day[row_idx]
    )
    rarity = (
        n_certs
        / np.stack(sizes)[:, row_idx]
        / np.r_[n_same_area, n_lower[known], n_upper[known]]
    )

    selected = np.flatnonzero(np.tile(np.isin(area_key, area_keys), 2))
    order = selected[np.argsort(keys.ravel()[selected])]
    return keys.ravel()[order], row_idx[order % len(row_idx)], rarity.ravel()[order]


def _segmented_running_max(values: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return the running maximum of ``values``, resetting wherever ``segment_ids`` changes."""
    offsets = np.cumsum(np.diff(segment_ids, prepend=0) != 0) * (
        values.max(initial=0) + 1
    )
    return np.maximum.accumulate(values + offsets) - offsets


def _iter_candidate_pools(
    sales: pa.Table, certs: pa.Table, monthly_counts: Mapping[int, int], pick: bool
) -> Iterator[_CandidatePools]:
    """Yield the candidate pools for each batch of ``sales``. ``monthly_counts`` holds nationwide certificate counts."""
    area, town, day = _to_int64_arrays(sales, "area", "town", "day")
    n_certs = sum(monthly_counts.values())
    sale_area_keys = np.stack(
        [area, area // AREA_BAND, np.full_like(area, MISSING_AREA)], axis=1
    )
    locations = np.where(
        (town == DAMAGED)[:, None],
        [_ANYWHERE, _NOWHERE],
        np.c_[town, np.full_like(town, DAMAGED)],
    )
    area_keys = np.unique(sale_area_keys)
    keys, rows, rarity = _build_block_index(certs, area_keys, n_certs)
    prefix_sums = np.r_[0, np.cumsum(certs["n"].to_numpy()[rows])]
    rarity = np.r_[rarity, 0]
    prefix_max = np.r_[-1, _segmented_running_max(rows, keys // MONTH_STEP)]
    suffix_max = np.r_[
        _segmented_running_max(rows[::-1], keys[::-1] // MONTH_STEP)[::-1], -1
    ]

    # The more certificates were issued during a lag band, the more chance matches it contains.
    def estimate_band_counts(month: int) -> list[float]:
        older = sum(
            n
            for issue_month, n in monthly_counts.items()
            if issue_month < month - _RECENT_MONTHS
        )
        recent = (
            2 * monthly_counts.get(month - lag, 1)
            for lag in range(_RECENT_MONTHS, 0, -1)
        )
        return [max(older, 1), *recent, *[monthly_counts.get(month, 1) / 2] * 2]

    months, month_idx = np.unique(day // MONTH_STEP, return_inverse=True)
    band_counts = np.array(
        [estimate_band_counts(month) for month in months.tolist()]
    ).reshape(-1, len(_POOL_TO_BAND))

    # A slice with no sales yields one empty batch.
    for start in range(0, max(len(day), 1), _SALES_BATCH_SIZE):
        batch = slice(start, start + _SALES_BATCH_SIZE)
        block_keys = _encode_block_key(
            area_keys,
            sale_area_keys[batch, :, None],
            np.arange(len(AREA_LEVELS))[:, None],
            locations[batch, None, :],
        )
        sale_keys = block_keys + day[batch, None, None]
        # Sales in the same block and month share all pool boundaries except the one at the sale date.
        month_keys, inverse_idx = np.unique(
            sale_keys.ravel() // MONTH_STEP * MONTH_STEP, return_inverse=True
        )
        block_start = month_keys[:, None] // _DAYS * _DAYS
        offsets = np.r_[-_DAYS, -_RECENT_MONTHS:1, 0, 1] * MONTH_STEP
        edges = np.searchsorted(
            keys, np.maximum(month_keys[:, None] + offsets, block_start)
        )[inverse_idx.reshape(sale_keys.shape)]
        edges[..., -2] = np.searchsorted(keys, sale_keys, side="right")
        pool_rarity = (
            rarity[edges[..., :1]]
            * n_certs
            / band_counts[month_idx[batch], None, None, :]
        )
        last_rows = (
            np.concatenate(
                [prefix_max[edges[..., 1:-1]], suffix_max[edges[..., -2:-1]]], axis=-1
            )
            if pick
            else None
        )
        yield _CandidatePools(np.diff(prefix_sums[edges]), pool_rarity, last_rows)


def _sort_by_pool_keys(sales: pa.Table) -> pa.Table:
    """Sort sales so that those with the same pools are adjacent, which speeds up lookups and improves compression."""
    area, town, day = _to_int64_arrays(sales, "area", "town", "day")
    return sales.take(np.lexsort([day, area, town, day // MONTH_STEP]))


def compute_evidence(
    sales: pa.Table, certs: pa.Table, monthly_counts: Mapping[int, int]
) -> pa.Table:
    """Return one row per sale profile, with ``n_sales`` and the summed rarity of its candidates for each pattern."""
    profiles = _sort_by_pool_keys(
        sales.group_by(["town", "area", "day"], use_threads=False).aggregate(
            [([], "count_all")]
        )
    )
    batches = []
    for pools in _iter_candidate_pools(profiles, certs, monthly_counts, pick=False):
        by_band = np.add.reduceat(
            (pools.n * pools.rare).sum(axis=2), _BAND_START_INDICES, axis=-1
        )[..., ::-1]
        batches.append(by_band.reshape(-1, len(AREA_LEVELS) * len(LAG_BANDS)).T)
    by_pattern = {
        f"evidence_{k}": np.concatenate(parts) for k, parts in enumerate(zip(*batches))
    }
    return pa.table({"n_sales": profiles["count_all"], **by_pattern})


def find_best_matches(
    sales: pa.Table,
    certs: pa.Table,
    monthly_counts: Mapping[int, int],
    shares: np.ndarray,
) -> pa.Table:
    """Return each sale with its best candidate, that candidate's ``weight``, and the total ``other_weight`` of the rest.

    Ties go to the highest ``record_id``. Among candidates older than a year, only the latest month's can be selected.
    """
    sales, certs = _sort_by_pool_keys(sales), certs.sort_by(
        "record_id", null_placement="at_start"
    )
    pool_shares = shares.reshape(len(AREA_LEVELS), 1, len(LAG_BANDS))[
        ..., _POOL_TO_BAND
    ]
    pool_axes, batches = (1, 2, 3), []
    for pools in _iter_candidate_pools(sales, certs, monthly_counts, pick=True):
        weight = pool_shares * pools.rare
        total_weight = (weight * pools.n).sum(pool_axes)
        # A certificate with the same area also belongs to a "near" pool, so add its share of that pool's weight.
        weight[:, _SAME] += weight[:, _NEAR]
        weight = np.where(pools.n > 0, weight, -1)
        best_weight = weight.max(pool_axes, initial=0, keepdims=True)
        best_row = pools.last.max(pool_axes, where=weight == best_weight, initial=-1)
        batches.append(
            (best_row, best_weight.ravel(), total_weight, pools.n.sum(pool_axes))
        )
    best_row, weight, total_weight, n_candidates = map(np.concatenate, zip(*batches))
    best_certs = certs.select(["record_id", "day", "letter"]).take(
        pa.array(best_row, mask=best_row < 0)
    )
    return pa.table(
        {name: sales[name] for name in sales.column_names}
        | {
            "record_id": best_certs["record_id"],
            "issue_day": best_certs["day"],
            "letter": best_certs["letter"],
        }
        | {
            "n_candidates": n_candidates,
            "weight": weight,
            "other_weight": np.maximum(total_weight - weight, 0),
        }
    )
