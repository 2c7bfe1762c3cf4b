"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import json

import numpy as np


def clip_by_brute_force(prices) -> tuple:
    inliers = np.array(prices, dtype=float)
    n_rounds = 0
    while inliers.min() < inliers.max():
        log_prices = np.log(inliers)
        is_inlier = np.abs(log_prices - log_prices.mean()) <= 3 * log_prices.std(ddof=1)
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_rounds = n_rounds + 1
    return (
        n_rounds,
        len(inliers),
        len(prices) - len(inliers),
        inliers.min(),
        inliers.max(),
        inliers.mean(),
    )


def reference_split_line(line: str) -> list[str]:
    """Split a pipe-delimited line, rejoining tokens that form a single quoted field."""
    tokens, fields = line.split("|"), []
    while tokens:
        candidates = ("|".join(tokens[:length]) for length in range(1, len(tokens) + 1))
        quoted = (
            t
            for t in candidates
            if len(t) > 1
            and t[0] == t[-1] == '"'
            and '"' not in t[1:-1].replace('""', "")
        )
        field = next(quoted, None)
        fields.append(tokens[0] if field is None else field[1:-1].replace('""', '"'))
        tokens = tokens[1 + (field or "").count("|") :]
    return fields


def is_array_of_objects(body: str) -> bool:
    try:
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(
        isinstance(record, dict) for record in parsed
    )
