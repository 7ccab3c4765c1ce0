"""Pairwise statistics between many series without one all-pairs group.

Each series id is hashed into one of B blocks of at most ``block_size`` ids. Every block pair
(i <= j) becomes one group holding the observations of its two blocks, so a group holds at most
``2 * block_size`` series and the quadratic pairing work is spread evenly over B*(B+1)/2 tasks.
Within a group, products of (keys x series) matrices give the common observation count and the
Pearson correlation over the common keys of all id pairs at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksnap.session import ship_library

PAIR_SCHEMA = "id_a string, id_b string, n_common long, corr double"


def _matrix(rows: pd.DataFrame, keys: list) -> tuple[list[str], np.ndarray]:
    wide = rows.pivot_table(index="key", columns="id", values="x", aggfunc="first").reindex(keys)
    return list(wide.columns), wide.to_numpy(dtype="float64")


#: Below this share of the squares, what is left of a variance may be rounding.
_DOUBTFUL = 1e-9


def _pair_rows(ids_a, xa, ids_b, xb, diagonal: bool, min_common: int) -> pd.DataFrame:
    """All pairs of two blocks from products of their (keys x series) matrices."""

    def parts(x):
        present = ~np.isnan(x)
        shift = np.nan_to_num(np.nanmean(np.where(present.any(axis=0), x, 0.0), axis=0))
        centred = np.where(present, x - shift, 0.0)
        return present.astype(float), centred, centred**2

    (va, ca, qa), (vb, cb, qb) = parts(xa), parts(xb)
    n = va.T @ vb
    sa, sb = ca.T @ vb, va.T @ cb
    squares_a, squares_b = n * (qa.T @ vb), n * (va.T @ qb)
    spread_a, spread_b = squares_a - sa**2, squares_b - sb**2
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = (n * (ca.T @ cb) - sa * sb) / np.sqrt(spread_a * spread_b)
    wanted = n >= min_common
    if diagonal:
        wanted = np.triu(wanted, 1)
    i, j = np.nonzero(wanted)
    found = corr[i, j]
    doubtful = (spread_a <= _DOUBTFUL * squares_a) | (spread_b <= _DOUBTFUL * squares_b)
    for k in np.flatnonzero(doubtful[i, j]):
        found[k] = _exact_correlation(xa[:, i[k]], xb[:, j[k]])
    names_a, names_b = np.array(ids_a, object)[i], np.array(ids_b, object)[j]
    swap = names_a > names_b
    names_a[swap], names_b[swap] = names_b[swap], names_a[swap]
    values = pd.array(np.where(np.isfinite(found), found, 0.0), "Float64")
    values[~np.isfinite(found)] = pd.NA
    return pd.DataFrame({"id_a": names_a, "id_b": names_b, "n_common": n[i, j].astype(np.int64), "corr": values})


def _exact_correlation(a: np.ndarray, b: np.ndarray) -> float:
    """The correlation of two series over their common keys; NaN when either is constant there."""
    common = ~np.isnan(a) & ~np.isnan(b)
    a, b = a[common], b[common]
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def _block_pairs(min_common: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = key
        keys = sorted(pdf["key"].unique())
        side_a, side_b = pdf[pdf["side"] == "a"], pdf[pdf["side"] == "b"]
        if side_a.empty or (bi != bj and side_b.empty):
            return pd.DataFrame([], columns=["id_a", "id_b", "n_common", "corr"])
        ids_a, xa = _matrix(side_a, keys)
        if bi == bj:
            return _pair_rows(ids_a, xa, ids_a, xa, True, min_common)
        ids_b, xb = _matrix(side_b, keys)
        return _pair_rows(ids_a, xa, ids_b, xb, False, min_common)

    return run


def pairwise_correlation(
    series: DataFrame, id_col: str, key_col: str, value_col: str, min_common: int = 2, block_size: int = 64
) -> DataFrame:
    """Pearson correlation of every pair of series over their common keys.

    ``series`` holds one row per (id, key) with a value. Returns ``id_a < id_b``, ``n_common``
    and ``corr`` (NULL when either series is constant over the common keys) for pairs with at
    least ``min_common`` common keys.
    """
    ship_library(series.sparkSession)
    rows = series.select(
        F.col(id_col).alias("id"), F.col(key_col).alias("key"), F.col(value_col).cast("double").alias("x")
    )
    n_ids = rows.select("id").distinct().count()
    blocks = max(1, math.ceil(n_ids / block_size))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    tagged = rows.withColumn("_b", block)
    as_first = tagged.select(
        "id", "key", "x", F.col("_b").alias("bi"), F.explode(F.sequence("_b", F.lit(blocks - 1))).alias("bj"),
        F.lit("a").alias("side"),
    )
    as_second = tagged.where(F.col("_b") > 0).select(
        "id", "key", "x", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("bi"), F.col("_b").alias("bj"),
        F.lit("b").alias("side"),
    )
    grouped = as_first.unionByName(as_second).groupBy("bi", "bj")
    return grouped.applyInPandas(_block_pairs(min_common), PAIR_SCHEMA)
