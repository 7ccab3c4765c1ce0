"""Jobs without stating SQL, checked against plain-Python brute force or planted answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import compare
from ticksnap.ml.models import cluster_returns, direction_predictions
from ticksnap.operators.pairs import pairwise_correlation
from ticksnap.operators.series import with_previous
from ticksnap.plans import decode
from ticksnap.sources.rest import fetch


def test_with_previous_matches_plain_lag(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 8, 1)
    rows = []
    for key, n in (("hot", 300), ("a", 5), ("b", 1)):
        stamps = sorted(rng.sample(range(0, 5 * 24 * 3600), n))
        rows += [(key, base + dt.timedelta(seconds=s), float(i)) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = with_previous(df, "k", "t", ["v"], bucket=F.date_trunc("hour", F.col("t")))
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"]) for r in got.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for prev, cur in zip([None] + series[:-1], series):
            want[(key, cur[1])] = (prev[1], prev[2]) if prev else (None, None)
    assert got == want


def test_pairwise_correlation_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(9):
        days = sorted(rng.choice(60, size=int(rng.integers(35, 60)), replace=False))
        for d in days:
            rows.append((f"s{i}", int(d), float(rng.normal())))
    rows += [("flat", d, 1.0) for d in range(60)]
    df = spark.createDataFrame(rows, "id string, day int, x double")
    got = {(r["id_a"], r["id_b"]): (r["n_common"], r["corr"]) for r in pairwise_correlation(df, "id", "day", "x", 30, 4).collect()}
    frame = pd.DataFrame(rows, columns=["id", "day", "x"]).pivot(index="day", columns="id", values="x")
    ids = sorted(frame.columns)
    want = {}
    for a_i, a in enumerate(ids):
        for b in ids[a_i + 1:]:
            both = frame[[a, b]].dropna()
            if len(both) < 30:
                continue
            const = both[a].nunique() == 1 or both[b].nunique() == 1
            want[(a, b)] = (len(both), None if const else float(np.corrcoef(both[a], both[b])[0, 1]))
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n
        assert (c is None and got[k][1] is None) or math.isclose(got[k][1], c, rel_tol=1e-9, abs_tol=1e-12)


def _leaves(obj, prefix=""):
    out = []
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict) and v:
            out += _leaves(v, path)
        elif not isinstance(v, dict):
            out.append(path)
    return out


def _python_paths(base: str) -> dict[tuple[int, str], int]:
    landed = compare.duck(base).execute("SELECT DISTINCT request_id, body FROM landed_responses").fetchall()
    counts: dict[tuple[int, str], int] = {}
    for rid, body in landed:
        try:
            env = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(env, dict) or not isinstance(env.get("data"), list):
            continue
        for rec in env["data"]:
            if isinstance(rec, dict):
                for p in set(_leaves(rec)):
                    counts[(rid, p)] = counts.get((rid, p), 0) + 1
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_nested_matches_python_walk(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {(r["request_id"], r["path"]): r["n_records"] for r in decode.flatten_nested(spark, base).collect()}
    assert got == _python_paths(base)


def test_drop_prefixed_matches_python_walk(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {(r["request_id"], r["column"]) for r in decode.drop_prefixed(spark, base).collect()}
    want = {(rid, p.lower()) for (rid, p) in _python_paths(base) if not p.lower().startswith("tokens.")}
    landed = compare.duck(base).execute("SELECT DISTINCT request_id, body FROM landed_responses").fetchall()
    for rid, body in landed:
        try:
            env = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(env, dict) and isinstance(env.get("data"), list) and any(isinstance(r, dict) for r in env["data"]):
            want.add((rid, "timestamp"))
    assert got == want


def test_fetch_retries_and_redacts(spark):
    # made-up key and endpoints for the test
    calls = {}

    def transport(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        if "flaky" in url and calls[url] == 1:
            return 503, "text/plain", "busy"
        if "down" in url:
            raise OSError(f"cannot reach {url}")
        return 200, "application/json", '{"data": []}'

    requests = spark.createDataFrame(
        [(1, "s1", "https://h/flaky?apiKey={api_key}"), (2, "s2", "https://h/down?apiKey={api_key}")],
        "request_id long, snapshot_id string, url string",
    )
    rows = {r["request_id"]: r for r in fetch(requests, api_key="ck_made_up_key", transport=transport, backoff=0.0).collect()}
    assert rows[1]["status"] == 200 and rows[1]["tries"] == 2 and rows[1]["body"] == '{"data": []}'
    assert rows[2]["status"] is None and rows[2]["tries"] == 3
    for r in rows.values():
        assert "ck_made_up_key" not in (r["url"] + (r["error"] or ""))
        assert "apiKey=***" in r["url"]


def _series_table(spark, closes: dict[str, list[float]]):
    start = dt.datetime(2025, 8, 1, 12)
    rows = []
    for asset, prices in closes.items():
        for d, p in enumerate(prices):
            ts = start + dt.timedelta(days=d)
            rows.append((d, ts, asset, 1, asset.upper(), asset, None, None, 1e9, 1e6, p, 0.0, None, None, ts.date()))
    schema = (
        "index long, timestamp timestamp_ntz, id string, rank int, symbol string, name string, supply double, "
        "maxsupply double, marketcapusd double, volumeusd24hr double, priceusd double, changepercent24hr double, "
        "vwap24hr double, explorer string, snapshot_date date"
    )
    return spark.createDataFrame(rows, schema)


def test_clusters_recover_planted_groups(spark):
    rng = np.random.default_rng(11)
    days = 40
    shapes = [np.sin(np.arange(days) / 3.0), np.cos(np.arange(days) / 2.0)]
    closes = {}
    for g, shape in enumerate(shapes):
        for i in range(6):
            r = 0.02 * shape + 0.002 * rng.normal(size=days)
            closes[f"g{g}_{i}"] = [float(x) for x in 100 * np.exp(np.cumsum(r))]
    out = {r["id"]: r["cluster"] for r in cluster_returns(_series_table(spark, closes), k=2).collect()}
    assert len(out) == 12
    for g in range(2):
        assert len({out[f"g{g}_{i}"] for i in range(6)}) == 1
    assert out["g0_0"] != out["g1_0"]


def test_direction_model_learns_planted_momentum(spark):
    rng = np.random.default_rng(2)
    days = 120
    closes = {}
    for i in range(12):
        r = np.zeros(days)
        r[0] = 0.01
        for d in range(1, days):
            # the move keeps the sign of the previous move 90% of the time: a learnable signal
            keep = rng.random() < 0.9
            r[d] = (1 if keep else -1) * np.sign(r[d - 1]) * 0.01 + 0.001 * rng.normal()
        closes[f"a{i}"] = [float(x) for x in 100 * np.exp(np.cumsum(r))]
    preds = direction_predictions(_series_table(spark, closes))
    acc = preds.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert preds.count() > 100
    assert acc > 0.8
    last = preds.agg(F.max("snapshot_date")).first()[0]
    latest = preds.where(F.col("snapshot_date") == last)
    assert latest.count() == 12 and latest.where("label IS NOT NULL OR prediction IS NULL").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    from ticksnap.plans import market

    base = f"{data_root}/{scale}"
    got = {r["snapshot_date"]: (r["n_assets"], r["n_rows"]) for r in market.approx_distinct_assets_per_day(spark, base).collect()}
    exact = compare.duck(base).execute(
        "SELECT snapshot_date, count(DISTINCT id), count(*) FROM market_timeseries GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, n_ids, n_rows in exact:
        est, rows = got[day]
        assert rows == n_rows
        assert abs(est - n_ids) <= 0.05 * n_ids


def _rank_ok(values: list[float], q: float, chosen: float) -> bool:
    n = len(values)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == chosen]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)


def test_approx_price_quantiles_rank_error(spark, data_root):
    from ticksnap.plans import market

    base = f"{data_root}/sf0.01"
    got = {r["id"]: r for r in market.approx_price_quantiles(spark, base).collect()}
    rows = compare.duck(base).execute(
        f"WITH {market.sqltext.dedup_cte(('priceusd',))} "
        "SELECT id, list(priceusd) FROM d WHERE priceusd IS NOT NULL AND NOT isnan(priceusd) GROUP BY id"
    ).fetchall()
    assert len(rows) == len(got)
    for asset, prices in rows:
        r = got[asset]
        assert r["n_obs"] == len(prices)
        assert _rank_ok(prices, 0.5, r["p50"]) and _rank_ok(prices, 0.9, r["p90"])


def test_approx_landing_latency_rank_error(spark, data_root):
    from ticksnap.plans import operations

    base = f"{data_root}/sf0.01"
    got = {r["endpoint"]: r for r in operations.approx_landing_latency_percentiles(spark, base).collect()}
    rows = compare.duck(base).execute(
        "WITH l AS (SELECT DISTINCT request_id, fetched_at, landed_at FROM landed_responses) "
        "SELECT coalesce(r.endpoint, 'unknown'), list((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) "
        "FROM l LEFT JOIN fetch_requests r USING (request_id) GROUP BY 1"
    ).fetchall()
    assert {e for e, _ in rows} == set(got)
    for endpoint, lags in rows:
        r = got[endpoint]
        assert r["n"] == len(lags)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(lags, q, r[col])
