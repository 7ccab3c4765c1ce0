"""Backtest, thinning and price screening against plain-Python versions and planted rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ticksnap.plans.history import thinned
from ticksnap.plans.portfolio import momentum_values, risk_report
from ticksnap.plans.tracking import implausible_prices
from ticksnap.schema import DECLARED_FIELDS, STORED_COLUMNS, stored_schema
from ticksnap.sources.tables import read_table

DAY = dt.datetime(2025, 8, 1)


def stored(spark, rows):
    """Stored rows from dicts; ``timestamp`` is given in days from DAY."""
    made = []
    for n, r in enumerate(rows):
        at = DAY + dt.timedelta(days=r["timestamp"])
        full = {"index": n, "rank": 1, "symbol": "S", "name": "N"} | r | {"timestamp": at, "snapshot_date": at.date()}
        made.append(tuple(full.get(c) for c in STORED_COLUMNS))
    return spark.createDataFrame(made, stored_schema())


def simulated(rows):
    """Day by day, with one dictionary of holdings."""
    quotes = {}
    for r in rows:
        if all(v is not None and 0 < v < math.inf for v in (r["priceusd"], r["marketcapusd"])):
            key = (r["id"], r["snapshot_date"])
            order = (-r["timestamp"].timestamp(), r["index"], r["priceusd"], r["marketcapusd"])
            quotes[key] = min(quotes.get(key, order), order)
    dates = sorted({d for _, d in quotes})
    if not dates:
        return []
    by_date = {}
    for (asset, date), (_, _, price, cap) in quotes.items():
        by_date.setdefault(date, {})[asset] = (price, cap)
    held, past, holdings, value, out = {}, [], {}, 1000.0, []
    for n in range((dates[-1] - dates[0]).days + 1):
        date = dates[0] + dt.timedelta(days=n)
        before, held = held, held | by_date.get(date, {})
        past.append(held)
        holdings = {a: v * held[a][0] / before[a][0] for a, v in holdings.items()}
        value = sum(holdings.values()) if holdings else value
        turnover = 0.0
        if n >= 28 and n % 7 == 0:
            old = past[n - 28]
            large = sorted((a for a in held if a in old), key=lambda a: (-held[a][1], a))[:100]
            best = sorted(large, key=lambda a: (-held[a][0] / old[a][0], a))[:10]
            share = {a: v / value for a, v in holdings.items()}
            turnover = sum(abs((a in best) / len(best) - share.get(a, 0)) for a in set(best) | set(share))
            value *= 1 - 0.002 * turnover
            holdings = {a: value / len(best) for a in best}
        out.append((date, value, turnover, len(holdings)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_equals_a_day_by_day_simulation(spark, folder, request):
    mt = read_table(spark, request.getfixturevalue(folder), "market_timeseries")
    want = simulated([r.asDict() for r in mt.collect()])
    got = sorted(tuple(r) for r in momentum_values(mt).collect())
    assert [(g[0], g[3]) for g in got] == [(w[0], w[3]) for w in want]
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1], rel=1e-9) and g[2] == pytest.approx(w[2], abs=1e-9)


def test_later_rows_never_change_earlier_values(spark, sf001):
    mt = read_table(spark, sf001, "market_timeseries")
    whole = {r["snapshot_date"]: r for r in momentum_values(mt).collect()}
    cut = sorted(whole)[45]
    for r in momentum_values(mt.where(mt.snapshot_date <= cut)).collect():
        assert r["value"] == pytest.approx(whole[r["snapshot_date"]]["value"])


def test_empty_tables_give_empty_reports(spark):
    empty = spark.createDataFrame([], stored_schema())
    assert momentum_values(empty).count() == risk_report(empty).count() == thinned(empty).count() == 0


def test_thinning_keeps_closes_and_changes_nothing_twice(spark):
    rows = [
        {"timestamp": 0.1, "id": "a", "priceusd": 1.0},
        {"timestamp": 0.5, "id": "a", "priceusd": 2.0},
        {"timestamp": 0.9, "id": "a", "priceusd": math.nan},  # the last clean price is the close
        {"timestamp": 0.1, "id": "b"},
        {"timestamp": 0.2, "id": "b"},
        {"timestamp": 10, "id": "a", "priceusd": 3.0},
        {"timestamp": 10, "id": "a", "priceusd": 3.0},
        {"timestamp": 40, "id": "a", "priceusd": 4.0},
    ]
    once = thinned(stored(spark, rows))
    assert sorted(r["index"] for r in once.collect()) == [1, 4, 5, 6, 7]
    assert sorted(map(str, thinned(once).collect())) == sorted(map(str, once.collect()))


def test_prices_are_screened_against_the_last_stored_row(spark):
    history = stored(spark, [
        {"timestamp": 0, "id": "a", "priceusd": 100.0},
        {"timestamp": 5.25, "id": "a", "priceusd": 10.0},
        {"timestamp": 5.5, "id": "a", "priceusd": 100.0},  # not earlier than the staged row at noon
        {"timestamp": 5.125, "id": "a ", "priceusd": 1.0},
        {"timestamp": 1, "id": "b", "priceusd": 2.0, "index": 9},
        {"timestamp": 1, "id": "b", "priceusd": 1.0, "index": 3},  # of two at one time the lowest index counts
    ])
    staged = [
        ("s", 0, "2025-08-06 12:00:00", "a", "100"),
        ("s", 1, "2025-08-05 12:00:00", "a", "120"),
        ("s", 2, "2025-08-20 00:00:00", "b", "1.9"),
        ("s", 3, "2025-08-20 00:00:00", "c", "5"),
        ("s", 4, "2025-08-20 00:00:00", "b", "NaN"),
    ]
    names = [f[0] for f in DECLARED_FIELDS]
    rows = [(s, n, *[{"timestamp": t, "id": i, "priceusd": p}.get(c) for c in names]) for s, n, t, i, p in staged]
    schema = "snapshot_id string, row_pos int, " + ", ".join(f"{c} string" for c in names)
    found = implausible_prices(spark.createDataFrame(rows, schema), history).collect()
    assert sorted((r["row_pos"], r["last_price"]) for r in found) == [(0, 10.0), (2, 1.0)]
