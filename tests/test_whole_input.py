"""Rows that a cut, a threshold or a loose comparison would lose. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ticksnap.functions.values import doubles_equal
from ticksnap.ml.models import return_shape_vectors
from ticksnap.operators.reshape import leaf_paths
from ticksnap.plans.market import polled_ids

NAN, INF = float("nan"), float("inf")


def test_special_doubles_differ_from_numbers(spark):
    pairs = [(NAN, 5.0), (INF, 5.0), (INF, -INF), (None, 1.0), (NAN, NAN), (INF, INF), (None, None), (1.0, 1.0 + 1e-12), (1.0, 1.1)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a double, b double")
    got = [r[0] for r in df.orderBy("i").select(doubles_equal(df.a, df.b)).collect()]
    assert got == [False, False, False, False, True, True, True, True, False]


def test_ids_are_read_from_urls_with_placeholders(spark):
    rows = [("assets/ids", "https://x.test/v3/assets?ids=one,two&apiKey={api_key}"), ("assets", "https://x.test/v3/assets?ids=three")]
    got = polled_ids(spark.createDataFrame(rows, "endpoint string, url string")).collect()
    assert {r["id"] for r in got} == {"one", "two"}


def test_deeply_nested_records_flatten(spark):
    value = 1
    for _ in range(70):
        value = {"k": value}
    df = spark.createDataFrame([(json.dumps(value),)], "body string").selectExpr("parse_json(body) AS rec")
    assert [r["path"] for r in leaf_paths(df).collect()] == [".".join("k" * 70)]


def test_every_asset_with_a_return_has_a_vector(spark):
    day = dt.date(2025, 8, 1)
    rows = [("a", day, 0.1), ("b", day, 0.2), ("b", day + dt.timedelta(1), 0.2), ("c", day, 0.1), ("c", day + dt.timedelta(1), 0.3)]
    vectors = return_shape_vectors(spark.createDataFrame(rows, "id string, snapshot_date date, r double"))
    assert {r["id"]: r["n_returns"] for r in vectors.collect()} == {"a": 1, "b": 2, "c": 2}
