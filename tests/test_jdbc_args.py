"""JDBC helpers: argument checks that need no database."""

from __future__ import annotations

import pytest

from ticksnap.sinks.jdbc import publish_statement
from ticksnap.sources.jdbc import read_jdbc


def test_read_jdbc_needs_exactly_one_source(spark):
    with pytest.raises(ValueError, match="exactly one of table or query"):
        read_jdbc(spark, "jdbc:none")
    with pytest.raises(ValueError, match="exactly one of table or query"):
        read_jdbc(spark, "jdbc:none", table="t", query="SELECT 1")


def test_staged_rows_are_published_under_quoted_names():
    statement = publish_statement("series", "series_stage", {"ID": "id", "priceUsd": "priceUSD"}, '"{}"'.format)
    assert statement == 'INSERT INTO series ("id", "priceUSD") SELECT "ID", "priceUsd" FROM series_stage'
