"""Query jobs over the stored time-series table: filter, sort, top-k and the general query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksnap.operators.query import filter_rows, general_query as run_query, limit_rows, sort_rows
from ticksnap.sources.tables import read_table

VOLUME_ORDER = ["volumeusd24hr desc", "timestamp asc", "index asc", "id asc"]


def general_query(spark: SparkSession, base: str) -> DataFrame:
    """Assets by market cap matching a symbol or a top rank, values bound as parameters."""
    mt = read_table(spark, base, "market_timeseries")
    return run_query(
        spark,
        mt,
        columns=["index", "timestamp", "id", "symbol", "priceusd", "marketcapusd"],
        where="symbol = :sym OR rank <= :r",
        order_by=["marketcapusd desc", "timestamp asc", "index asc"],
        limit=50,
        args={"sym": "50%", "r": 3},
    )


def query_filter(spark: SparkSession, base: str) -> DataFrame:
    """Top-20 assets that fell more than 5% in 24 hours."""
    mt = read_table(spark, base, "market_timeseries")
    return filter_rows(mt, "rank <= 20 AND changepercent24hr < -5")


def query_sort(spark: SparkSession, base: str) -> DataFrame:
    """The whole table by volume (NULLs first), then time, index and id."""
    return sort_rows(read_table(spark, base, "market_timeseries"), VOLUME_ORDER)


def query_top_k(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows by volume, time, index and id."""
    return limit_rows(sort_rows(read_table(spark, base, "market_timeseries"), VOLUME_ORDER), k)


# DuckDB SQL stating what the jobs above return, for tests.
GENERAL_QUERY_SQL = """
SELECT "index", "timestamp", id, symbol, priceusd, marketcapusd FROM market_timeseries
WHERE symbol = '50%' OR rank <= 3
ORDER BY marketcapusd DESC NULLS FIRST, "timestamp" ASC NULLS LAST, "index" ASC NULLS LAST
LIMIT 50
"""

QUERY_FILTER_SQL = """
SELECT * FROM market_timeseries WHERE rank <= 20 AND changepercent24hr < -5 AND NOT isnan(changepercent24hr)
"""

QUERY_SORT_SQL = """
SELECT * FROM market_timeseries
ORDER BY volumeusd24hr DESC NULLS FIRST, "timestamp" ASC NULLS LAST, "index" ASC NULLS LAST, id ASC NULLS LAST
"""

QUERY_TOP_K_SQL = """
SELECT * FROM market_timeseries
ORDER BY volumeusd24hr DESC NULLS FIRST, "timestamp" ASC NULLS LAST, "index" ASC NULLS LAST, id ASC NULLS LAST
LIMIT 20
"""
