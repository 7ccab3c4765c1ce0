"""The stored history day by day: a gapless daily table, and thinning of old days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksnap.functions.values import is_clean
from ticksnap.operators.keys import first_per_key
from ticksnap.plans import sqltext
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import STORED_COLUMNS
from ticksnap.sinks.tables import append_table, replace_table_location
from ticksnap.sources.tables import read_table, table_path

DAILY_VALUES = ["supply", "marketcapusd", "volumeusd24hr", "priceusd"]
_DAILY_INPUT = ["timestamp", "id", "index", "rank", "symbol", "name", "supply", "maxsupply", "marketcapusd",
                "volumeusd24hr", "priceusd", "snapshot_date"]


def daily_market(mt: DataFrame) -> DataFrame:
    """Every asset on every day from its first to the table's last, with the values last known that day.

    Each value is the latest clean one, so the values of a row may be of different age; ``cap_rank``
    numbers the day's assets by capitalisation. Rows are reduced to one per asset and day before the days
    between are filled, so windows hold one asset's days or one day's assets.
    """
    last = mt.agg(F.max("snapshot_date")).first()[0]
    once = first_per_key(mt.select(*_DAILY_INPUT), ["timestamp", "id"], ["index"], null_keys_conflict=True)
    known = {"_row": F.struct("timestamp", "symbol", "name")}
    known |= {c: F.when(is_clean(F.col(c)), F.struct("timestamp", F.col(c).alias("value"))) for c in DAILY_VALUES}
    days = once.groupBy("id", "snapshot_date").agg(*[F.max(value).alias(c) for c, value in known.items()])
    in_time = Window.partitionBy("id").orderBy("snapshot_date")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    held = days.select(
        "id",
        F.sequence(
            "snapshot_date",
            F.coalesce(F.date_sub(F.lead("snapshot_date").over(in_time), 1), F.lit(last).cast("date")),
        ).alias("_dates"),
        *[F.max(c).over(so_far).alias(c) for c in known],
    )
    filled = held.select(
        F.explode("_dates").alias("snapshot_date"), "id", "_row.symbol", "_row.name",
        *[F.col(c)["value"].alias(c) for c in DAILY_VALUES], F.col("_row.timestamp").alias("observed_at"),
    )
    by_size = Window.partitionBy("snapshot_date").orderBy(F.col("marketcapusd").desc_nulls_last(), F.col("id").asc())
    rank = F.when(F.col("marketcapusd").isNotNull(), F.row_number().over(by_size))
    return filled.select("snapshot_date", "id", "symbol", "name", *DAILY_VALUES, rank.alias("cap_rank"), "observed_at")


def daily_market_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily table of a data folder, partitioned by date; read it back."""
    ns, _ = run_namespace(spark, "daily_market")
    daily = daily_market(read_table(spark, base, "market_timeseries"))
    append_table(daily, f"{ns}.daily_market", partition_by=["snapshot_date"])
    return spark.table(f"{ns}.daily_market").select(*daily.columns)


def thinned(mt: DataFrame, keep_days: int = 30) -> DataFrame:
    """The stored rows with days older than ``keep_days`` before the latest reduced to one row per asset.

    The row that stays is the day's last with a clean price, so daily closes do not change, or its last
    if no price is clean. Newer rows all stay as they are.
    """
    latest = mt.agg(F.max("snapshot_date")).first()[0]
    limit = F.date_sub(F.lit(latest).cast("date"), keep_days)
    rows = mt.select(*STORED_COLUMNS)
    recent = rows.where((F.col("snapshot_date") >= limit) | F.col("snapshot_date").isNull())
    old = rows.where(F.col("snapshot_date") < limit)
    once = first_per_key(old, ["id", "snapshot_date", "timestamp"], ["index"], null_keys_conflict=True)
    rest = F.struct(*[c for c in STORED_COLUMNS if c not in ("id", "snapshot_date")])
    best = F.max_by(rest, F.struct(is_clean(F.col("priceusd")), "timestamp"))
    closes = once.groupBy("id", "snapshot_date").agg(best.alias("_row")).select("id", "snapshot_date", "_row.*")
    return recent.unionByName(closes)


def thin_table(spark: SparkSession, table: str, location: str, keep_days: int = 30) -> None:
    """Thin the external ``table`` into new files at ``location``, partitioned by date, and switch it there.

    The switch follows the committed write, so a failed run leaves the table unchanged; old files stay.
    """
    rows = thinned(spark.table(table), keep_days).repartitionByRange("snapshot_date", "timestamp")
    rows.write.partitionBy("snapshot_date").parquet(location)
    replace_table_location(spark, table, location)


def thin_history(spark: SparkSession, base: str) -> DataFrame:
    """Thin the stored table of a data folder, whose own files stay; returns the table afterwards."""
    ns, folder = run_namespace(spark, "thin")
    table = f"{ns}.market_timeseries"
    spark.catalog.createTable(table, path=table_path(base, "market_timeseries"), source="parquet")
    thin_table(spark, table, f"{folder}/thinned")
    return spark.table(table).select(*STORED_COLUMNS)


# DuckDB SQL stating what the jobs above return, for tests.
_FIRST = "\"index\", " + ", ".join(
    f"{c} NULLS FIRST" for c in STORED_COLUMNS if c not in ("index", "timestamp", "id", "snapshot_date")
)

DAILY_MARKET_TABLE_SQL = f"""
WITH o AS (SELECT * FROM market_timeseries
           QUALIFY row_number() OVER (PARTITION BY "timestamp", id ORDER BY {_FIRST}, snapshot_date) = 1),
s AS (SELECT id, min(snapshot_date) AS first FROM o GROUP BY id),
g AS (SELECT id, CAST(unnest(generate_series(first, (SELECT max(snapshot_date) FROM market_timeseries), INTERVAL 1 DAY)) AS DATE) AS d
      FROM s),
v AS (SELECT g.d AS snapshot_date, g.id, arg_max(symbol, "timestamp") AS symbol, arg_max(name, "timestamp") AS name,
             {", ".join(f'arg_max({c}, "timestamp") FILTER (WHERE {sqltext.clean(c)}) AS {c}' for c in DAILY_VALUES)},
             max("timestamp") AS observed_at
      FROM g JOIN o ON o.id = g.id AND o.snapshot_date <= g.d GROUP BY g.d, g.id)
SELECT snapshot_date, id, symbol, name, {", ".join(DAILY_VALUES)},
       CAST(CASE WHEN marketcapusd IS NOT NULL THEN
            row_number() OVER (PARTITION BY snapshot_date ORDER BY marketcapusd DESC NULLS LAST, id) END AS INTEGER) AS cap_rank,
       observed_at
FROM v
"""

THIN_HISTORY_SQL = f"""
WITH r AS (SELECT *, snapshot_date < (SELECT max(snapshot_date) FROM market_timeseries) - 30 AS old FROM market_timeseries),
o AS (SELECT * FROM r WHERE old
      QUALIFY row_number() OVER (PARTITION BY id, snapshot_date, "timestamp" ORDER BY {_FIRST}) = 1),
k AS (SELECT * FROM o
      QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY {sqltext.clean("priceusd")} DESC, "timestamp" DESC) = 1)
SELECT * EXCLUDE (old) FROM r WHERE NOT old UNION ALL SELECT * EXCLUDE (old) FROM k
"""
