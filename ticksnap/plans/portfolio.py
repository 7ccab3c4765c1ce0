"""Risk and strategy over daily prices: how assets move with the market, and a momentum backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksnap.operators.series import daily_close, deduplicated
from ticksnap.plans.assets import MARKET_INDEX_SQL, daily_quotes, index_levels, positive, usable_quotes
from ticksnap.plans.market import DAILY_OHLC_SQL
from ticksnap.session import work_root
from ticksnap.sources.tables import read_table


def risk_report(mt: DataFrame) -> DataFrame:
    """Each asset's beta against the market index, and its worst fall from a peak with both dates.

    Returns count only between neighbouring days. The index has one row per day, so it is broadcast.
    """
    closes = daily_close(deduplicated(mt, ["priceusd", "snapshot_date"])).where(positive("close"))
    levels = index_levels(mt)
    market = levels.select(
        "snapshot_date", (F.col("level") / F.lag("level").over(Window.orderBy("snapshot_date")) - 1).alias("_market")
    )
    in_time = Window.partitionBy("id").orderBy("snapshot_date")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    next_day = F.lag("snapshot_date").over(in_time) == F.date_sub("snapshot_date", 1)
    days = closes.select(
        "id", "snapshot_date", "close",
        F.when(next_day, F.col("close") / F.lag("close").over(in_time) - 1).alias("_return"),
        # of equal peaks the earliest counts
        F.max(F.struct("close", (-F.unix_date("snapshot_date")).alias("day"))).over(so_far).alias("_peak"),
    ).join(F.broadcast(market), "snapshot_date", "left")
    left = F.col("close") / F.col("_peak.close")
    fall = F.when(left < 1, F.struct(left.alias("left"), "snapshot_date", F.date_from_unix_date(-F.col("_peak.day")).alias("peak")))
    report = days.groupBy("id").agg(
        F.count_if(F.col("_return").isNotNull() & F.col("_market").isNotNull()).alias("n_returns"),
        F.regr_slope("_return", "_market").alias("beta"),
        F.min(fall).alias("_fall"),
    )
    return report.select(
        "id", "n_returns", "beta", F.coalesce(1 - F.col("_fall.left"), F.lit(0.0)).alias("max_drawdown"),
        F.col("_fall.peak").alias("peak_date"), F.col("_fall.snapshot_date").alias("trough_date"),
    )


def asset_risk_report(spark: SparkSession, base: str) -> DataFrame:
    return risk_report(read_table(spark, base, "market_timeseries"))


def momentum_values(
    mt: DataFrame, universe: int = 100, picks: int = 10, weeks_back: int = 4, cost: float = 0.002, start: float = 1000.0
) -> DataFrame:
    """Daily value of a portfolio that holds, in equal parts, the recent winners among the largest assets.

    It trades every 7 days, from ``weeks_back`` weeks after the first quote on, and pays ``cost`` on the
    share of its value that changes hands. Each week's growth follows from that week's picks alone, so all
    weeks are computed side by side; only one factor per day is chained.
    """
    spark = mt.sparkSession
    work_root(spark)
    first, last = usable_quotes(mt).agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    n_days = (last - first).days + 1 if first else 0
    in_time = Window.partitionBy("id").orderBy("snapshot_date")
    day = F.datediff("snapshot_date", F.lit(first).cast("date"))
    held = daily_quotes(mt).select(
        "id", "price", "cap", day.alias("_from"), (F.coalesce(F.lead(day).over(in_time), F.lit(n_days)) - 1).alias("_to")
    )
    first_week, last_week = F.ceil(F.col("_from") / 7), F.floor(F.col("_to") / 7)
    weekly = held.where(first_week <= last_week).select(
        "id", "price", "cap", F.explode(F.sequence(first_week, last_week)).alias("week")
    )
    earlier = F.lag("price", weeks_back).over(Window.partitionBy("id").orderBy("week"))
    candidates = weekly.withColumn("gain", F.col("price") / earlier).where("gain IS NOT NULL")
    by_week = Window.partitionBy("week")
    large = candidates.withColumn("_n", F.row_number().over(by_week.orderBy(F.desc("cap"), "id"))).where(F.col("_n") <= universe)
    best = large.withColumn("_n", F.row_number().over(by_week.orderBy(F.desc("gain"), "id"))).where(F.col("_n") <= picks)
    # at most `picks` rows a week, read three times below
    bought = best.select(
        "week", "id", F.col("price").alias("_paid"), F.count(F.lit(1)).over(by_week).cast("int").alias("n_held")
    ).checkpoint()

    start_day, end_day = F.greatest("_from", F.col("week") * 7), F.least("_to", F.col("week") * 7 + 7)
    grown = held.join(F.broadcast(bought), "id").where(start_day <= end_day).select(
        "week", "id", (F.col("price") / F.col("_paid")).alias("_growth"), F.explode(F.sequence(start_day, end_day)).alias("day")
    ).checkpoint()
    per_day = grown.groupBy("week", "day").agg(F.avg("_growth").alias("_growth"))
    before = F.lag("_growth").over(by_week.orderBy("day"))
    factors = per_day.select("day", (F.col("_growth") / before).alias("_factor")).where("_factor IS NOT NULL")

    sold = grown.where(F.col("day") == F.col("week") * 7 + 7).select(
        (F.col("week") + 1).alias("week"), "id", (-F.col("_growth") / F.sum("_growth").over(by_week)).alias("_share")
    )
    changes = sold.unionByName(bought.select("week", "id", (1 / F.col("n_held")).alias("_share")))
    traded = changes.groupBy("week", "id").agg(F.abs(F.sum("_share")).alias("_share")).groupBy("week").agg(
        F.sum("_share").alias("turnover")
    )
    days = spark.range(n_days).select(F.col("id").alias("day"), F.floor(F.col("id") / 7).alias("week"))
    rows = (
        days.join(factors, "day", "left")
        .join(bought.select("week", "n_held").distinct(), "week", "left")
        .join(traded, "week", "left")
    )
    turnover = F.when(F.col("day") == F.col("week") * 7, F.col("turnover"))
    rows = rows.withColumn("turnover", F.coalesce(turnover, F.lit(0.0)))
    factor = F.coalesce("_factor", F.lit(1.0)) * (1 - cost * F.col("turnover"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        F.date_add(F.lit(first).cast("date"), F.col("day").cast("int")).alias("snapshot_date"),
        (F.lit(start) * F.product(factor).over(so_far)).alias("value"),
        "turnover",
        F.coalesce("n_held", F.lit(0)).alias("n_held"),
    )


def momentum_backtest(spark: SparkSession, base: str) -> DataFrame:
    return momentum_values(read_table(spark, base, "market_timeseries"))


# DuckDB SQL stating what the risk report returns, for tests.
ASSET_RISK_REPORT_SQL = f"""
WITH idx AS ({MARKET_INDEX_SQL}),
m AS (SELECT snapshot_date, level / lag(level) OVER (ORDER BY snapshot_date) - 1 AS m FROM idx),
ohlc AS ({DAILY_OHLC_SQL}),
c AS (SELECT id, snapshot_date, close FROM ohlc WHERE close > 0 AND isfinite(close)),
r AS (SELECT c.id, c.close / p.close - 1 AS r, m.m FROM c JOIN c p ON p.id = c.id AND p.snapshot_date = c.snapshot_date - 1
      JOIN m ON m.snapshot_date = c.snapshot_date WHERE m.m IS NOT NULL),
b AS (SELECT id, count(*) AS n, CASE WHEN count(*) > 1 AND min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta
      FROM r GROUP BY id),
f AS (SELECT a.id, a.snapshot_date AS peak, z.snapshot_date AS trough, z.close / a.close AS rest
      FROM c a JOIN c z ON z.id = a.id AND z.snapshot_date > a.snapshot_date AND z.close < a.close
      QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY z.close / a.close, z.snapshot_date, a.snapshot_date) = 1)
SELECT i.id, coalesce(b.n, 0) AS n_returns, b.beta, coalesce(1 - f.rest, 0) AS max_drawdown, f.peak AS peak_date,
       f.trough AS trough_date
FROM (SELECT DISTINCT id FROM c) i LEFT JOIN b ON b.id = i.id LEFT JOIN f ON f.id = i.id
"""
