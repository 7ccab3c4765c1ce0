"""Market analytics over the stored time-series table.

Unless a job says otherwise, rows repeated in (timestamp, id) count once (the lowest index is
kept) and a clean value is one that is neither NULL nor NaN.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksnap.functions.values import is_clean, seconds_between
from ticksnap.plans import sqltext
from ticksnap.operators.pairs import pairwise_correlation
from ticksnap.operators.series import clean, daily_close, deduplicated, with_previous
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import STORED_COLUMNS
from ticksnap.sources.tables import read_table

SPAN_START = dt.date(2025, 7, 28)


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_timeseries")


def _dedup(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return deduplicated(_stored(spark, base), list(columns))


def dedup_timeseries(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored table without repeated loads, one row per (timestamp, id); read it back."""
    ns, _ = run_namespace(spark, "dedup")
    table = f"{ns}.market_timeseries"
    rows = deduplicated(_stored(spark, base)).select(*STORED_COLUMNS)
    rows.repartitionByRange("snapshot_date", "timestamp").write.format("parquet").partitionBy(
        "snapshot_date"
    ).saveAsTable(table)
    return spark.table(table).select(*STORED_COLUMNS)


def duplicate_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """(timestamp, id) keys stored more than once: copies, distinct indexes, and whether the
    copies are identical in every column (NULL equal to NULL, NaN equal to NaN)."""
    mt = _stored(spark, base)
    whole = F.struct(*[F.col(f"`{c}`") for c in mt.columns])
    per_key = mt.groupBy("timestamp", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("index").alias("distinct_index"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    repeated = per_key.where(F.col("copies") >= 2)
    return repeated.select(
        "timestamp", "id", "copies", "distinct_index", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def records_per_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct assets, rank range and missing prices of each stored snapshot."""
    return _stored(spark, base).groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_assets"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.count_if(~is_clean(F.col("priceusd"))).alias("n_null_price"),
    )


def snapshot_rank_holes(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of ranks missing below the largest one of each list snapshot: truncated API pages."""
    return rank_holes(_stored(spark, base), polled_ids(read_table(spark, base, "fetch_requests")))


def rank_holes(mt: DataFrame, polled: DataFrame) -> DataFrame:
    """``first_missing`` and ``last_missing`` rank of each gap in the ranks of a list snapshot, from rank 1 on.

    A snapshot is a list unless it holds one asset only and that asset is among the ``id`` of ``polled``, the
    assets that are also asked for on their own. Gaps lie between neighbouring ranks, so a corrupt
    rank gives one long gap; ranks below 1 are ignored. A snapshot's ranks are bounded by the API page size.
    """
    rows = deduplicated(mt, ["rank"]).where("rank > 0")
    per = rows.groupBy("timestamp").agg(
        F.min("id").alias("id"), F.max("id").alias("_last"), F.array_sort(F.collect_set("rank")).alias("_ranks")
    )
    polls = polled.select("id", F.lit(True).alias("_polled"))
    lists = per.join(polls, "id", "left").where("NOT (id = _last AND coalesce(_polled, false))")
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0)), "_ranks").alias("low"), F.col("_ranks").alias("high"))
    gap = lists.select("timestamp", F.array_max("_ranks").alias("max_rank"), F.inline(pairs).alias("low", "high"))
    return gap.where("high - low > 1").select(
        "timestamp", "max_rank", (F.col("low") + 1).alias("first_missing"), (F.col("high") - 1).alias("last_missing")
    )


def latest_price_per_asset(spark: SparkSession, base: str) -> DataFrame:
    """Latest clean price of every asset, with its rank and symbol at that time."""
    rows = clean(_dedup(spark, base, "priceusd", "rank", "symbol"), "priceusd")
    packed = F.struct("timestamp", "priceusd", "rank", "symbol")
    latest = rows.groupBy("id").agg(F.max_by(packed, "timestamp").alias("r"))
    return latest.select("id", "r.timestamp", "r.priceusd", "r.rank", "r.symbol")


def daily_ohlc(spark: SparkSession, base: str) -> DataFrame:
    """Daily open, high, low and close price of every asset."""
    rows = clean(_dedup(spark, base, "priceusd", "snapshot_date"), "priceusd")
    return rows.groupBy("id", "snapshot_date").agg(
        F.min_by("priceusd", "timestamp").alias("open"),
        F.max("priceusd").alias("high"),
        F.min("priceusd").alias("low"),
        F.max_by("priceusd", "timestamp").alias("close"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def market_cap_per_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Total clean market cap and asset count of each snapshot."""
    rows = _dedup(spark, base, "marketcapusd")
    capped = is_clean(F.col("marketcapusd"))
    # after removing repeated loads each (timestamp, id) is one row: a plain count is distinct
    return rows.groupBy("timestamp").agg(
        F.sum(F.when(capped, F.col("marketcapusd"))).alias("total_cap"),
        F.count("id").alias("n_assets"),
        F.count_if(capped).alias("n_capped"),
    )


def asset_dominance(spark: SparkSession, base: str) -> DataFrame:
    """Each asset's share of its snapshot's total positive market cap."""
    rows = clean(_dedup(spark, base, "marketcapusd"), "marketcapusd").where(F.col("marketcapusd") > 0)
    totals = rows.groupBy("timestamp").agg(
        F.sum("marketcapusd").alias("_total"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= 2)
    joined = rows.select("timestamp", "id", "marketcapusd").join(totals, "timestamp")
    return joined.select("timestamp", "id", (F.col("marketcapusd") / F.col("_total")).alias("share"))


def returns(mt: DataFrame) -> DataFrame:
    """Return between consecutive clean, positive prices of each asset."""
    rows = clean(deduplicated(mt, ["priceusd"]), "priceusd").where(F.col("priceusd") > 0)
    rows = rows.select("id", "timestamp", "priceusd")
    paired = with_previous(rows, "id", "timestamp", ["priceusd"])
    return paired.where(F.col("prev_timestamp").isNotNull()).select(
        "id",
        "timestamp",
        "prev_timestamp",
        "priceusd",
        F.col("prev_priceusd").alias("prev_price"),
        (F.col("priceusd") / F.col("prev_priceusd") - 1).alias("ret"),
    )


def price_returns(spark: SparkSession, base: str) -> DataFrame:
    return returns(_stored(spark, base))


def price_jump_flags(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Returns larger than ``threshold`` in absolute value, with the gap between observations."""
    r = returns(_stored(spark, base))
    return r.where(F.abs("ret") > threshold).select(
        "id", "timestamp", "ret", seconds_between(F.col("prev_timestamp"), F.col("timestamp")).alias("gap_seconds")
    )


def rank_changes(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose rank differs from the asset's preceding observation."""
    rows = _dedup(spark, base, "rank").select("id", "timestamp", "rank")
    paired = with_previous(rows, "id", "timestamp", ["rank"])
    changed = paired.where(F.col("prev_rank").isNotNull() & (F.col("prev_rank") != F.col("rank")))
    return changed.select(
        "id", "timestamp", "prev_rank", "rank", (F.col("prev_rank") - F.col("rank")).alias("change")
    )


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def moving_average_7d(spark: SparkSession, base: str) -> DataFrame:
    """Seven-calendar-day moving average of each asset's daily close."""
    closes = daily_close(_dedup(spark, base, "priceusd", "snapshot_date")).withColumn("_day", _day_number("snapshot_date"))
    w = Window.partitionBy("id").orderBy("_day").rangeBetween(-6, 0)
    return closes.select(
        "id",
        "snapshot_date",
        "close",
        F.avg("close").over(w).alias("ma7"),
        F.count("close").over(w).cast("int").alias("n_days"),
    )


def daily_log_returns(mt: DataFrame) -> DataFrame:
    """ln(close / previous calendar day's close) per asset and day, both closes positive."""
    closes = daily_close(deduplicated(mt, ["priceusd", "snapshot_date"])).where(F.col("close") > 0)
    w = Window.partitionBy("id").orderBy("snapshot_date")
    paired = closes.select(
        "id",
        "snapshot_date",
        "close",
        F.lag("close").over(w).alias("_prev_close"),
        F.lag("snapshot_date").over(w).alias("_prev_date"),
    )
    consecutive = paired.where(F.col("_prev_date") == F.date_sub(F.col("snapshot_date"), 1))
    return consecutive.select("id", "snapshot_date", F.ln(F.col("close") / F.col("_prev_close")).alias("r"))


def daily_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Sample standard deviation of each asset's daily log returns."""
    r = daily_log_returns(_stored(spark, base))
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("n_returns"), F.stddev_samp("r").alias("vol"))


def return_correlation(spark: SparkSession, base: str, min_common: int = 30, block_size: int = 64) -> DataFrame:
    """Pearson correlation of daily log returns for every asset pair with enough common days."""
    r = daily_log_returns(_stored(spark, base))
    return pairwise_correlation(r, "id", "snapshot_date", "r", min_common=min_common, block_size=block_size)


def top_movers_per_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` assets with the largest 24-hour change on each day (latest value that day)."""
    rows = clean(_dedup(spark, base, "changepercent24hr", "snapshot_date"), "changepercent24hr")
    last = rows.groupBy("snapshot_date", "id").agg(
        F.max_by("changepercent24hr", "timestamp").alias("changepercent24hr")
    )
    order = Window.partitionBy("snapshot_date").orderBy(F.col("changepercent24hr").desc(), F.col("id").asc())
    ranked = last.withColumn("position", F.row_number().over(order))  # cut to k rows before the shuffle
    return ranked.where(F.col("position") <= k).select("snapshot_date", "position", "id", "changepercent24hr")


def snapshot_gaps(spark: SparkSession, base: str, start: dt.date = SPAN_START) -> DataFrame:
    """Calendar days from ``start`` to the last stored day without any stored row.

    Works on the distinct stored dates, a table bounded by the calendar span.
    """
    present = _stored(spark, base).select("snapshot_date").distinct()
    earlier = F.max(F.when(F.col("snapshot_date") < F.lit(start), F.col("snapshot_date"))).alias("_earlier")
    bounds = present.agg(F.max("snapshot_date").alias("last"), earlier).where(F.col("last") >= F.lit(start))
    days = bounds.select("_earlier", F.explode(F.sequence(F.lit(start), F.col("last"))).alias("day"))
    marked = days.join(present.withColumn("_has", F.lit(True)), days["day"] == present["snapshot_date"], "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marked = marked.select(
        "day",
        "_earlier",
        F.coalesce("_has", F.lit(False)).alias("_has"),
        F.max(F.when(F.col("_has"), F.col("day"))).over(w).alias("_prev"),
    )
    missing = marked.where(~F.col("_has"))
    since = F.datediff(F.col("day"), F.coalesce("_prev", "_earlier", F.lit(start - dt.timedelta(days=1))))
    return missing.select(F.col("day").alias("missing_date"), since.cast("int").alias("days_since_prev"))


def asset_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last stamp, snapshot count and name count of each asset."""
    return _stored(spark, base).groupBy("id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.countDistinct("timestamp").alias("n_snapshots"),
        F.countDistinct("name").alias("n_names"),
    )


def symbol_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Symbols (trimmed, upper-cased) used by more than one asset id."""
    norm = F.upper(F.regexp_replace("symbol", r"(?U)^\s+|\s+$", ""))
    pairs = _stored(spark, base).select(norm.alias("symbol"), "id").distinct()
    grouped = pairs.groupBy("symbol").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.withColumn("n_ids", F.size("ids")).where(F.col("n_ids") >= 2)


def supply_cap_breach(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose circulating supply exceeds the declared maximum."""
    rows = clean(_dedup(spark, base, "supply", "maxsupply"), "supply", "maxsupply").where(F.col("supply") > F.col("maxsupply"))
    return rows.select(
        "timestamp", "id", "supply", "maxsupply", (F.col("supply") - F.col("maxsupply")).alias("excess")
    )


def rank_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose API rank differs from the rank implied by market cap in the snapshot."""
    rows = clean(_dedup(spark, base, "rank", "marketcapusd"), "marketcapusd")
    snapshot = Window.partitionBy("timestamp")  # no larger than an API page
    by_cap = snapshot.orderBy(F.col("marketcapusd").desc(), "id")
    ranked = rows.select("timestamp", "id", "rank", F.row_number().over(by_cap).alias("cap_rank"), F.count("*").over(snapshot).alias("_n"))
    return ranked.where("_n >= 2 AND rank <> cap_rank").drop("_n")


def top10_membership_days(spark: SparkSession, base: str) -> DataFrame:
    """Days each asset stood in the top ten, with the first and last such day."""
    rows = _stored(spark, base).where(F.col("rank") <= 10)
    return rows.groupBy("id").agg(
        F.countDistinct("snapshot_date").alias("n_days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
    )


def approx_distinct_assets_per_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct assets per day (relative error ``rsd``), exact row count."""
    return _stored(spark, base).groupBy("snapshot_date").agg(
        F.approx_count_distinct("id", rsd).alias("n_assets"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each asset's clean prices.

    ``percentile_approx`` keeps a mergeable sketch per asset, so the busiest asset is combined
    on the map side; with ``accuracy`` 10 000 the rank error is at most n / 10 000.
    """
    rows = clean(_dedup(spark, base, "priceusd"), "priceusd")
    q = F.percentile_approx("priceusd", [0.5, 0.9], accuracy)
    return rows.groupBy("id").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_obs")).select(
        "id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n_obs"
    )


def polled_ids(requests: DataFrame, endpoint: str = "assets/ids") -> DataFrame:
    """Asset ids named by the ``ids`` query parameter of single-asset requests."""
    ids = F.regexp_extract("url", "[?&]ids=([^&#]*)", 1)  # placeholders in braces are no valid URL
    named = requests.where(F.col("endpoint") == endpoint).select(F.explode(F.split(ids, ",")).alias("id"))
    return named.where("id <> ''").distinct()


def hot_asset_intraday(spark: SparkSession, base: str) -> DataFrame:
    """Hourly open, high, low, close of the assets that are also polled on their own."""
    ids = polled_ids(read_table(spark, base, "fetch_requests"))
    rows = clean(_dedup(spark, base, "priceusd"), "priceusd").join(ids, "id", "left_semi")
    return rows.groupBy("id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min_by("priceusd", "timestamp").alias("open"),
        F.max("priceusd").alias("high"),
        F.min("priceusd").alias("low"),
        F.max_by("priceusd", "timestamp").alias("close"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def top100_entries_exits(spark: SparkSession, base: str, size: int = 100) -> DataFrame:
    """Assets entering or leaving the top ``size`` between consecutive list snapshots.

    A list snapshot holds at least ``size`` distinct assets; single-asset polls are not lists.
    """
    rows = _dedup(spark, base, "rank")
    lists = rows.groupBy("timestamp").agg(F.count("id").alias("_n")).where(F.col("_n") >= size)
    order = Window.orderBy("timestamp")
    pairs = lists.select(F.col("timestamp"), F.lag("timestamp").over(order).alias("prev_timestamp"))
    pairs = pairs.where(F.col("prev_timestamp").isNotNull())
    top = rows.where(F.col("rank") <= size).select("timestamp", "id", "rank")
    cur = top.join(pairs, "timestamp")
    entered = cur.join(
        top.select(F.col("timestamp").alias("prev_timestamp"), "id"), ["prev_timestamp", "id"], "left_anti"
    ).select("timestamp", "prev_timestamp", "id", F.lit("entered").alias("event"), "rank")
    prev = top.select(F.col("timestamp").alias("prev_timestamp"), "id", "rank").join(pairs, "prev_timestamp")
    left = prev.join(top.select("timestamp", "id"), ["timestamp", "id"], "left_anti").select(
        "timestamp", "prev_timestamp", "id", F.lit("left").alias("event"), "rank"
    )
    return entered.unionByName(left)


# DuckDB SQL stating what the jobs above return, for tests.
_CLEAN_PRICE = sqltext.clean("priceusd")

LATEST_PRICE_PER_ASSET_SQL = f"""
WITH {sqltext.dedup_cte(("priceusd", "rank", "symbol"))}
SELECT id, "timestamp", priceusd, rank, symbol FROM d WHERE {_CLEAN_PRICE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC) = 1
"""

DAILY_OHLC_SQL = f"""
WITH {sqltext.dedup_cte(("priceusd", "snapshot_date"))}
SELECT id, snapshot_date, arg_min(priceusd, "timestamp") AS open, max(priceusd) AS high,
       min(priceusd) AS low, arg_max(priceusd, "timestamp") AS close, count(*) AS n_obs
FROM d WHERE {_CLEAN_PRICE} GROUP BY id, snapshot_date
"""

MARKET_CAP_PER_SNAPSHOT_SQL = f"""
WITH {sqltext.dedup_cte(("marketcapusd",))}
SELECT "timestamp", sum(marketcapusd) FILTER (WHERE {sqltext.clean("marketcapusd")}) AS total_cap,
       count(DISTINCT id) AS n_assets, count(*) FILTER (WHERE {sqltext.clean("marketcapusd")}) AS n_capped
FROM d GROUP BY "timestamp"
"""

ASSET_DOMINANCE_SQL = f"""
WITH {sqltext.dedup_cte(("marketcapusd",))}, c AS (SELECT * FROM d WHERE {sqltext.clean("marketcapusd")} AND marketcapusd > 0)
SELECT "timestamp", id, marketcapusd / sum(marketcapusd) OVER (PARTITION BY "timestamp") AS share
FROM c QUALIFY count(*) OVER (PARTITION BY "timestamp") >= 2
"""

_RETURNS = f"""
WITH {sqltext.dedup_cte(("priceusd",))}, c AS (SELECT * FROM d WHERE {_CLEAN_PRICE} AND priceusd > 0),
l AS (SELECT id, "timestamp", lag("timestamp") OVER w AS prev_timestamp, priceusd,
             lag(priceusd) OVER w AS prev_price
      FROM c WINDOW w AS (PARTITION BY id ORDER BY "timestamp"))
"""

PRICE_RETURNS_SQL = f"""{_RETURNS}
SELECT id, "timestamp", prev_timestamp, priceusd, prev_price, priceusd / prev_price - 1 AS ret
FROM l WHERE prev_timestamp IS NOT NULL
"""

PRICE_JUMP_FLAGS_SQL = f"""{_RETURNS}
SELECT id, "timestamp", priceusd / prev_price - 1 AS ret,
       (epoch_us("timestamp") - epoch_us(prev_timestamp)) / 1e6 AS gap_seconds
FROM l WHERE prev_timestamp IS NOT NULL AND abs(priceusd / prev_price - 1) > 0.5
"""

RANK_CHANGES_SQL = f"""
WITH {sqltext.dedup_cte(("rank",))}, l AS (SELECT id, "timestamp", lag(rank) OVER (PARTITION BY id ORDER BY "timestamp") AS prev_rank, rank FROM d)
SELECT id, "timestamp", prev_rank, rank, prev_rank - rank AS change FROM l
WHERE prev_rank IS NOT NULL AND prev_rank <> rank
"""

_CLOSES = f"""
WITH {sqltext.dedup_cte(("priceusd", "snapshot_date"))}, closes AS (SELECT id, snapshot_date, arg_max(priceusd, "timestamp") AS close
                      FROM d WHERE {_CLEAN_PRICE} GROUP BY id, snapshot_date)
"""

MOVING_AVERAGE_7D_SQL = f"""{_CLOSES}
SELECT id, snapshot_date, close,
       avg(close) OVER w AS ma7, CAST(count(close) OVER w AS INTEGER) AS n_days
FROM closes WINDOW w AS (PARTITION BY id ORDER BY snapshot_date
                         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

_LOG_RETURNS = f"""{_CLOSES},
p AS (SELECT id, snapshot_date, close, lag(close) OVER w AS prev_close, lag(snapshot_date) OVER w AS prev_date
      FROM closes WHERE close > 0 WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
r AS (SELECT id, snapshot_date, ln(close / prev_close) AS r FROM p WHERE prev_date = snapshot_date - 1)
"""

DAILY_VOLATILITY_SQL = f"""{_LOG_RETURNS}
SELECT id, count(*) AS n_returns, stddev_samp(r) AS vol FROM r GROUP BY id
"""

RETURN_CORRELATION_SQL = f"""{_LOG_RETURNS}
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_common,
       CASE WHEN min(a.r) = max(a.r) OR min(b.r) = max(b.r) THEN NULL ELSE corr(a.r, b.r) END AS corr
FROM r a JOIN r b ON a.snapshot_date = b.snapshot_date AND a.id < b.id
GROUP BY a.id, b.id HAVING count(*) >= 30
"""

TOP_MOVERS_PER_DAY_SQL = f"""
WITH {sqltext.dedup_cte(("changepercent24hr", "snapshot_date"))}, last AS (
  SELECT snapshot_date, id, arg_max(changepercent24hr, "timestamp") AS changepercent24hr
  FROM d WHERE {sqltext.clean("changepercent24hr")} GROUP BY snapshot_date, id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date
                         ORDER BY changepercent24hr DESC, id ASC) AS INTEGER) AS position FROM last)
SELECT snapshot_date, position, id, changepercent24hr FROM ranked WHERE position <= 10
"""

SNAPSHOT_GAPS_SQL = """
WITH p AS (SELECT DISTINCT snapshot_date AS d FROM market_timeseries),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-07-28', (SELECT max(d) FROM p), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day AS missing_date,
       CAST(day - coalesce((SELECT max(d) FROM p WHERE d < day), DATE '2025-07-27') AS INTEGER) AS days_since_prev
FROM days WHERE day NOT IN (SELECT d FROM p)
"""

ASSET_FIRST_LAST_SEEN_SQL = """
SELECT id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT "timestamp") AS n_snapshots, count(DISTINCT name) AS n_names
FROM market_timeseries GROUP BY id
"""

SYMBOL_COLLISIONS_SQL = r"""
WITH s AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, id FROM market_timeseries)
SELECT symbol, list_sort(list(id)) AS ids, CAST(count(*) AS INTEGER) AS n_ids
FROM s GROUP BY symbol HAVING count(*) >= 2
"""

SUPPLY_CAP_BREACH_SQL = f"""
WITH {sqltext.dedup_cte(("supply", "maxsupply"))}
SELECT "timestamp", id, supply, maxsupply, supply - maxsupply AS excess FROM d
WHERE {sqltext.clean("supply")} AND {sqltext.clean("maxsupply")} AND supply > maxsupply
"""

RANK_CONSISTENCY_SQL = f"""
WITH {sqltext.dedup_cte(("rank", "marketcapusd"))}, c AS (SELECT * FROM d WHERE {sqltext.clean("marketcapusd")}),
r AS (SELECT "timestamp", id, rank,
             CAST(row_number() OVER (PARTITION BY "timestamp" ORDER BY marketcapusd DESC, id ASC) AS INTEGER) AS cap_rank,
             count(*) OVER (PARTITION BY "timestamp") AS n FROM c)
SELECT "timestamp", id, rank, cap_rank FROM r WHERE n >= 2 AND rank <> cap_rank
"""

TOP10_MEMBERSHIP_DAYS_SQL = """
SELECT id, count(DISTINCT snapshot_date) AS n_days, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
FROM market_timeseries WHERE rank <= 10 GROUP BY id
"""

HOT_ASSET_INTRADAY_SQL = f"""
WITH {sqltext.dedup_cte(("priceusd",))}, ids AS (
  SELECT DISTINCT unnest(string_split(regexp_extract(url, '[?&]ids=([^&#]*)', 1), ',')) AS id
  FROM fetch_requests WHERE endpoint = 'assets/ids' AND regexp_matches(url, '[?&]ids='))
SELECT id, date_trunc('hour', "timestamp") AS hour, arg_min(priceusd, "timestamp") AS open,
       max(priceusd) AS high, min(priceusd) AS low, arg_max(priceusd, "timestamp") AS close, count(*) AS n_obs
FROM d WHERE {_CLEAN_PRICE} AND id IN (SELECT id FROM ids) GROUP BY id, hour
"""

TOP100_ENTRIES_EXITS_SQL = f"""
WITH {sqltext.dedup_cte(("rank",))},
lists AS (SELECT "timestamp" FROM d GROUP BY "timestamp" HAVING count(DISTINCT id) >= 100),
pairs AS (SELECT * FROM (SELECT "timestamp", lag("timestamp") OVER (ORDER BY "timestamp") AS prev_timestamp FROM lists)
          WHERE prev_timestamp IS NOT NULL),
top AS (SELECT "timestamp", id, rank FROM d WHERE rank <= 100)
SELECT p."timestamp", p.prev_timestamp, t.id, 'entered' AS event, t.rank
FROM pairs p JOIN top t ON t."timestamp" = p."timestamp"
WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o."timestamp" = p.prev_timestamp AND o.id = t.id)
UNION ALL
SELECT p."timestamp", p.prev_timestamp, t.id, 'left' AS event, t.rank
FROM pairs p JOIN top t ON t."timestamp" = p.prev_timestamp
WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o."timestamp" = p."timestamp" AND o.id = t.id)
"""

DEDUP_TIMESERIES_SQL = f"""
WITH {sqltext.dedup_cte()}
SELECT "index", {sqltext.STORED_SELECT}, snapshot_date FROM d
"""

DUPLICATE_LOAD_AUDIT_SQL = """
SELECT "timestamp", id, count(*) AS copies, count(DISTINCT "index") AS distinct_index,
       count(DISTINCT (
         "index", rank, symbol, name, explorer, snapshot_date,
         CASE WHEN isnan(supply) THEN 'NaN' ELSE CAST(supply AS VARCHAR) END,
         CASE WHEN isnan(maxsupply) THEN 'NaN' ELSE CAST(maxsupply AS VARCHAR) END,
         CASE WHEN isnan(marketcapusd) THEN 'NaN' ELSE CAST(marketcapusd AS VARCHAR) END,
         CASE WHEN isnan(volumeusd24hr) THEN 'NaN' ELSE CAST(volumeusd24hr AS VARCHAR) END,
         CASE WHEN isnan(priceusd) THEN 'NaN' ELSE CAST(priceusd AS VARCHAR) END,
         CASE WHEN isnan(changepercent24hr) THEN 'NaN' ELSE CAST(changepercent24hr AS VARCHAR) END,
         CASE WHEN isnan(vwap24hr) THEN 'NaN' ELSE CAST(vwap24hr AS VARCHAR) END)) = 1 AS identical
FROM market_timeseries GROUP BY "timestamp", id HAVING count(*) >= 2
"""

RECORDS_PER_SNAPSHOT_SQL = """
SELECT "timestamp", count(*) AS n_rows, count(DISTINCT id) AS n_assets, min(rank) AS min_rank, max(rank) AS max_rank,
       count(*) FILTER (WHERE priceusd IS NULL OR isnan(priceusd)) AS n_null_price
FROM market_timeseries GROUP BY "timestamp"
"""

SNAPSHOT_RANK_HOLES_SQL = rf"""
WITH {sqltext.dedup_cte(("rank",))},
polled AS (SELECT unnest(string_split(regexp_extract(url, '[?&]ids=([^&#]*)', 1), ',')) AS id
           FROM fetch_requests WHERE endpoint = 'assets/ids'),
lists AS (SELECT "timestamp", max(rank) AS max_rank FROM d WHERE rank > 0 GROUP BY "timestamp"
          HAVING count(DISTINCT id) > 1 OR min(id) NOT IN (SELECT id FROM polled WHERE id <> '')),
steps AS (SELECT "timestamp", max_rank, rank, lag(rank, 1, 0) OVER (PARTITION BY "timestamp" ORDER BY rank) AS low
          FROM (SELECT DISTINCT "timestamp", rank FROM d WHERE rank > 0) JOIN lists USING ("timestamp"))
SELECT "timestamp", max_rank, low + 1 AS first_missing, rank - 1 AS last_missing FROM steps WHERE rank - low > 1
"""
