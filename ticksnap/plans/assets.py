"""Reference tables about assets: names over time, token addresses, and a market index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksnap.functions.envelope import lowercase_map, record_map, variant_text
from ticksnap.functions.parse import WHITE_SPACE
from ticksnap.functions.times import ntz_micros
from ticksnap.operators.decode import decode_envelopes, explode_envelopes
from ticksnap.operators.series import with_previous
from ticksnap.plans import sqltext
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import TOKENS_KEY
from ticksnap.sinks.tables import append_table
from ticksnap.sources.tables import read_table


def name_history(mt: DataFrame) -> DataFrame:
    """The periods in which an asset kept its symbol and name, numbered per asset.

    Case of the symbol and surrounding white space do not count as a change. Only the rows where
    something changed are gathered per asset, not all its observations.
    """
    white = F.lit(WHITE_SPACE)
    named = mt.select(
        "id", "timestamp", "index", F.upper(F.btrim("symbol", white)).alias("symbol"), F.btrim("name", white).alias("name")
    )
    rows = named.groupBy("id", "timestamp").agg(F.min(F.struct("index", "symbol", "name")).alias("_r"))
    rows = with_previous(rows.select("id", "timestamp", "_r.symbol", "_r.name"), "id", "timestamp", ["symbol", "name"])
    same = F.col("symbol").eqNullSafe(F.col("prev_symbol")) & F.col("name").eqNullSafe(F.col("prev_name"))
    starts = rows.where(F.col("prev_timestamp").isNull() | ~same)
    in_time = Window.partitionBy("id").orderBy("timestamp")
    return starts.select(
        "id",
        F.row_number().over(in_time).alias("version"),
        "symbol",
        "name",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_time).alias("valid_to"),
    )


def asset_name_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the asset dimension with history of a data folder; read it back."""
    ns, _ = run_namespace(spark, "asset_names")
    append_table(name_history(read_table(spark, base, "market_timeseries")), f"{ns}.asset_name_history")
    return spark.table(f"{ns}.asset_name_history")


def named_addresses(landed: DataFrame) -> DataFrame:
    """Which asset each token contract address belongs to, and since when responses say so.

    Hexadecimal addresses (``0x...``) are lower-cased; others are case-sensitive and stay as given.
    """
    records = explode_envelopes(decode_envelopes(landed), ["request_id", "fetched_at"])
    record = lowercase_map(record_map(F.col("rec")))
    chains = records.select("request_id", "fetched_at", record.alias("_m")).select(
        "request_id", "fetched_at", variant_text(F.col("_m")["id"]).alias("id"),
        F.explode(record_map(F.col("_m")[TOKENS_KEY])).alias("chain", "_list"),
    )
    listed = chains.select(
        "request_id", "fetched_at", "id", "chain", F.explode(F.col("_list").try_cast("array<variant>")).alias("_a")
    )
    text = F.when(F.schema_of_variant("_a") == "STRING", F.col("_a").try_cast("string"))
    given = listed.select("request_id", "fetched_at", "id", "chain", text.alias("_text"))
    address = F.when(F.lower(F.substring("_text", 1, 2)) == "0x", F.lower("_text")).otherwise(F.col("_text"))
    named = given.select("request_id", "fetched_at", "id", "chain", address.alias("address"))
    return named.where("id IS NOT NULL AND address <> ''").groupBy("chain", "address", "id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("request_id").alias("n_responses"),
    )


def token_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Write the lookup table from chain and address to asset of a data folder; read it back."""
    ns, _ = run_namespace(spark, "token_addresses")
    append_table(named_addresses(read_table(spark, base, "landed_responses")), f"{ns}.token_addresses")
    return spark.table(f"{ns}.token_addresses")


def positive(c: str) -> Column:
    """Whether a number is above zero and finite."""
    return (F.col(c) > 0) & (F.col(c) < float("inf"))  # NaN is greater than infinity


def usable_quotes(mt: DataFrame) -> DataFrame:
    """Stored rows with a usable price and capitalisation."""
    return mt.where(positive("priceusd") & positive("marketcapusd"))


def daily_quotes(mt: DataFrame) -> DataFrame:
    """The latest usable quote of each asset and date: ``id``, ``snapshot_date``, ``price``, ``cap``."""
    latest = F.min(F.struct((-ntz_micros(F.col("timestamp"))).alias("_t"), "index", "priceusd", "marketcapusd"))
    daily = usable_quotes(mt).groupBy("id", "snapshot_date").agg(latest.alias("_q"))
    return daily.select("id", "snapshot_date", F.col("_q.priceusd").alias("price"), F.col("_q.marketcapusd").alias("cap"))


def index_levels(mt: DataFrame, size: int = 100, start_level: float = 1000.0) -> DataFrame:
    """Daily level of an index of the ``size`` largest assets, weighted by capitalisation.

    The members of a date are the largest on the day before; an asset without a quote keeps its last
    one. Each quote is spread over the days it holds together with the price of the day after, so
    returns need no join. Only the daily sums are chained in one window.
    """
    first, last = usable_quotes(mt).agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    per_asset = Window.partitionBy("id").orderBy("snapshot_date")
    held = daily_quotes(mt).select(
        "*",
        F.lead("snapshot_date").over(per_asset).alias("_next_date"),
        F.lead("price").over(per_asset).alias("_next_price"),
    )
    end = F.date_sub(F.coalesce("_next_date", F.lit(last)), 1)
    days = F.when(F.col("snapshot_date") <= end, F.sequence("snapshot_date", end))
    spread = held.select("id", "price", "cap", "_next_date", "_next_price", F.explode(days).alias("_before"))
    after = F.date_add("_before", 1)
    by_size = Window.partitionBy("_before").orderBy(F.col("cap").desc(), F.col("id").asc())
    members = spread.withColumn("_rank", F.row_number().over(by_size)).where(F.col("_rank") <= size)
    growth = F.when(after == F.col("_next_date"), F.col("_next_price") / F.col("price") - 1).otherwise(F.lit(0.0))
    returns = members.groupBy(after.alias("snapshot_date")).agg(
        (F.sum(F.col("cap") * growth) / F.sum("cap")).alias("_return"), F.count(F.lit(1)).cast("int").alias("n_members")
    )
    base_date = mt.sparkSession.range(1).select(
        F.lit(first).cast("date").alias("snapshot_date"), F.lit(0.0).alias("_return"), F.lit(0).alias("n_members")
    ).where("snapshot_date IS NOT NULL")
    so_far = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    level = F.lit(start_level) * F.product(1 + F.col("_return")).over(so_far)
    return base_date.unionByName(returns).select("snapshot_date", level.alias("level"), "n_members")


def market_index(spark: SparkSession, base: str) -> DataFrame:
    return index_levels(read_table(spark, base, "market_timeseries"))


# DuckDB SQL stating what the jobs above return, for tests.
ASSET_NAME_HISTORY_SQL = f"""
WITH n AS (SELECT id, "timestamp", "index", upper({sqltext.trim("symbol")}) AS symbol, {sqltext.trim("name")} AS name
           FROM market_timeseries),
o AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY "index", symbol, name) = 1),
c AS (SELECT *, lag(symbol) OVER w AS s, lag(name) OVER w AS p FROM o WINDOW w AS (PARTITION BY id ORDER BY "timestamp")),
v AS (SELECT * FROM c WHERE s IS NULL OR s <> symbol OR p <> name)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, symbol, name, "timestamp" AS valid_from,
       lead("timestamp") OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY id ORDER BY "timestamp")
"""

TOKEN_ADDRESSES_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
t AS (SELECT request_id, fetched_at, {sqltext.json_field("rec", "id")} AS id,
             json_extract(rec, '$."' || list_filter(json_keys(rec), lambda k: lower(k) = 'tokens')[1] || '"') AS tokens
      FROM recs),
c AS (SELECT *, unnest(json_keys(tokens)) AS chain FROM t WHERE json_type(tokens) = 'OBJECT'),
l AS (SELECT *, json_extract(tokens, '$."' || chain || '"') AS items FROM c),
a AS (SELECT request_id, fetched_at, id, chain, unnest(json_extract(items, '$[*]')) AS item
      FROM l WHERE json_type(items) = 'ARRAY'),
g AS (SELECT *, json_extract_string(item, '$') AS given FROM a WHERE json_type(item) = 'VARCHAR'),
n AS (SELECT *, CASE WHEN lower(given[1:2]) = '0x' THEN lower(given) ELSE given END AS address FROM g)
SELECT chain, address, id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT request_id) AS n_responses
FROM n WHERE id IS NOT NULL AND address <> '' GROUP BY chain, address, id
"""

MARKET_INDEX_SQL = """
WITH RECURSIVE q AS (
  SELECT id, snapshot_date AS d, priceusd AS price, marketcapusd AS cap FROM market_timeseries
  WHERE priceusd > 0 AND isfinite(priceusd) AND marketcapusd > 0 AND isfinite(marketcapusd)
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY "timestamp" DESC, "index", priceusd, marketcapusd) = 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM q), (SELECT max(d) FROM q), INTERVAL 1 DAY)) AS DATE) AS d),
ids AS (SELECT DISTINCT id FROM q),
grid AS (SELECT ids.id, days.d, q.price, q.cap FROM ids CROSS JOIN days LEFT JOIN q ON q.id = ids.id AND q.d = days.d),
held AS (SELECT id, d, last_value(price IGNORE NULLS) OVER w AS price, last_value(cap IGNORE NULLS) OVER w AS cap
         FROM grid WINDOW w AS (PARTITION BY id ORDER BY d)),
members AS (SELECT * FROM held WHERE cap IS NOT NULL QUALIFY row_number() OVER (PARTITION BY d ORDER BY cap DESC, id) <= 100),
r AS (SELECT h.d, sum(m.cap * (h.price / m.price - 1)) / sum(m.cap) AS r, count(*) AS n
      FROM members m JOIN held h ON h.id = m.id AND h.d = m.d + 1 GROUP BY h.d),
chain AS (SELECT min(d) AS d, CAST(1000 AS DOUBLE) AS level, CAST(0 AS BIGINT) AS n FROM q HAVING min(d) IS NOT NULL
          UNION ALL SELECT r.d, chain.level * (1 + r.r), r.n FROM chain JOIN r ON r.d = chain.d + 1)
SELECT d AS snapshot_date, level, CAST(n AS INTEGER) AS n_members FROM chain
"""
