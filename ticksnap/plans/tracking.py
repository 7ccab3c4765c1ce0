"""What happens to snapshots on their way to the stored table: tracing them, and screening their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksnap.functions.envelope import lowercase_map, record_map, variant_text
from ticksnap.functions.times import ntz_micros
from ticksnap.operators.conform import staged_typed
from ticksnap.operators.decode import decode_envelopes, explode_envelopes
from ticksnap.plans import sqltext
from ticksnap.plans.assets import positive
from ticksnap.plans.load import run_staged_load
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import DEFAULT_TYPE_MAP, TypeMap
from ticksnap.sinks.tables import append_table
from ticksnap.sources.tables import read_table, read_type_map


def _body_keys(responses: DataFrame) -> DataFrame:
    """``snapshot_id``, ``timestamp`` and ``id`` of every record in good bodies."""
    records = explode_envelopes(decode_envelopes(responses), ["snapshot_id", "fetched_at"])
    record = lowercase_map(record_map(F.col("rec")))
    return records.select("snapshot_id", F.col("fetched_at").alias("timestamp"), variant_text(record["id"]).alias("id"))


def trace_snapshots(
    requests: DataFrame,
    landed: DataFrame,
    quarantined: DataFrame,
    staged: DataFrame,
    stored: DataFrame,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
) -> DataFrame:
    """How far each snapshot got: requested, fetched, with records, partly or wholly stored.

    Only the keys of records are decoded and compared with the stored keys; copies never count.
    """
    asked = requests.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_requests"))
    found = landed.select("snapshot_id").unionByName(quarantined.select("snapshot_id"))
    seen = found.unionByName(staged.select("snapshot_id")).distinct().withColumn("_seen", F.lit(True))
    keys = _body_keys(landed).unionByName(_body_keys(quarantined))
    keys = keys.unionByName(staged_typed(staged, type_map, reject=False).select("snapshot_id", "timestamp", "id"))
    keys = keys.where("timestamp IS NOT NULL AND id IS NOT NULL").distinct()
    held = stored.select("timestamp", "id").distinct().withColumn("_stored", F.lit(True))
    counts = keys.join(held, ["timestamp", "id"], "left").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("_stored").alias("n_stored")
    )
    rows = asked.join(seen, "snapshot_id", "full").join(counts, "snapshot_id", "left").fillna(
        0, ["n_requests", "n_records", "n_stored"]
    )
    stage = (
        F.when(F.col("_seen").isNull(), "only_requested")
        .when(F.col("n_records") == 0, "no_records")
        .when(F.col("n_stored") == 0, "not_stored")
        .when(F.col("n_stored") < F.col("n_records"), "partly_stored")
        .otherwise("stored")
    )
    return rows.select("snapshot_id", "n_requests", "n_records", "n_stored", stage.alias("stage"))


def snapshot_trace(spark: SparkSession, base: str) -> DataFrame:
    names = ["fetch_requests", "landed_responses", "quarantined_responses", "snapshot_records", "market_timeseries"]
    return trace_snapshots(*[read_table(spark, base, n) for n in names], read_type_map(spark, base))


def implausible_prices(
    staged: DataFrame, stored: DataFrame, type_map: TypeMap = DEFAULT_TYPE_MAP, threshold: float = 0.5
) -> DataFrame:
    """Staged records whose price differs by more than ``threshold`` from the asset's last stored one.

    The stored table is reduced to its last price per asset and day before it is moved; single rows are
    compared only on days that have staged records of the asset. No window holds more than one asset's
    days or one asset's rows of a day.
    """
    day = F.to_date("timestamp").alias("_day")
    rows = staged_typed(staged, type_map, reject=False).where(positive("priceusd") & F.col("timestamp").isNotNull())
    rows = rows.select("snapshot_id", "row_pos", "timestamp", "id", "priceusd", day)
    # the greatest of these is the latest row: of several, the lowest index and then the lowest price
    quote = F.struct("timestamp", (-F.col("index")).alias("i"), (-F.col("priceusd")).alias("p")).alias("_quote")
    quotes = stored.where(positive("priceusd")).select("id", day, quote)
    touched = rows.select("id", "_day").distinct()

    daily = quotes.groupBy("id", "_day").agg(F.max("_quote").alias("_quote"))
    asked = touched.withColumn("_quote", F.lit(None).cast(daily.schema["_quote"].dataType)).withColumn("_asked", F.lit(True))
    days_before = Window.partitionBy("id").orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = (
        daily.withColumn("_asked", F.lit(False)).unionByName(asked)
        .withColumn("_earlier", F.max("_quote").over(days_before)).where("_asked").select("id", "_day", "_earlier")
    )

    same_day = quotes.join(touched, ["id", "_day"], "left_semi").withColumn("timestamp", F.col("_quote.timestamp"))
    times_before = Window.partitionBy("id", "_day").orderBy(ntz_micros(F.col("timestamp"))).rangeBetween(
        Window.unboundedPreceding, -1
    )
    compared = (
        rows.unionByName(same_day, allowMissingColumns=True)
        .withColumn("_last", F.max("_quote").over(times_before)).where("snapshot_id IS NOT NULL")
        .join(earlier_days, ["id", "_day"], "left")
        .withColumn("_last", F.coalesce("_last", "_earlier"))
    )
    change = F.col("priceusd") / -F.col("_last.p") - 1
    return compared.where(F.abs(change) > threshold).select(
        "snapshot_id", "row_pos", "timestamp", "id", "priceusd", F.col("_last.timestamp").alias("last_timestamp"),
        (-F.col("_last.p")).alias("last_price"), change.alias("change"),
    )


def run_screened_load(
    staged: DataFrame, stored: DataFrame, target: str, held_back: str, type_map: TypeMap = DEFAULT_TYPE_MAP
) -> DataFrame:
    """Load staged records into ``target``, but write those with an implausible price to ``held_back``.

    Returns the ``held_back`` table.
    """
    append_table(implausible_prices(staged, stored, type_map), held_back)
    held = staged.sparkSession.table(held_back)
    run_staged_load(staged.join(held, ["snapshot_id", "row_pos"], "left_anti"), target, type_map)
    return held


def screen_staged_prices(spark: SparkSession, base: str) -> DataFrame:
    """Screen the staged records of a data folder against its stored table; returns those held back."""
    ns, _ = run_namespace(spark, "screen")
    return run_screened_load(
        read_table(spark, base, "snapshot_records"), read_table(spark, base, "market_timeseries"),
        f"{ns}.market_timeseries", f"{ns}.held_back", read_type_map(spark, base),
    )


# DuckDB SQL stating what the jobs above return, for tests.
SNAPSHOT_TRACE_SQL = f"""
WITH b AS (SELECT snapshot_id, fetched_at, body FROM landed_responses
           UNION SELECT snapshot_id, fetched_at, body FROM quarantined_responses),
e AS (SELECT *, {sqltext.ENVELOPE_KIND} AS kind FROM b),
r AS (SELECT snapshot_id, fetched_at AS "timestamp", unnest(json_extract(body, '$.data[*]')) AS rec FROM e WHERE kind = 'ok'),
k AS (SELECT snapshot_id, "timestamp", {sqltext.json_field("rec", "id")} AS id FROM r
      UNION SELECT snapshot_id, {sqltext.stamp('"timestamp"')}, id FROM snapshot_records),
c AS (SELECT snapshot_id, count(*) AS n,
             count(*) FILTER (WHERE ("timestamp", id) IN (SELECT ("timestamp", id) FROM market_timeseries)) AS s
      FROM k WHERE "timestamp" IS NOT NULL AND id IS NOT NULL GROUP BY snapshot_id),
f AS (SELECT snapshot_id FROM b UNION SELECT snapshot_id FROM snapshot_records),
q AS (SELECT snapshot_id, count(*) AS n FROM fetch_requests GROUP BY snapshot_id),
a AS (SELECT snapshot_id FROM f UNION SELECT snapshot_id FROM q)
SELECT a.snapshot_id, coalesce(q.n, 0) AS n_requests, coalesce(c.n, 0) AS n_records, coalesce(c.s, 0) AS n_stored,
       CASE WHEN a.snapshot_id NOT IN (SELECT snapshot_id FROM f) THEN 'only_requested' WHEN c.n IS NULL THEN 'no_records'
            WHEN c.s = 0 THEN 'not_stored' WHEN c.s < c.n THEN 'partly_stored' ELSE 'stored' END AS stage
FROM a LEFT JOIN q USING (snapshot_id) LEFT JOIN c USING (snapshot_id)
"""

SCREEN_STAGED_PRICES_SQL = f"""
WITH staged AS (SELECT DISTINCT * FROM snapshot_records),
s AS (SELECT snapshot_id, row_pos, {sqltext.typed_text_columns()} FROM staged),
j AS (SELECT s.snapshot_id, s.row_pos, s."timestamp", s.id, s.priceusd, m."timestamp" AS last_timestamp, m.priceusd AS last_price
      FROM s JOIN market_timeseries m ON m.id = s.id AND m."timestamp" < s."timestamp"
      WHERE s.priceusd > 0 AND isfinite(s.priceusd) AND m.priceusd > 0 AND isfinite(m.priceusd)
      QUALIFY row_number() OVER (PARTITION BY s.snapshot_id, s.row_pos ORDER BY m."timestamp" DESC, m."index", m.priceusd) = 1)
SELECT *, priceusd / last_price - 1 AS change FROM j WHERE abs(priceusd / last_price - 1) > 0.5
"""
