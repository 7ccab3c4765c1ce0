"""Jobs that repair the stored table: replay of quarantined bodies, restatement of snapshots, full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksnap.operators.decode import accepted_envelopes, landed_records, typed_rows
from ticksnap.operators.keys import assign_serial, first_per_key, insert_ignore_rows
from ticksnap.plans import load, sqltext
from ticksnap.plans.load import loaded_records
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import DEFAULT_TYPE_MAP, RECORD_COLUMNS, REQUIRED_COLUMNS, STORED_COLUMNS, TypeMap, stored_schema
from ticksnap.sinks.tables import append_table, ensure_table, next_serial_start, replace_table_location
from ticksnap.sources.tables import read_table, read_type_map, table_path

REPLAY_KEYS = ["request_id", "row_pos", "delivered_at"]


def replayable_records(deliveries: DataFrame, landed: DataFrame, type_map: TypeMap = DEFAULT_TYPE_MAP) -> DataFrame:
    """The typed records of each request's earliest delivery that loads.

    Requests whose landed body loads give nothing. Each delivery stays one row with a list of records
    until the earliest is chosen, so copies are combined before the shuffle.
    """
    whole = accepted_envelopes(deliveries, ["request_id", "fetched_at", "delivered_at"], type_map)
    packed = F.struct("delivered_at", "fetched_at", "_recs")
    first = whole.groupBy("request_id").agg(F.min_by(packed, "delivered_at").alias("_first"))
    loaded = accepted_envelopes(landed, ["request_id", "fetched_at"], type_map).select("request_id").distinct()
    chosen = first.join(loaded, "request_id", "left_anti").select("request_id", "_first.*")
    rows = typed_rows(chosen, ["request_id", "delivered_at", "fetched_at"], type_map)
    rows = rows.withColumnsRenamed({"pos": "row_pos", "fetched_at": "timestamp"})
    return rows.withColumn("snapshot_date", F.to_date("timestamp")).select(
        *REPLAY_KEYS, *RECORD_COLUMNS, "snapshot_date"
    )


def run_quarantine_replay(
    deliveries: DataFrame, landed: DataFrame, target: str, replayed: str, type_map: TypeMap = DEFAULT_TYPE_MAP
) -> DataFrame:
    """Load quarantined responses that parse by now into ``target``, each exactly once.

    ``replayed`` keeps every record loaded this way with its request and its serial number. New records
    are written there first, in one job; whatever ``target`` then lacks of them is appended, in
    one job too. A run that fails between the two is completed by the next, and a repeated run adds
    nothing. Deliveries that still fail are left as they are. Returns the ``replayed`` table.
    """
    spark = deliveries.sparkSession
    ensure_table(spark, target, stored_schema(type_map), ["snapshot_date"])
    keys = [T.StructField("request_id", T.LongType()), T.StructField("row_pos", T.IntegerType()),
            T.StructField("delivered_at", T.TimestampNTZType())]
    ensure_table(spark, replayed, T.StructType(keys + stored_schema(type_map).fields))
    before = spark.table(replayed).select("request_id").distinct()
    fresh = replayable_records(deliveries, landed, type_map).join(before, "request_id", "left_anti")
    start = max(next_serial_start(spark, target), next_serial_start(spark, replayed))
    append_table(assign_serial(fresh, ["timestamp", "request_id", "row_pos"], "index", start), replayed)
    missing = insert_ignore_rows(
        spark.table(replayed), spark.table(target), ["index", "timestamp", "id"], ["request_id", "row_pos"], "snapshot_date"
    )
    append_table(missing.select(*STORED_COLUMNS).checkpoint(), target, cluster_by=["snapshot_date", "timestamp"])
    return spark.table(replayed)


def quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the quarantined responses of a data folder; returns the records loaded."""
    ns, _ = run_namespace(spark, "replay")
    rows = run_quarantine_replay(
        read_table(spark, base, "quarantined_responses"),
        read_table(spark, base, "landed_responses"),
        f"{ns}.market_timeseries",
        f"{ns}.replayed_records",
        read_type_map(spark, base),
    )
    return rows.select("request_id", "row_pos", "delivered_at", *RECORD_COLUMNS, "snapshot_date")


def restate_snapshots(landed: DataFrame, table: str, location: str, type_map: TypeMap = DEFAULT_TYPE_MAP) -> None:
    """Replace the stored rows of every landed snapshot by rows decoded anew from its body.

    A snapshot is replaced whole; one whose body is bad or rejected keeps its stored rows. The new
    rows are numbered after the largest ``index``. Everything is written to ``location``, partitioned
    by date, and the external ``table`` is pointed there once that job has committed, so a failed
    run leaves the old rows in place.
    """
    spark = landed.sparkSession
    stored = spark.table(table)
    start = next_serial_start(spark, table)
    fresh = assign_serial(loaded_records(landed, type_map), ["timestamp", "request_id", "pos"], "index", start)
    kept = stored.join(fresh.select("timestamp").distinct(), "timestamp", "left_anti")
    new = fresh.withColumn("snapshot_date", F.to_date("timestamp"))
    rows = kept.select(*STORED_COLUMNS).unionByName(new.select(*STORED_COLUMNS))
    rows.repartitionByRange("snapshot_date", "timestamp").write.partitionBy("snapshot_date").parquet(location)
    replace_table_location(spark, table, location)


def restate_landed_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Restate the stored table of a data folder from its landed responses; the folder stays as it is."""
    ns, folder = run_namespace(spark, "restate")
    table = f"{ns}.market_timeseries"
    spark.catalog.createTable(table, path=table_path(base, "market_timeseries"), source="parquet")
    landed = read_table(spark, base, "landed_responses")
    restate_snapshots(landed, table, f"{folder}/restated", read_type_map(spark, base))
    return spark.table(table).select(*STORED_COLUMNS)


def run_rebuild(
    landed: DataFrame,
    deliveries: DataFrame,
    staged: DataFrame,
    batches: DataFrame,
    table: str,
    location: str,
    aside: str,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
) -> None:
    """Build the stored table anew from all raw sources, after the old one was lost.

    Landed responses come first, then quarantined deliveries that parse by now, staged records and column
    batches; of rows with the same stamp and id the first stays. Rejected snapshots and batches go to
    tables whose names start with ``aside``. The external ``table`` appears only when all its files at
    ``location`` are written.
    """
    spark = landed.sparkSession
    decoded = landed_records(landed, type_map).where("pos IS NOT NULL").checkpoint()
    replayed = replayable_records(deliveries, landed, type_map).checkpoint()
    typed = load.typed_staged(staged, type_map).checkpoint()
    append_table(decoded.where("rejected").drop("rejected", "kind"), f"{aside}_responses")
    append_table(typed.where("rejected").drop("rejected"), f"{aside}_staged")
    append_table(batches.where(load.breaks_required(REQUIRED_COLUMNS)), f"{aside}_batches")
    sources = [
        (decoded.where("NOT rejected"), "request_id", "pos"),
        (replayed, "request_id", "row_pos"),
        (typed.where("NOT rejected"), "snapshot_id", "row_pos"),
        (load.batch_rows(batches, REQUIRED_COLUMNS), "batch_id", "pos"),
    ]
    rows = None
    for number, (found, group, position) in enumerate(sources):
        named = F.col(group) if group == "snapshot_id" else F.lit(None).cast("string")
        numbered = F.lit(None).cast("long") if group == "snapshot_id" else F.col(group)
        lacking = [F.lit(None).cast(type_map.struct()[c].dataType).alias(c) for c in RECORD_COLUMNS if c not in found.columns]
        part = found.select(
            F.lit(number).alias("_source"), numbered.alias("_number"), named.alias("_name"), F.col(position).alias("_pos"),
            *[c for c in RECORD_COLUMNS if c in found.columns], *lacking,
        )
        rows = part if rows is None else rows.unionByName(part)
    first = first_per_key(rows, ["timestamp", "id"], ["_source", "_number", "_name", "_pos"])
    stored = assign_serial(first, ["timestamp", "id"]).withColumn("snapshot_date", F.to_date("timestamp"))
    stored.select(*STORED_COLUMNS).write.partitionBy("snapshot_date").parquet(location)
    replace_table_location(spark, table, location)


def rebuild_from_sources(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the stored table of a data folder from its raw sources alone."""
    ns, folder = run_namespace(spark, "from_sources")
    table = f"{ns}.market_timeseries"
    run_rebuild(
        read_table(spark, base, "landed_responses"),
        read_table(spark, base, "quarantined_responses"),
        read_table(spark, base, "snapshot_records"),
        read_table(spark, base, "column_batches").where("target = 'market_timeseries'"),
        table, f"{folder}/rebuilt", f"{ns}.rejected", read_type_map(spark, base),
    )
    return spark.table(table).select(*STORED_COLUMNS)


# DuckDB SQL stating what the jobs above return, for tests.
QUARANTINE_REPLAY_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
landed_typed AS (SELECT request_id, fetched_at AS "timestamp", {sqltext.json_typed_columns("rec")} FROM recs),
loaded AS (SELECT request_id FROM landed_typed GROUP BY request_id HAVING bool_and({sqltext.required_present()})),
delivered AS (SELECT DISTINCT request_id, delivered_at, fetched_at, body, {sqltext.ENVELOPE_KIND} AS kind
              FROM quarantined_responses),
again AS (SELECT request_id, delivered_at, fetched_at, unnest(json_extract(body, '$.data[*]')) AS rec,
                 unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
          FROM delivered WHERE kind = 'ok'),
typed AS (SELECT request_id, CAST(pos AS INTEGER) AS row_pos, delivered_at, fetched_at AS "timestamp",
                 {sqltext.json_typed_columns("rec")} FROM again),
ok AS (SELECT * FROM typed QUALIFY bool_and({sqltext.required_present()}) OVER (PARTITION BY request_id, delivered_at))
SELECT request_id, row_pos, delivered_at, {sqltext.STORED_SELECT}, CAST("timestamp" AS DATE) AS snapshot_date
FROM ok WHERE request_id NOT IN (SELECT request_id FROM loaded)
QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY request_id)
"""

RESTATE_LANDED_SNAPSHOTS_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
typed AS (SELECT request_id, pos, fetched_at AS "timestamp", {sqltext.json_typed_columns("rec")} FROM recs),
ok AS (SELECT * FROM typed QUALIFY bool_and({sqltext.required_present()}) OVER (PARTITION BY request_id))
SELECT "index", {sqltext.STORED_SELECT}, snapshot_date FROM market_timeseries
WHERE "timestamp" NOT IN (SELECT "timestamp" FROM ok)
UNION ALL
SELECT (SELECT coalesce(max("index"), 0) FROM market_timeseries) + row_number() OVER (ORDER BY "timestamp", request_id, pos),
       {sqltext.STORED_SELECT}, CAST("timestamp" AS DATE)
FROM ok
"""

REBUILD_FROM_SOURCES_SQL = f"""
WITH landed_rows AS ({load.SNAPSHOT_ETL_SQL}), replayed AS ({QUARANTINE_REPLAY_SQL}), staged_rows AS ({load.STAGED_RECORDS_SQL}),
batch_rows AS ({load.BATCH_RECORDS_SQL}),
al AS (SELECT 1 AS source, "index" AS a, NULL AS b, 0 AS p, {sqltext.STORED_SELECT} FROM landed_rows
       UNION ALL SELECT 2, request_id, NULL, row_pos, {sqltext.STORED_SELECT} FROM replayed
       UNION ALL SELECT 3, NULL, snapshot_id, row_pos, {sqltext.STORED_SELECT} FROM staged_rows
       UNION ALL SELECT 4, batch_id, NULL, pos, "timestamp", id, rank, symbol, name, NULL, NULL, marketcapusd, NULL, priceusd,
                        NULL, NULL, NULL FROM batch_rows WHERE target = 'market_timeseries'),
f AS (SELECT * FROM al QUALIFY row_number() OVER (PARTITION BY "timestamp", id ORDER BY source, a, b, p) = 1)
SELECT row_number() OVER (ORDER BY "timestamp", id) AS "index", {sqltext.STORED_SELECT}, CAST("timestamp" AS DATE) AS snapshot_date
FROM f
"""
