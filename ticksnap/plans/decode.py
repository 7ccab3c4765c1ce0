"""Decode and audit jobs over landed API responses.

Each function takes ``(spark, base)``, reads ``landed_responses`` (and the type map where
needed) from the data folder ``base`` and returns a DataFrame. A ``request_id`` landed more than
once counts once: its copies are identical, so only the small result columns are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksnap.functions.envelope import (
    BAD_KINDS,
    collision_error,
    has_collision,
    record_map,
    variant_text,
)
from ticksnap.operators.decode import decode_envelopes, explode_envelopes
from ticksnap.operators.reshape import leaf_paths
from ticksnap.plans import sqltext
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import TOKENS_KEY
from ticksnap.sinks.tables import append_table
from ticksnap.sources.tables import read_table, read_type_map


def _landed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_responses")


def classify(landed: DataFrame) -> DataFrame:
    """Kind and record count of every distinct ``request_id``, plus the body and source file."""
    decoded = decode_envelopes(landed.select("request_id", "snapshot_id", "source_file", "body"))
    return decoded.select("request_id", "snapshot_id", "kind", "n_records", "source_file", "body")


def run_classify(landed: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Classify every landed body; bad ones (not ok nor empty) go to ``quarantine`` with kind.

    Returns ``request_id, snapshot_id, kind, n_records``, one row per distinct request_id.
    """
    kinds = classify(landed)
    if quarantine:
        bad = kinds.where(F.col("kind").isin(*BAD_KINDS)).dropDuplicates(["request_id"])
        append_table(bad.select("request_id", "snapshot_id", "kind", "source_file", "body"), quarantine)
    return kinds.select("request_id", "snapshot_id", "kind", "n_records").dropDuplicates(["request_id"])


def classify_envelopes(spark: SparkSession, base: str) -> DataFrame:
    ns, _ = run_namespace(spark, "classify")
    return run_classify(_landed(spark, base), quarantine=f"{ns}.envelope_quarantine")


def _records(landed: DataFrame, keep: list[str]) -> DataFrame:
    decoded = decode_envelopes(landed.select(*keep, "body"))
    return explode_envelopes(decoded, keep).withColumn("_m", record_map(F.col("rec")))


def _id_text(m) -> F.Column:
    hits = F.filter(F.map_entries(m), lambda e: F.lower(e["key"]) == F.lit("id"))
    return variant_text(F.get(hits, 0)["value"])


def explode_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of each good envelope: position, id text and number of keys."""
    recs = _records(_landed(spark, base), ["request_id"])
    out = recs.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        _id_text(F.col("_m")).alias("rec_id"),
        F.coalesce(F.size("_m"), F.lit(0)).cast("int").alias("n_keys"),
    )
    return out.dropDuplicates(["request_id", "pos"])


def row_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Each record's 0-based position within its snapshot, as the ordinal writer stores it."""
    recs = _records(_landed(spark, base), ["request_id", "fetched_at"])
    out = recs.select(
        "request_id",
        F.col("fetched_at").alias("timestamp"),
        _id_text(F.col("_m")).alias("rec_id"),
        F.col("pos").cast("long").alias("ordinal"),
    )
    return out.dropDuplicates(["request_id", "ordinal"])


def record_paths(landed: DataFrame) -> DataFrame:
    """Leaf paths of every object record: ``request_id, pos, path`` (copies may repeat)."""
    recs = _records(landed, ["request_id"])
    return leaf_paths(recs, "rec", keep=["request_id", "pos"])


def flatten_nested(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot, every flattened column path and how many records hold it."""
    paths = record_paths(_landed(spark, base))
    return paths.groupBy("request_id", "path").agg(F.countDistinct("pos").cast("int").alias("n_records"))


def drop_prefixed_columns(paths: DataFrame, prefix: str = "tokens.") -> DataFrame:
    """Lowercased flattened columns plus ``timestamp`` per snapshot, minus those under ``prefix``.

    The prefix is literal and includes its dot, so a bare ``tokens`` column and names such as
    ``tokensold`` stay.
    """
    cols = paths.select("request_id", F.lower("path").alias("column"))
    stamped = paths.select("request_id", F.lit("timestamp").alias("column"))
    every = cols.unionByName(stamped).distinct()
    return every.where(~F.col("column").startswith(prefix))


def drop_prefixed(spark: SparkSession, base: str) -> DataFrame:
    landed = _landed(spark, base)
    objects = _records(landed, ["request_id"]).where(F.col("_m").isNotNull())
    paths = leaf_paths(objects, "rec", keep=["request_id", "pos"])
    # snapshots whose object records are all empty still have the stamp column
    holders = objects.select("request_id", F.lit("timestamp").alias("path"))
    return drop_prefixed_columns(paths.select("request_id", "path").unionByName(holders))


def lowercase_columns(spark: SparkSession, base: str) -> DataFrame:
    """Top-level record keys lowercased; the job fails naming keys that collide."""
    recs = _records(_landed(spark, base), ["request_id"]).where(F.col("_m").isNotNull())
    guarded = recs.withColumn("_clash", F.when(has_collision(F.col("_m")), collision_error(F.col("_m"))))
    keys = guarded.select("request_id", "pos", "_clash", F.explode(F.map_keys("_m")).alias("key_original"))
    out = keys.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.col("_clash").cast("string"), F.lower("key_original")).alias("key_lower"),
        "key_original",
    )
    return out.dropDuplicates(["request_id", "pos", "key_lower"])


def unknown_fields_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every record key spelling with usage counts, and whether the type map declares it."""
    known = read_type_map(spark, base).names + [TOKENS_KEY]
    recs = _records(_landed(spark, base), ["request_id"]).where(F.col("_m").isNotNull())
    keys = recs.select("request_id", "pos", F.explode(F.map_keys("_m")).alias("key")).distinct()
    counts = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("request_id").alias("n_snapshots")
    )
    return counts.select(
        "key",
        F.lower("key").alias("key_lower"),
        F.lower("key").isin(known).alias("declared"),
        "n_records",
        "n_snapshots",
    )


def key_spelling_drift(spark: SparkSession, base: str) -> DataFrame:
    """When each record key spelling was first and last seen, by fetch day.

    A spelling that appears late or stops early marks an API field rename; ``declared`` tells
    whether its lowercase form is a declared field (or ``tokens``).
    """
    known = read_type_map(spark, base).names + [TOKENS_KEY]
    recs = _records(_landed(spark, base), ["request_id", "fetched_at"]).where(F.col("_m").isNotNull())
    keys = recs.select(F.to_date("fetched_at").alias("day"), F.explode(F.map_keys("_m")).alias("key"))
    per_day = keys.groupBy("key", "day").agg(F.count(F.lit(1)).alias("_n"))
    out = per_day.groupBy("key").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days")
    )
    return out.select(
        "key", F.lower("key").alias("key_lower"), F.lower("key").isin(known).alias("declared"),
        "first_day", "last_day", "n_days",
    )


# DuckDB SQL stating what the jobs above return, for tests.
CLASSIFY_ENVELOPES_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()}
SELECT request_id, snapshot_id, kind,
       CAST(CASE WHEN kind IN ('ok', 'empty') THEN json_array_length(body, '$.data') ELSE 0 END AS INTEGER) AS n_records
FROM kinds
"""

EXPLODE_RECORDS_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()}
SELECT DISTINCT request_id, CAST(pos AS INTEGER) AS pos, {sqltext.json_field("rec", "id")} AS rec_id,
       CAST(CASE WHEN json_type(rec) = 'OBJECT' THEN len(json_keys(rec)) ELSE 0 END AS INTEGER) AS n_keys
FROM recs
"""

ROW_ORDINAL_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()}
SELECT DISTINCT request_id, fetched_at AS "timestamp", {sqltext.json_field("rec", "id")} AS rec_id,
       CAST(pos AS BIGINT) AS ordinal
FROM recs
"""

LOWERCASE_COLUMNS_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
k AS (SELECT DISTINCT request_id, pos, unnest(json_keys(rec)) AS key_original FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT request_id, CAST(pos AS INTEGER) AS pos, lower(key_original) AS key_lower, key_original FROM k
"""

UNKNOWN_FIELDS_AUDIT_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
k AS (SELECT DISTINCT request_id, pos, unnest(json_keys(rec)) AS key FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT key, lower(key) AS key_lower,
       lower(key) IN (SELECT column_name FROM type_map UNION ALL SELECT 'tokens') AS declared,
       count(*) AS n_records, count(DISTINCT request_id) AS n_snapshots
FROM k GROUP BY key
"""

KEY_SPELLING_DRIFT_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
k AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS day, unnest(json_keys(rec)) AS key
      FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT key, lower(key) AS key_lower,
       lower(key) IN (SELECT column_name FROM type_map UNION ALL SELECT 'tokens') AS declared,
       min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
FROM k GROUP BY key
"""
