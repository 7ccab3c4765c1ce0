"""Operational jobs: scheduler runs, catch-up planning, request and landing audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksnap.functions.urls import had_literal_key, redact_api_key
from ticksnap.functions.values import doubles_equal, seconds_between
from ticksnap.operators.conform import staged_typed
from ticksnap.operators.series import deduplicated
from ticksnap.plans import sqltext
from ticksnap.schema import DECLARED_FIELDS
from ticksnap.sources.tables import read_table, read_type_map

SCHEDULE_START = dt.date(2025, 7, 28)
SCHEDULE_TZ = "Europe/Helsinki"


def scheduled_dates(runs: DataFrame, start: dt.date = SCHEDULE_START, tz: str = SCHEDULE_TZ) -> DataFrame:
    """Every daily logical date of each dag: local midnights in ``tz`` from ``start`` up to the
    dag's latest logical date, as UTC TIMESTAMP_NTZ. One row per (dag_id, logical_date).
    """
    latest = runs.groupBy("dag_id").agg(F.max("logical_date").alias("_latest"))
    last_local_day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("_latest")))
    days = latest.select(
        "dag_id", "_latest", F.explode(F.sequence(F.lit(start), last_local_day)).alias("_day")
    )
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("_day").cast("timestamp_ntz"))
    return days.select("dag_id", utc.alias("logical_date"), "_latest").where(
        F.col("logical_date") <= F.col("_latest")
    ).drop("_latest")


def catchup_plan(spark: SparkSession, base: str) -> DataFrame:
    """Logical dates each dag still has to run: no successful run yet."""
    runs = read_table(spark, base, "etl_runs")
    per_date = runs.groupBy("dag_id", "logical_date").agg(
        F.lit(True).alias("has_runs"), F.max((F.col("state") == "success").cast("int")).alias("_ok")
    )
    dates = scheduled_dates(runs)
    joined = dates.join(per_date, ["dag_id", "logical_date"], "left")
    todo = joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return todo.select("dag_id", "logical_date", F.coalesce("has_runs", F.lit(False)).alias("has_runs"))


def run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Run, date, success, retry and running counts and mean duration of each dag."""
    runs = read_table(spark, base, "etl_runs")
    return runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.countDistinct("logical_date").alias("n_dates"),
        F.countDistinct(F.when(F.col("state") == "success", F.col("logical_date"))).alias("n_success_dates"),
        F.countDistinct(F.when(F.col("try_number") > 1, F.col("logical_date"))).alias("n_retried_dates"),
        F.count_if(F.col("state") == "running").alias("n_running"),
        F.avg(F.when(F.col("ended_at").isNotNull(), seconds_between(F.col("started_at"), F.col("ended_at")))).alias(
            "mean_duration_s"
        ),
    )


def _landed_once(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    landed = read_table(spark, base, "landed_responses")
    return landed.select("request_id", *cols).dropDuplicates(["request_id"])


def landing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch day: files, files landing over a day late, largest and mean lag in seconds."""
    landed = _landed_once(spark, base, "fetched_at", "landed_at")
    lag = seconds_between(F.col("fetched_at"), F.col("landed_at"))
    return landed.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(lag > 86400).alias("n_late"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("mean_lag_s"),
    )


def approx_landing_latency_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate landing-delay percentiles per request endpoint (``unknown`` if unmatched)."""
    landed = _landed_once(spark, base, "fetched_at", "landed_at")
    requests = read_table(spark, base, "fetch_requests").select("request_id", "endpoint")
    joined = landed.join(requests, "request_id", "left")
    lag = seconds_between(F.col("fetched_at"), F.col("landed_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = joined.groupBy(F.coalesce("endpoint", F.lit("unknown")).alias("endpoint")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return out.select("endpoint", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])], "n")


def request_response_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each request with its landed copies, status, first landing and whether its snapshot landed."""
    requests = read_table(spark, base, "fetch_requests").select("request_id", "snapshot_id", "attempt")
    landed = read_table(spark, base, "landed_responses")
    per_request = landed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("landed_copies"),
        F.max("status").alias("status"),
        F.min("landed_at").alias("first_landed_at"),
    )
    snapshots = landed.select("snapshot_id").distinct().withColumn("snapshot_landed", F.lit(True))
    out = requests.join(per_request, "request_id", "left").join(snapshots, "snapshot_id", "left")
    return out.select(
        "request_id",
        "snapshot_id",
        "attempt",
        F.coalesce("landed_copies", F.lit(0)).alias("landed_copies"),
        "status",
        "first_landed_at",
        F.coalesce("snapshot_landed", F.lit(False)).alias("snapshot_landed"),
    )


def redact_request_urls(spark: SparkSession, base: str) -> DataFrame:
    """Request URLs with every ``apiKey`` value masked, and whether a real key was present."""
    requests = read_table(spark, base, "fetch_requests")
    return requests.select(
        "request_id",
        redact_api_key(F.col("url")).alias("url_redacted"),
        had_literal_key(F.col("url")).alias("had_key"),
    )


def reconcile_staged_stored(spark: SparkSession, base: str) -> DataFrame:
    """Staged records already stored under the same (timestamp, id), with differing columns."""
    type_map = read_type_map(spark, base)
    staged = staged_typed(read_table(spark, base, "snapshot_records"), type_map, reject=False)
    stored = deduplicated(read_table(spark, base, "market_timeseries"))
    compared = [f for f in type_map.fields if f.name not in ("timestamp", "id")]
    right = stored.select(
        "timestamp", "id", F.col("index").alias("stored_index"), *[F.col(f.name).alias(f"s_{f.name}") for f in compared]
    )
    joined = staged.join(right, ["timestamp", "id"])
    flags = []
    for f in compared:
        a, b = F.col(f.name), F.col(f"s_{f.name}")
        same = doubles_equal(a, b) if f.type_name == "double" else F.coalesce(a.eqNullSafe(b), F.lit(False))
        flags.append(F.when(~same, F.lit(f.name)))
    mismatched = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select("snapshot_id", "row_pos", "timestamp", "id", "stored_index", mismatched.alias("mismatched"))


def stored_per_run(runs: DataFrame, mt: DataFrame, tz: str = SCHEDULE_TZ) -> DataFrame:
    """Rows and snapshots stored between the start and end of each successful run.

    Run times are UTC and stamps are wall-clock time in ``tz``. Stored rows are first counted per
    stamp; runs meet them by the days they cover, so the range test only sees rows of those days.
    """
    ok = runs.where("state = 'success'").select(
        "run_id", "dag_id", "logical_date",
        *[F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col(c)).alias(f"_{c}") for c in ("started_at", "ended_at")],
    )
    span = F.sequence(F.to_date("_started_at"), F.to_date("_ended_at"))
    days = ok.where("_ended_at >= _started_at").select("run_id", "_started_at", "_ended_at", F.explode(span).alias("_day"))
    stamps = mt.groupBy("timestamp").agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", F.to_date("timestamp"))
    within = days.join(stamps, "_day").where(F.col("timestamp").between(F.col("_started_at"), F.col("_ended_at")))
    stored = within.groupBy("run_id").agg(F.count(F.lit(1)).alias("_snapshots"), F.sum("_n").alias("_rows"))
    return ok.join(stored, "run_id", "left").select(
        "run_id", "dag_id", "logical_date",
        F.coalesce("_snapshots", F.lit(0)).alias("n_snapshots"), F.coalesce("_rows", F.lit(0)).alias("n_rows"),
    )


def run_stored_rows(spark: SparkSession, base: str) -> DataFrame:
    """What each successful scheduler run of a data folder really stored."""
    return stored_per_run(read_table(spark, base, "etl_runs"), read_table(spark, base, "market_timeseries"))


# DuckDB SQL stating what the jobs above return, for tests.
RUN_STORED_ROWS_SQL = """
WITH r AS (SELECT run_id, dag_id, logical_date, (started_at AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Helsinki' AS s,
                  (ended_at AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Helsinki' AS e FROM etl_runs WHERE state = 'success')
SELECT run_id, dag_id, logical_date, count(DISTINCT m."timestamp") AS n_snapshots, count(m."timestamp") AS n_rows
FROM r LEFT JOIN market_timeseries m ON m."timestamp" BETWEEN r.s AND r.e GROUP BY run_id, dag_id, logical_date
"""

CATCHUP_PLAN_SQL = """
WITH latest AS (SELECT dag_id, max(logical_date) AS latest FROM etl_runs GROUP BY dag_id),
days AS (
  SELECT dag_id, latest,
         (CAST(unnest(generate_series(DATE '2025-07-28',
                 CAST((latest AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Helsinki' AS DATE), INTERVAL 1 DAY)) AS DATE)
          ::TIMESTAMP AT TIME ZONE 'Europe/Helsinki') AT TIME ZONE 'UTC' AS logical_date
  FROM latest),
runs AS (SELECT dag_id, logical_date, max(CASE WHEN state = 'success' THEN 1 ELSE 0 END) AS ok
         FROM etl_runs GROUP BY dag_id, logical_date)
SELECT d.dag_id, d.logical_date, r.dag_id IS NOT NULL AS has_runs
FROM days d LEFT JOIN runs r ON r.dag_id = d.dag_id AND r.logical_date = d.logical_date
WHERE d.logical_date <= d.latest AND coalesce(r.ok, 0) = 0
"""

RUN_OUTCOMES_SQL = """
SELECT dag_id, count(*) AS n_runs, count(DISTINCT logical_date) AS n_dates,
       count(DISTINCT CASE WHEN state = 'success' THEN logical_date END) AS n_success_dates,
       count(DISTINCT CASE WHEN try_number > 1 THEN logical_date END) AS n_retried_dates,
       count(*) FILTER (WHERE state = 'running') AS n_running,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (WHERE ended_at IS NOT NULL) AS mean_duration_s
FROM etl_runs GROUP BY dag_id
"""

LANDING_LATENCY_SQL = """
WITH l AS (SELECT DISTINCT request_id, fetched_at, landed_at FROM landed_responses),
g AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS lag FROM l)
SELECT fetch_date, count(*) AS n_files, count(*) FILTER (WHERE lag > 86400) AS n_late,
       max(lag) AS max_lag_s, avg(lag) AS mean_lag_s
FROM g GROUP BY fetch_date
"""

REQUEST_RESPONSE_AUDIT_SQL = """
WITH per AS (SELECT request_id, count(*) AS landed_copies, max(status) AS status, min(landed_at) AS first_landed_at
             FROM landed_responses GROUP BY request_id),
snaps AS (SELECT DISTINCT snapshot_id FROM landed_responses)
SELECT r.request_id, r.snapshot_id, r.attempt, coalesce(p.landed_copies, 0) AS landed_copies, p.status,
       p.first_landed_at, r.snapshot_id IN (SELECT snapshot_id FROM snaps) AS snapshot_landed
FROM fetch_requests r LEFT JOIN per p ON p.request_id = r.request_id
"""

REDACT_REQUEST_URLS_SQL = r"""
SELECT request_id, regexp_replace(url, '([?&]apiKey=)[^&]*', '\1***', 'g') AS url_redacted,
       len(list_filter(regexp_extract_all(url, '[?&]apiKey=([^&]*)', 1), lambda v: v <> '{api_key}')) > 0 AS had_key
FROM fetch_requests
"""

def _mismatch_terms() -> str:
    terms = []
    for name, type_name, _ in DECLARED_FIELDS:
        if name in ("timestamp", "id"):
            continue
        a, b = f's."{name}"', f'm."{name}"'
        if type_name == "double":
            same = (
                f"(({a} IS NULL AND {b} IS NULL) OR (isnan({a}) AND isnan({b})) OR {a} = {b} "
                f"OR (isfinite({a}) AND isfinite({b}) AND abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b}))))"
            )
        else:
            same = f"({a} IS NOT DISTINCT FROM {b})"
        terms.append(f"CASE WHEN coalesce({same}, false) THEN NULL ELSE '{name}' END")
    return ", ".join(terms)


RECONCILE_STAGED_STORED_SQL = f"""
WITH {sqltext.DEDUP_STORED_CTE.strip()},
staged AS (SELECT DISTINCT * FROM snapshot_records),
s AS (SELECT snapshot_id, row_pos, {sqltext.typed_text_columns()} FROM staged)
SELECT s.snapshot_id, s.row_pos, s."timestamp", s.id, m."index" AS stored_index,
       list_filter([{_mismatch_terms()}], lambda x: x IS NOT NULL) AS mismatched
FROM s JOIN d m ON m."timestamp" = s."timestamp" AND m.id = s.id
"""
