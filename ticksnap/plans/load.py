"""Load jobs: landed responses and staged records into the stored time-series table.

Each job is a function of DataFrames and table names (``run_*``/``load_*``), plus a function of
``(spark, base)`` that runs it over the tables of a data folder into a fresh namespace and
returns the result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksnap.functions.envelope import BAD_KINDS
from ticksnap.operators.conform import staged_typed
from ticksnap.operators.decode import landed_records
from ticksnap.operators.keys import assign_serial, insert_ignore_rows
from ticksnap.plans import sqltext
from ticksnap.plans.workspace import run_namespace
from ticksnap.schema import DECLARED_FIELDS, DEFAULT_TYPE_MAP, RECORD_COLUMNS, TypeMap, stored_schema
from ticksnap.functions.values import nan_to_null as nan_to_null_frame
from ticksnap.operators.reshape import shortest_length, unzip_columns
from ticksnap.sinks.tables import append_table, ensure_table, next_serial_start, replace_table_location
from ticksnap.sources.tables import read_table, read_type_map

STORED_ORDER = ["index", *RECORD_COLUMNS, "snapshot_date"]

def _stored(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", F.to_date("timestamp")).select(*STORED_ORDER)


def run_snapshot_etl(
    landed: DataFrame,
    target: str,
    quarantine: str | None = None,
    rejected: str | None = None,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
) -> DataFrame:
    """Load landed API responses into ``target``; returns the rows appended.

    One parse of the bodies gives typed records and the kind of every envelope. Bad bodies go to
    ``quarantine`` with their kind as the reason; snapshots with a NULL required field go whole
    to ``rejected``; the other records are numbered after the target's largest ``index`` in the
    order (timestamp, request_id, position) and appended, partitioned by ``snapshot_date``.
    An undeclared record key fails the run before anything is written.
    """
    spark = landed.sparkSession
    ensure_table(spark, target, stored_schema(type_map), ["snapshot_date"])
    rows = landed_records(landed, type_map).checkpoint(eager=True)
    if quarantine:
        bad = rows.where(F.col("kind").isin(*BAD_KINDS)).select(
            "request_id", "snapshot_id", "kind", "source_file"
        )
        append_table(bad, quarantine)
    records = rows.where(F.col("pos").isNotNull())
    if rejected:
        append_table(records.where("rejected").drop("rejected", "kind"), rejected)
    accepted = records.where(~F.col("rejected"))
    start = next_serial_start(spark, target)
    numbered = assign_serial(accepted, ["timestamp", "request_id", "pos"], "index", start)
    added = _stored(numbered)
    append_table(added, target)
    return added


def snapshot_etl(spark: SparkSession, base: str) -> DataFrame:
    """Load every landed response of a data folder into a new table and read it back."""
    ns, _ = run_namespace(spark, "snapshot_etl")
    target = f"{ns}.market_timeseries"
    run_snapshot_etl(
        read_table(spark, base, "landed_responses"),
        target,
        quarantine=f"{ns}.landed_quarantine",
        rejected=f"{ns}.rejected_snapshots",
        type_map=read_type_map(spark, base),
    )
    return spark.table(target)


def loaded_records(landed: DataFrame, type_map: TypeMap = DEFAULT_TYPE_MAP) -> DataFrame:
    """The typed rows a snapshot load would append, without numbering or writing them."""
    rows = landed_records(landed, type_map)
    return rows.where(F.col("pos").isNotNull() & ~F.col("rejected"))


def top_price_ranked(spark: SparkSession, base: str, max_rank: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` loadable records ranked ``max_rank`` or better with the highest price.

    Sorted by price descending (NULLs last, NaN above every number), then id, then timestamp.
    """
    rows = loaded_records(read_table(spark, base, "landed_responses"), read_type_map(spark, base))
    top = (
        rows.where(F.col("rank") <= max_rank)
        .orderBy(F.col("priceusd").desc_nulls_last(), F.col("id").asc(), F.col("timestamp").asc())
        .limit(k)
    )
    return top.select(*RECORD_COLUMNS)


def run_ordinal_load(landed: DataFrame, target: str, type_map: TypeMap = DEFAULT_TYPE_MAP) -> DataFrame:
    """The uncast load path: records with their 0-based position as ``index``.

    Values must convert strictly (integers without fractions; numbers without type suffixes);
    any value that does not, or a NULL required field, rejects the whole snapshot, as a typed
    target table would refuse it. Returns the rows appended.
    """
    spark = landed.sparkSession
    ensure_table(spark, target, stored_schema(type_map), ["snapshot_date"])
    rows = landed_records(landed, type_map, strict=True, on_unknown="ignore")
    accepted = rows.where(F.col("pos").isNotNull() & ~F.col("rejected"))
    added = _stored(accepted.withColumn("index", F.col("pos").cast("long")))
    added = added.checkpoint(eager=True)
    append_table(added, target)
    return added


def snapshot_etl_ordinal(spark: SparkSession, base: str) -> DataFrame:
    ns, _ = run_namespace(spark, "ordinal")
    target = f"{ns}.market_timeseries"
    run_ordinal_load(read_table(spark, base, "landed_responses"), target, read_type_map(spark, base))
    return spark.table(target)


def typed_staged(staged: DataFrame, type_map: TypeMap, reject: bool = True) -> DataFrame:
    """Staged text records typed by the type map, copies removed, rejection flagged."""
    return staged_typed(staged, type_map, reject=reject)


def run_staged_load(staged: DataFrame, target: str, type_map: TypeMap, rejected: str | None = None) -> DataFrame:
    """Load staged text records: cast, reject whole snapshots, number, append.

    ``index`` continues after the target's largest value in the order
    (timestamp, snapshot_id, row_pos). Returns the rows appended.
    """
    spark = staged.sparkSession
    ensure_table(spark, target, stored_schema(type_map), ["snapshot_date"])
    rows = typed_staged(staged, type_map).checkpoint(eager=True)
    if rejected:
        append_table(rows.where("rejected").drop("rejected"), rejected)
    accepted = rows.where(~F.col("rejected"))
    start = next_serial_start(spark, target)
    numbered = assign_serial(accepted, ["timestamp", "snapshot_id", "row_pos"], "index", start)
    added = _stored(numbered)
    append_table(added, target)
    return added


def staged_records_load(spark: SparkSession, base: str) -> DataFrame:
    ns, _ = run_namespace(spark, "staged")
    target = f"{ns}.market_timeseries"
    run_staged_load(
        read_table(spark, base, "snapshot_records"),
        target,
        read_type_map(spark, base),
        rejected=f"{ns}.rejected_snapshots",
    )
    return spark.table(target)


def run_insert_ignore_load(staged: DataFrame, target: str, type_map: TypeMap) -> DataFrame:
    """Add staged records whose (timestamp, id) is not stored yet nor earlier in the batch.

    Earlier means smaller (snapshot_id, row_pos). The added rows are numbered after the target's
    largest ``index`` by (timestamp, snapshot_id, row_pos) and appended. Running it again adds
    nothing. Returns the rows appended.
    """
    spark = staged.sparkSession
    rows = typed_staged(staged, type_map).checkpoint(eager=True)  # read several times below
    accepted = rows.where(~F.col("rejected")).drop("rejected").withColumn(
        "snapshot_date", F.to_date("timestamp")
    )
    stored = spark.table(target)
    fresh = insert_ignore_rows(
        accepted, stored, ["timestamp", "id"], ["snapshot_id", "row_pos"], prune_on="snapshot_date"
    )
    start = next_serial_start(spark, target)
    numbered = assign_serial(fresh, ["timestamp", "snapshot_id", "row_pos"], "index", start)
    added = _stored(numbered)
    append_table(added, target)
    return added


def _copy_stored(spark: SparkSession, base: str, target: str) -> None:
    ensure_table(spark, target, stored_schema(), ["snapshot_date"])
    rows = read_table(spark, base, "market_timeseries").select(*STORED_ORDER)
    append_table(rows, target, cluster_by=["snapshot_date", "timestamp"])


def insert_ignore_load(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the staged records of a data folder into a copy of its stored table, twice.

    Returns the rows the first run added; the second run adds none.
    """
    ns, _ = run_namespace(spark, "insert_ignore")
    target = f"{ns}.market_timeseries"
    _copy_stored(spark, base, target)
    before = next_serial_start(spark, target)
    staged = read_table(spark, base, "snapshot_records")
    type_map = read_type_map(spark, base)
    run_insert_ignore_load(staged, target, type_map)
    run_insert_ignore_load(staged, target, type_map)
    return spark.table(target).where(F.col("index") >= before)


BATCH_LISTS = ["timestamp", "id", "rank", "symbol", "name", "priceusd", "marketcapusd"]


def breaks_required(required: list[str]) -> Column:
    """Whether a column batch holds a row that lacks a value in a ``required`` column."""
    length = shortest_length(BATCH_LISTS)
    bad = F.lit(False)
    for c in required:
        lst = F.col(c)
        head = F.slice(lst, 1, F.greatest(length, F.lit(1)))
        holes = F.exists(head, lambda x: x.isNull() | (x.cast("string") == F.lit("nan")))
        bad = bad | ((length > 0) & (lst.isNull() | holes))
    return F.coalesce(bad, F.lit(False))


def batch_rows(batches: DataFrame, required: list[str]) -> DataFrame:
    """Unzip column batches into rows with NaN as NULL, dropping batches that break a required
    column. The check runs on the lists themselves, so it needs no shuffle.
    """
    good = batches.where(~breaks_required(required))
    rows = unzip_columns(good, BATCH_LISTS, keep=["batch_id", "target"])
    return nan_to_null_frame(rows)


def run_column_batch_insert(
    batches: DataFrame, table_for: dict[str, str] | None = None, required: list[str] | None = None
) -> DataFrame:
    """Bulk insert column-wise batches into the tables they name, skipping conflicts.

    Rows are unzipped up to the shortest list, NaN becomes NULL, and a batch with NULL in a
    required column adds nothing. A row is added unless its target already holds its
    (timestamp, id) or an earlier row (smaller batch_id, pos) does. Columns the batches lack are
    not sent: ``index`` continues the target's sequence and ``snapshot_date`` follows the stamp.
    ``table_for`` maps a batch's ``target`` to a catalog table name (identity by default).
    All batches of one target are written by one job, so each commits whole or not at all.
    Returns the added rows.
    """
    spark = batches.sparkSession
    required = required or ["timestamp", "id", "rank", "symbol", "name"]
    rows = batch_rows(batches, required).checkpoint(eager=True)
    targets = [r["target"] for r in rows.select("target").distinct().collect()]
    added_all = None
    for target in targets:
        table = (table_for or {}).get(target, target)
        mine = rows.where(F.col("target") == target).drop("target")
        mine = mine.withColumn("snapshot_date", F.to_date("timestamp"))
        fresh = insert_ignore_rows(mine, spark.table(table), ["timestamp", "id"], ["batch_id", "pos"], "snapshot_date")
        fresh = fresh.checkpoint(eager=True)
        start = next_serial_start(spark, table)
        numbered = assign_serial(fresh, ["batch_id", "pos"], "index", start)
        append_table(numbered.drop("batch_id", "pos"), table)
        out = fresh.select("batch_id", "pos", *BATCH_LISTS)
        added_all = out if added_all is None else added_all.unionByName(out)
    if added_all is None:
        return spark.createDataFrame([], rows.drop("target").select("batch_id", "pos", *BATCH_LISTS).schema)
    return added_all


def column_batch_insert(spark: SparkSession, base: str) -> DataFrame:
    """Insert the column batches of a data folder into a copy of its stored table."""
    ns, _ = run_namespace(spark, "column_batch")
    _copy_stored(spark, base, f"{ns}.market_timeseries")
    batches = read_table(spark, base, "column_batches")
    targets = [r["target"] for r in batches.select("target").distinct().collect()]
    table_for = {t: f"{ns}.{t}" for t in targets}
    for t in targets:
        ensure_table(spark, table_for[t], stored_schema(), ["snapshot_date"])
    return run_column_batch_insert(batches, table_for)


def run_atomic_load(staged: DataFrame, target: str, type_map: TypeMap) -> DataFrame:
    """Load each staged snapshot all-or-nothing and report which ones committed.

    Returns ``snapshot_id, n_records, loaded, n_rejected_rows``. Committed snapshots are
    appended by one write job; a rejected snapshot writes nothing.
    """
    spark = staged.sparkSession
    ensure_table(spark, target, stored_schema(type_map), ["snapshot_date"])
    rows = typed_staged(staged, type_map).checkpoint(eager=True)
    missing = F.lit(False)
    for c in type_map.required:
        missing = missing | F.col(c).isNull()
    report = rows.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(missing).alias("n_rejected_rows"),
    ).withColumn("loaded", F.col("n_rejected_rows") == 0)
    accepted = rows.where(~F.col("rejected"))
    start = next_serial_start(spark, target)
    numbered = assign_serial(accepted, ["timestamp", "snapshot_id", "row_pos"], "index", start)
    append_table(_stored(numbered), target)
    return report.select("snapshot_id", "n_records", "loaded", "n_rejected_rows")


def atomic_load(spark: SparkSession, base: str) -> DataFrame:
    ns, _ = run_namespace(spark, "atomic")
    report = run_atomic_load(
        read_table(spark, base, "snapshot_records"), f"{ns}.market_timeseries", read_type_map(spark, base)
    )
    return report.checkpoint(eager=True)


def ensure_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Ensure the table, append the stored rows, ensure it again; read it back."""
    ns, _ = run_namespace(spark, "ensure")
    target = f"{ns}.market_timeseries"
    ensure_table(spark, target, stored_schema(), ["snapshot_date"])
    append_table(read_table(spark, base, "market_timeseries"), target, cluster_by=["snapshot_date", "timestamp"])
    ensure_table(spark, target, stored_schema(), ["snapshot_date"])
    return spark.table(target).select(*STORED_ORDER)


def append_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Append the stored rows to a new table twice, the second time with columns reversed."""
    ns, _ = run_namespace(spark, "append")
    target = f"{ns}.market_copy"
    mt = read_table(spark, base, "market_timeseries")
    append_table(mt, target)
    append_table(mt.select(*reversed(mt.columns)), target)
    return spark.table(target).select(*STORED_ORDER)


def rebuild_partitioned(spark: SparkSession, table: str, location: str) -> None:
    """Rewrite ``table`` as Parquet partitioned by the date of ``timestamp`` at ``location``.

    The rows are range-partitioned on (snapshot_date, timestamp) first, so each task writes few
    date folders and a busy date is split across tasks. The table is switched to the new files
    only after the write job has committed; the old files are left in place.
    """
    current = spark.table(table)
    rows = current.withColumn("snapshot_date", F.to_date("timestamp")).select(*STORED_ORDER)
    ordered = rows.repartitionByRange("snapshot_date", "timestamp")
    ordered.write.mode("errorifexists").partitionBy("snapshot_date").parquet(location)
    replace_table_location(spark, table, location)


def rebuild_partitioned_table(spark: SparkSession, base: str) -> DataFrame:
    ns, folder = run_namespace(spark, "rebuild")
    table = f"{ns}.market_timeseries"
    old_layout = f"{folder}/market_timeseries_flat"
    read_table(spark, base, "market_timeseries").write.parquet(old_layout)
    spark.catalog.createTable(table, path=old_layout, source="parquet")
    rebuild_partitioned(spark, table, f"{folder}/market_timeseries_by_date")
    return spark.table(table).select(*STORED_ORDER)


# DuckDB SQL stating what the jobs above return, for tests.
_LOADED_CTE = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
typed AS (SELECT request_id, pos, fetched_at AS "timestamp", {sqltext.json_typed_columns("rec")} FROM recs),
ok AS (SELECT * FROM typed QUALIFY bool_and({sqltext.required_present()}) OVER (PARTITION BY request_id))
"""

SNAPSHOT_ETL_SQL = f"""{_LOADED_CTE}
SELECT row_number() OVER (ORDER BY "timestamp", request_id, pos) AS "index", {sqltext.STORED_SELECT},
       CAST("timestamp" AS DATE) AS snapshot_date
FROM ok
"""

TOP_PRICE_RANKED_SQL = f"""{_LOADED_CTE}
SELECT {sqltext.STORED_SELECT} FROM ok WHERE rank <= 10
ORDER BY priceusd DESC NULLS LAST, id ASC, "timestamp" ASC LIMIT 20
"""

_STRICT_OK = " AND ".join(
    f'(raw_{n} IS NULL OR "{n}" IS NOT NULL)' for n, _, _ in DECLARED_FIELDS if n != "timestamp"
)

SNAPSHOT_ETL_ORDINAL_SQL = f"""
WITH {sqltext.LANDED_RECORDS_CTE.strip()},
typed AS (SELECT request_id, pos, fetched_at AS "timestamp", {sqltext.json_typed_columns("rec", strict_values=True)},
                 {sqltext.json_raw_columns("rec")} FROM recs),
ok AS (SELECT * FROM typed
       QUALIFY bool_and({sqltext.required_present()} AND {_STRICT_OK}) OVER (PARTITION BY request_id))
SELECT CAST(pos AS BIGINT) AS "index", {sqltext.STORED_SELECT}, CAST("timestamp" AS DATE) AS snapshot_date FROM ok
"""

_STAGED_CTE = f"""
WITH staged AS (SELECT DISTINCT * FROM snapshot_records),
typed AS (SELECT snapshot_id, row_pos, {sqltext.typed_text_columns()} FROM staged),
ok AS (SELECT * FROM typed QUALIFY bool_and({sqltext.required_present()}) OVER (PARTITION BY snapshot_id))
"""

STAGED_RECORDS_SQL = f"{_STAGED_CTE} SELECT * FROM ok"

STAGED_RECORDS_LOAD_SQL = f"""{_STAGED_CTE}
SELECT row_number() OVER (ORDER BY "timestamp", snapshot_id, row_pos) AS "index", {sqltext.STORED_SELECT},
       CAST("timestamp" AS DATE) AS snapshot_date
FROM ok
"""

INSERT_IGNORE_LOAD_SQL = f"""{_STAGED_CTE},
fresh AS (SELECT * FROM ok o
          WHERE NOT EXISTS (SELECT 1 FROM market_timeseries m WHERE m."timestamp" = o."timestamp" AND m.id = o.id)
          QUALIFY row_number() OVER (PARTITION BY "timestamp", id ORDER BY snapshot_id, row_pos) = 1)
SELECT (SELECT max("index") FROM market_timeseries) + row_number() OVER (ORDER BY "timestamp", snapshot_id, row_pos)
       AS "index", {sqltext.STORED_SELECT}, CAST("timestamp" AS DATE) AS snapshot_date
FROM fresh
"""

ATOMIC_LOAD_SQL = f"""
WITH staged AS (SELECT DISTINCT * FROM snapshot_records),
typed AS (SELECT snapshot_id, row_pos, {sqltext.typed_text_columns()} FROM staged)
SELECT snapshot_id, count(*) AS n_records, bool_and({sqltext.required_present()}) AS loaded,
       count(*) FILTER (WHERE NOT ({sqltext.required_present()})) AS n_rejected_rows
FROM typed GROUP BY snapshot_id
"""

_BATCH_ROWS = """
WITH b AS (SELECT *, least(len("timestamp"), len(id), len(rank), len(symbol), len(name), len(priceusd),
                           len(marketcapusd)) AS l FROM column_batches),
p AS (SELECT *, unnest(range(CAST(l AS BIGINT))) AS pos FROM b WHERE l > 0),
r AS (SELECT batch_id, CAST(pos AS INTEGER) AS pos, "timestamp"[pos + 1] AS "timestamp",
             nullif(id[pos + 1], 'nan') AS id, rank[pos + 1] AS rank, nullif(symbol[pos + 1], 'nan') AS symbol,
             nullif(name[pos + 1], 'nan') AS name,
             CASE WHEN isnan(priceusd[pos + 1]) THEN NULL ELSE priceusd[pos + 1] END AS priceusd,
             CASE WHEN isnan(marketcapusd[pos + 1]) THEN NULL ELSE marketcapusd[pos + 1] END AS marketcapusd
      FROM p),
good AS (SELECT * FROM r QUALIFY bool_and("timestamp" IS NOT NULL AND id IS NOT NULL AND rank IS NOT NULL
                                          AND symbol IS NOT NULL AND name IS NOT NULL) OVER (PARTITION BY batch_id))
"""

BATCH_RECORDS_SQL = f"{_BATCH_ROWS} SELECT *, (SELECT any_value(target) FROM b WHERE b.batch_id = good.batch_id) AS target FROM good"

COLUMN_BATCH_INSERT_SQL = f"""{_BATCH_ROWS}
SELECT batch_id, pos, "timestamp", id, rank, symbol, name, priceusd, marketcapusd FROM good g
WHERE NOT EXISTS (SELECT 1 FROM market_timeseries m WHERE m."timestamp" = g."timestamp" AND m.id = g.id)
QUALIFY row_number() OVER (PARTITION BY "timestamp", id ORDER BY batch_id, pos) = 1
"""

STORED_ROWS_SQL = "SELECT * FROM market_timeseries"

APPEND_TABLE_SQL = "SELECT * FROM market_timeseries UNION ALL SELECT * FROM market_timeseries"
