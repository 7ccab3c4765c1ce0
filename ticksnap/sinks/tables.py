"""Table sinks: create, append by name, switch to rebuilt files.

Tables are Parquet tables in the session catalog. Every append is one Spark write job; the
file committer publishes a job's files only when all its tasks succeeded, so a failed job leaves
the table as it was. Checks that must reject a load run before the write, as aggregates.

Plain Parquet tables have no transactions: jobs that read the target and then append (serial
numbers, conflict skipping) assume a single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; safe to repeat."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{loc}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> bool:
    """Create the Parquet table ``name`` with ``schema`` if it does not exist.

    Returns True when the table was created. An existing table is never dropped, emptied or
    changed. The namespace part of ``name`` is created too.
    """
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0])
    existed = spark.catalog.tableExists(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet{parts}{loc}")
    return not existed


def conform_to_table(df: DataFrame, table_schema: T.StructType, table: str = "target") -> DataFrame:
    """Reorder ``df`` to the table's columns by name; columns not sent become NULL.

    A column of ``df`` the table lacks is an error naming it, raised before anything is written. Types are
    left as they are: Spark widens them on insert and refuses what could lose values, such as text for a number.
    """
    names = {f.name for f in table_schema.fields}
    unknown = [c for c in df.columns if c not in names]
    if unknown:
        raise ValueError(f"columns not in table {table}: {', '.join(unknown)}")
    sent = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in sent else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in table_schema.fields
        ]
    )


def append_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] | None = None
) -> None:
    """Append ``df`` to table ``name`` matching columns by name, creating the table if missing.

    ``cluster_by`` range-partitions the rows first (for instance on the table's date partition
    column, then a finer column), so each task writes a few neighbouring partition folders
    instead of a small file in every one; the sampled ranges also split a very large partition
    value over several tasks. Rows that already arrive range-partitioned need no clustering.
    """
    spark = df.sparkSession
    if cluster_by:
        df = df.repartitionByRange(*cluster_by)
    if not spark.catalog.tableExists(name):
        if "." in name:
            ensure_namespace(spark, name.rsplit(".", 1)[0])
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(name)
        return
    target_schema = spark.table(name).schema
    conform_to_table(df, target_schema, name).write.insertInto(name)


def next_serial_start(spark: SparkSession, table: str, column: str = "index") -> int:
    """One more than the largest value of ``column`` in ``table`` (1 for an empty table)."""
    top = spark.table(table).agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def replace_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Point the external table ``name`` at files already written to ``location``, or create it there.

    This is one change to one catalog entry: a reader finds the old files or the new ones, never no
    table, and no files are removed. Partition folders are found by their names (``date=2025-08-01``) and
    pruned as usual. A managed table is refused, because its files belong to it, and so is one declared
    with ``PARTITIONED BY``, whose partitions each have a catalog entry and location of their own.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=spark.read.parquet(location).schema)
        return
    kind = spark.catalog.getTable(name).tableType
    if kind and kind.upper() == "MANAGED":
        raise ValueError(f"table {name} is managed; only external tables can be relocated")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"table {name} keeps a location for each partition; create it without PARTITIONED BY")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
