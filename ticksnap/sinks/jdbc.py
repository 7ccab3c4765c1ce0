"""Append to a relational table over JDBC, all or nothing.

Spark's JDBC writer commits each partition on its own, so a failed job can leave part of a
batch behind. The append therefore writes a staging table first (in bounded batches, with a
bounded number of connections) and publishes it with a single ``INSERT ... SELECT`` statement
run in one transaction on the driver; the staging table is dropped afterwards. Columns are
matched by name; columns the batch does not send (such as a serial key) take the table's
defaults; a column the table lacks is an error naming it, raised before anything is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def _execute(spark: SparkSession, url: str, properties: Mapping[str, str], statements: list[str]) -> None:
    """Run statements in one transaction over a driver-side JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    driver = properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def table_columns(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> list[str]:
    """Column names of a database table, from a query returning no rows."""
    probe = spark.read.format("jdbc").options(url=url, query=f"SELECT * FROM {table} WHERE 1 = 0", **properties).load()
    return probe.columns


def publish_statement(table: str, staging: str, columns: Mapping[str, str], quote: Callable[[str], str]) -> str:
    """The statement that moves all staged rows; ``columns`` maps staged names to the table's."""
    into, staged = (", ".join(map(quote, names)) for names in (columns.values(), columns))
    return f"INSERT INTO {table} ({into}) SELECT {staged} FROM {staging}"


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Append ``df`` to the database table ``table`` by column name, all or nothing."""
    spark = df.sparkSession
    props = dict(properties or {})
    target_cols = {c.lower(): c for c in table_columns(spark, url, table, props)}
    unknown = [c for c in df.columns if c.lower() not in target_cols]
    if unknown:
        raise ValueError(f"columns not in table {table}: {', '.join(unknown)}")
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    quote = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    writer = df.coalesce(num_partitions).write.format("jdbc").mode("errorifexists")
    try:
        writer.options(url=url, dbtable=staging, batchsize=str(batchsize), **props).save()
        columns = {c: target_cols[c.lower()] for c in df.columns}
        _execute(spark, url, props, [publish_statement(table, staging, columns, quote)])
    finally:
        _execute(spark, url, props, [f"DROP TABLE IF EXISTS {staging}"])
