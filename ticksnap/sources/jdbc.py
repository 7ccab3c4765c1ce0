"""Read a relational table over JDBC in parallel ranges, with filters evaluated by the database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """A JDBC table (or query) as a DataFrame.

    With ``partition_column`` the read is split into ``num_partitions`` ranges of that numeric
    column; bounds default to its minimum and maximum, read with one small query. The bounds
    only set the stride: rows outside them fall into the first or last range, so no row is lost
    or read twice. Filters applied to the result with ``where`` are pushed to the database
    (``PushedFilters`` in the plan).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = {"url": url, "fetchsize": str(fetchsize), **dict(properties or {})}
    source = {"dbtable": table} if table else {"query": query}
    if partition_column:
        if lower_bound is None or upper_bound is None:
            relation = table if table else f"({query}) q"
            bounds = (
                spark.read.format("jdbc")
                .options(**opts)
                .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {relation}")
                .load()
                .first()
            )
            lower_bound = int(bounds["lo"]) if bounds["lo"] is not None else 0
            upper_bound = int(bounds["hi"]) + 1 if bounds["hi"] is not None else 1
        if table is None:
            source = {"dbtable": f"({query}) q"}
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))),
        )
    return spark.read.format("jdbc").options(**opts).options(**source).load()
