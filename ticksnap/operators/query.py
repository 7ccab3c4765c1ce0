"""Filter, sort and limit over any table, with PostgreSQL's NULL order.

``general_query`` composes ``SELECT columns FROM source WHERE predicate ORDER BY keys`` from its
parts and runs it with ``spark.sql``; values travel as bound parameters (``:name`` markers), never
spliced into the text. The source is a DataFrame, so the predicate may use columns the
selection leaves out. Query text itself is trusted input: ``spark.sql`` runs whatever it is given.

Sorting follows PostgreSQL: NULLs last ascending and first descending. NaN sorts above every
number and strings compare in binary order, which is what Spark does natively.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SortKey = str | tuple[str, str]


def _key(k: SortKey) -> tuple[str, str]:
    if isinstance(k, tuple):
        name, direction = k
    else:
        parts = k.split()
        name, direction = parts[0], (parts[1] if len(parts) > 1 else "asc")
    direction = direction.lower()
    if direction not in ("asc", "desc"):
        raise ValueError(f"sort direction must be asc or desc, got {direction!r}")
    return name.strip("`"), direction


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    """Sort expressions with PostgreSQL's NULL order for ``keys`` like ``"price desc"``."""
    out = []
    for k in keys:
        name, direction = _key(k)
        c = F.col(f"`{name}`")
        out.append(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_first())
    return out


def _sort_sql(keys: Sequence[SortKey]) -> str:
    parts = []
    for k in keys:
        name, direction = _key(k)
        parts.append(f"`{name}` ASC NULLS LAST" if direction == "asc" else f"`{name}` DESC NULLS FIRST")
    return ", ".join(parts)


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where ``predicate`` is true (NULL and false both drop the row)."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def sort_rows(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """All rows in the order of ``keys``; a global sort, range-partitioned by Spark."""
    return df.orderBy(*sort_columns(keys))


def limit_rows(df: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` rows; ``None`` and ``0`` both mean all rows.

    After a sort this plans as a top-k (``TakeOrderedAndProject``): each task keeps its ``n``
    best rows and only those reach the final merge.
    """
    return df.limit(n) if n else df


def base_frame(spark: SparkSession, source: DataFrame | str, args: Mapping[str, object] | None = None) -> DataFrame:
    """The base of a query: a DataFrame as is, SQL text run with bound ``args``, or a table name."""
    if isinstance(source, DataFrame):
        return source
    text = source.strip()
    if text.split(None, 1)[0].lower() in ("select", "with", "values", "table"):
        return spark.sql(text, args=dict(args or {}))
    return spark.table(text)


def general_query(
    spark: SparkSession,
    source: DataFrame | str,
    columns: Sequence[str] | None = None,
    where: str | None = None,
    order_by: Sequence[SortKey] | None = None,
    limit: int | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a base selection with an optional filter, sort and limit.

    ``source`` is a DataFrame, a table name or a base SQL text (its own ``:name`` markers are
    bound from ``args`` too; the filter then applies to its output). ``where`` is a bare SQL
    predicate that may hold ``:name`` markers bound from ``args``; a leading ``WHERE`` or ``AND``
    keyword is tolerated. ``limit`` of ``None`` or ``0`` returns all rows.
    """
    source = base_frame(spark, source, args)
    cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    text = f"SELECT {cols} FROM {{source}}"
    if where:
        predicate = where.strip()
        for keyword in ("where ", "and "):
            if predicate.lower().startswith(keyword):
                predicate = predicate[len(keyword):]
        text += f" WHERE ({predicate})"
    if order_by:
        text += f" ORDER BY {_sort_sql(order_by)}"
    df = spark.sql(text, args=dict(args or {}), source=source)
    return limit_rows(df, limit)
