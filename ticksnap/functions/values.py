"""Small value rules shared by the loaders and the market queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_clean(c: Column) -> Column:
    """A clean number is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null_value(c: Column, data_type: T.DataType) -> Column:
    """NaN to NULL by the bulk-insert rule.

    A float or double NaN becomes NULL and a string that is exactly ``nan`` (lower case) becomes
    NULL. ``NaN`` text, infinities and every other value are kept.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    if isinstance(data_type, T.StringType):
        return F.when(c.isNull() | (c != F.lit("nan")), c)
    return c


def nan_to_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null_value` to every top-level column, keeping names and order."""
    return df.select(
        *[nan_to_null_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def doubles_equal(a: Column, b: Column, rel_tol: float = 1e-9) -> Column:
    """NULL equals NULL, NaN equals NaN, each infinity itself, finite doubles within a relative tolerance."""
    size = F.greatest(F.abs(a), F.abs(b))  # NaN is greater than any number, infinity included
    close = (size < F.lit(float("inf"))) & (F.abs(a - b) <= F.lit(rel_tol) * size)
    return F.coalesce(a.eqNullSafe(b) | close, F.lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as DOUBLE, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
