"""Time-series building blocks over the stored table.

The stored table may hold one asset polled every few minutes next to a daily list of thousands,
so a single ``id`` can carry a large share of all rows. The helpers here never put all rows of
one asset in one task:

* per-asset aggregates (latest value, daily open/close) are grouped aggregates, which Spark
  combines on the map side before the shuffle;
* comparisons with the preceding observation (:func:`with_previous`) run per asset *and* time
  bucket, and fetch the row before each bucket from a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksnap.functions.values import is_clean
from ticksnap.operators.keys import dedup_stored


def deduplicated(mt: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Stored rows with repeated (timestamp, id) loads removed, keeping the lowest index.

    With ``columns`` only those columns (besides timestamp, id and index) are kept, before the
    aggregate, so the scan reads just them; among copies with the same index the one with the
    fewest NULL or NaN values in those columns wins.
    """
    if columns is not None:
        keep = ["timestamp", "id", "index"] + [c for c in columns if c not in ("timestamp", "id", "index")]
        mt = mt.select(*keep)
    return dedup_stored(mt)


def clean(df: DataFrame, *columns: str) -> DataFrame:
    """Rows whose ``columns`` are all clean (neither NULL nor NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_clean(F.col(c))
    return df.where(cond)


def daily_close(rows: DataFrame, value: str = "priceusd") -> DataFrame:
    """Per (id, snapshot_date), the clean ``value`` at the latest timestamp: ``close``."""
    c = clean(rows, value)
    return c.groupBy("id", "snapshot_date").agg(F.max_by(value, "timestamp").alias("close"))


def with_previous(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each of ``columns`` from the preceding row of
    the same ``key`` (NULL for a key's first row). ``order`` must be unique within a key; rows
    with a NULL key are left out.

    Rows are windowed per (key, bucket), ``bucket`` being the hour of ``order`` by default, so the
    largest window holds one key's rows of one hour. The row before a bucket's first row is the
    last row of the key's previous non-empty bucket, taken from a per-bucket summary whose
    per-key size is bounded by the number of buckets, not by the number of rows.
    """
    b = bucket if bucket is not None else F.date_trunc("hour", F.col(order))
    # both branches carry the same key filter, so Spark computes the input once and reuses it
    rows = df.where(F.col(key).isNotNull()).withColumn("_bucket", b)
    packed = F.struct(F.col(order).alias("o"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(order)
    rows = rows.withColumn("_prev", F.lag(packed).over(in_bucket))
    # grouped on the window's own partitioning, so the summary needs no further shuffle of rows
    last = rows.groupBy(key, "_bucket").agg(F.max_by(packed, F.col(order)).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag("_last").over(per_key).alias("_carry"))
    joined = rows.join(carry, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumn("_p", prev).withColumn(f"prev_{order}", F.col("_p.o"))
    for i, c in enumerate(columns):
        out = out.withColumn(f"prev_{c}", F.col(f"_p.v{i}"))
    return out.drop("_bucket", "_prev", "_carry", "_p")
