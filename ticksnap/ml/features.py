"""Per-asset daily features shared by the learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksnap.functions.values import is_clean
from ticksnap.operators.series import deduplicated


def daily_bars(mt: DataFrame) -> DataFrame:
    """Per (id, snapshot_date): last clean price (close), last volume and last rank of the day.

    A grouped aggregate (combined map-side), so a busy asset does not load one task.
    """
    rows = deduplicated(mt, ["priceusd", "volumeusd24hr", "rank", "snapshot_date"]).where(
        is_clean(F.col("priceusd")) & (F.col("priceusd") > 0)
    )
    return rows.groupBy("id", "snapshot_date").agg(
        F.max_by("priceusd", "timestamp").alias("close"),
        F.max_by("volumeusd24hr", "timestamp").alias("volume"),
        F.max_by("rank", "timestamp").alias("rank"),
    )


def with_lagged_returns(bars: DataFrame, lags: int = 5) -> DataFrame:
    """Add ``ret_0 .. ret_<lags-1>`` (log returns of the last closes) and ``next_close``.

    Windows run per asset over its daily rows, a size bounded by the number of days.
    """
    w = Window.partitionBy("id").orderBy("snapshot_date")
    out = bars.withColumn("_lr", F.ln(F.col("close") / F.lag("close").over(w)))
    for k in range(lags):
        out = out.withColumn(f"ret_{k}", F.lag("_lr", k).over(w))
    return out.withColumn("next_close", F.lead("close").over(w)).drop("_lr")
