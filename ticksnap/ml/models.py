"""Learning jobs on the stored time series, with Spark ML.

* ``asset_return_clusters``: k-means over each asset's standardized daily return series on the
  common calendar; Lloyd iterations run until the centres move less than the tolerance.
* ``price_direction_model``: logistic regression predicting whether tomorrow's close is higher
  than today's from recent returns, volume and rank; trained on the earlier days, scored on
  the later ones, each asset's latest day included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksnap.functions.values import is_clean
from ticksnap.ml.features import daily_bars, with_lagged_returns
from ticksnap.plans.market import daily_log_returns
from ticksnap.sources.tables import read_table

CLUSTER_SCHEMA = "id STRING, cluster INT, n_returns BIGINT, distance DOUBLE"


def return_shape_vectors(returns: DataFrame, min_returns: int = 1) -> DataFrame:
    """One row per asset with ``features``: its z-scored daily returns on the calendar of days
    that hold any return (0 where the asset has none, or where its returns do not vary), and
    ``n_returns``. Every asset with a return has a row.

    The vector length is the number of calendar days, which grows with the span, not with the
    number of rows.
    """
    stats = Window.partitionBy("id")
    z = returns.select(
        "id",
        "snapshot_date",
        F.coalesce(
            F.try_divide(F.col("r") - F.avg("r").over(stats), F.stddev_samp("r").over(stats)), F.lit(0.0)
        ).alias("z"),
        F.count(F.lit(1)).over(stats).alias("n_returns"),
    ).where(F.col("n_returns") >= min_returns)
    days = [r[0] for r in z.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    labels = [d.isoformat() for d in days]
    wide = (
        z.withColumn("_day", F.col("snapshot_date").cast("string"))
        .groupBy("id", "n_returns")
        .pivot("_day", labels)
        .agg(F.first("z"))
        .fillna(0.0, subset=labels)
    )
    assembler = VectorAssembler(inputCols=labels, outputCol="features")
    return assembler.transform(wide).select("id", "n_returns", "features")


def cluster_returns(
    mt: DataFrame, k: int = 4, max_iter: int = 100, tol: float = 1e-6, seed: int = 7
) -> DataFrame:
    """K-means clusters of asset return shapes: id, cluster, n_returns, distance to its centre."""
    vectors = return_shape_vectors(daily_log_returns(mt))
    n = vectors.count()
    if n == 0:
        return vectors.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    if n == 1:
        return vectors.select("id", F.lit(0).alias("cluster"), "n_returns", F.lit(0.0).alias("distance"))
    model = KMeans(k=min(k, n), maxIter=max_iter, tol=tol, seed=seed, featuresCol="features").fit(vectors)
    centres = model.clusterCenters()
    scored = model.transform(vectors)
    spark = vectors.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster INT, centre ARRAY<DOUBLE>"
    )
    joined = scored.select(
        "id", "n_returns", F.col("prediction").cast("int").alias("cluster"), vector_to_array("features").alias("v")
    ).join(F.broadcast(centre_rows), "cluster")
    dist = F.sqrt(
        F.aggregate(F.zip_with("v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    return joined.select("id", "cluster", "n_returns", dist.alias("distance"))


def asset_return_clusters(spark: SparkSession, base: str) -> DataFrame:
    return cluster_returns(read_table(spark, base, "market_timeseries"))


def direction_features(mt: DataFrame, lags: int = 5) -> DataFrame:
    """Per (id, day): lagged returns, log volume, rank and the label, NULL on an asset's latest day."""
    ready = with_lagged_returns(daily_bars(mt), lags)
    feats = [f"ret_{k}" for k in range(lags)]
    for c in feats:
        ready = ready.where(F.col(c).isNotNull())
    return ready.select(
        "id",
        "snapshot_date",
        *feats,
        F.log1p(F.when(is_clean(F.col("volume")) & (F.col("volume") > 0), F.col("volume")).otherwise(0.0)).alias(
            "log_volume"
        ),
        F.col("rank").cast("double").alias("rank"),
        (F.col("next_close") > F.col("close")).cast("double").alias("label"),
    )


def train_direction_model(features: DataFrame, train_share: float = 0.8, lags: int = 5):
    """Fit on the earliest ``train_share`` of days; returns (model, held-out rows)."""
    known = features.where(F.col("label").isNotNull())
    days = [r[0] for r in known.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    if len(days) < 2:
        raise ValueError("need at least two days of features to train and test")
    cutoff = days[max(0, min(len(days) - 2, int(len(days) * train_share) - 1))]
    train = known.where(F.col("snapshot_date") <= F.lit(cutoff))
    test = features.where(F.col("snapshot_date") > F.lit(cutoff))
    inputs = [f"ret_{k}" for k in range(lags)] + ["log_volume", "rank"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(train), test


def direction_predictions(mt: DataFrame) -> DataFrame:
    """Predictions for days not trained on: id, day, label (NULL while the next close is unknown), prediction
    and the probability of a higher close."""
    model, test = train_direction_model(direction_features(mt))
    scored = model.transform(test)
    return scored.select(
        "id",
        "snapshot_date",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("p_up"),
    )


def price_direction_model(spark: SparkSession, base: str) -> DataFrame:
    return direction_predictions(read_table(spark, base, "market_timeseries"))
