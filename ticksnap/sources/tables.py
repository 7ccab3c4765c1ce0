"""Read the raw and stored tables of the snapshot loader from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksnap.schema import DEFAULT_TYPE_MAP, TypeMap, type_map_from_frame


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a data folder, ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_type_map(spark: SparkSession, base: str) -> TypeMap:
    """The declared field types from ``<base>/type_map.parquet``, or the built-in default."""
    try:
        df = read_table(spark, base, "type_map")
    except Exception as exc:  # a folder without a type map uses the declared default
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return DEFAULT_TYPE_MAP
        raise
    return type_map_from_frame(df)
