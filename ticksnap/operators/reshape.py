"""Reshape records: unzip column batches, flatten nested objects, list record keys.

All of these are generators over one input row at a time (``explode`` family), so they are
narrow: no shuffle, and the work of a batch or record stays in the task that read it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksnap.functions.envelope import record_map
from ticksnap.session import work_root


def shortest_length(columns: Sequence[str]) -> Column:
    """Length of the shortest non-NULL list among ``columns`` (NULL when all are NULL)."""
    return F.least(*[F.when(F.col(c).isNotNull(), F.size(F.col(c))) for c in columns])


def unzip_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Turn parallel lists into rows, stopping at the shortest list.

    One row per input row and ``pos`` in ``0..L-1``, L the shortest length among the non-NULL
    lists; a NULL list gives NULL values. Elements, NaN and NULL included, are copied unchanged.
    """
    length = shortest_length(columns)
    positions = F.when(length > 0, F.sequence(F.lit(0), length - 1))
    exploded = df.select(*keep, *columns, F.explode(positions).alias("pos"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"), *[F.get(F.col(c), F.col("pos")).alias(c) for c in columns]
    )


def leaf_paths(recs: DataFrame, rec: str = "rec", keep: Sequence[str] = ()) -> DataFrame:
    """Flatten object records into leaf paths ``parent.child`` at any depth.

    Keys are kept as spelled. A nested object contributes its children's paths, an empty object
    nothing; JSON null, scalars and arrays are leaves. Rows whose ``rec`` is not an object give
    nothing. Output: ``keep`` columns and ``path``, one row per leaf of each record.

    The walk goes one level per step; each step is a generator over the previous one, and the
    loop stops when no object is left. Only the nested values are carried on, checkpointed, so no
    level is parsed twice however deep the records nest.
    """
    work_root(recs.sparkSession)
    level = recs.select(*keep, F.explode(record_map(F.col(rec))).alias("path", "_value"))
    done = None
    while True:
        obj = record_map(F.col("_value"))
        leaves = level.where(obj.isNull()).select(*keep, "path")
        done = leaves if done is None else done.unionByName(leaves)
        nested = level.where(obj.isNotNull()).select(
            *keep, "path", F.explode(obj).alias("_key", "_child")
        )
        level = nested.select(*keep, F.concat_ws(".", "path", "_key").alias("path"), F.col("_child").alias("_value"))
        level = level.checkpoint()
        if level.isEmpty():
            return done


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested struct columns into ``parent<sep>child`` columns at any depth.

    One ``select`` built by walking the schema: arrays and maps stay whole; an empty struct
    contributes no column. Names are kept as spelled (select them back with backticks).
    """
    from pyspark.sql import types as T

    out: list[Column] = []

    def walk(dtype: T.DataType, expr: Column, path: str) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, expr.getField(f.name), f"{path}{sep}{f.name}" if path else f.name)
        else:
            out.append(expr.alias(path))

    for f in df.schema.fields:
        walk(f.dataType, F.col(f"`{f.name}`"), f.name)
    return df.select(*out)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; values are untouched. Names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    clashes = sorted({c for c in df.columns if lowered.count(c.lower()) > 1})
    if clashes:
        raise ValueError(f"columns collide when lowercased: {', '.join(clashes)}")
    return df.toDF(*lowered)


def drop_columns_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop the columns whose name starts with the literal ``prefix`` (``tokens.`` keeps ``tokens``)."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
