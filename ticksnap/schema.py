"""Declared schema of the market time-series table.

The snapshot loader stores 13 fields per asset and snapshot; the stored table adds a serial
``index`` in front and a ``snapshot_date`` partition column at the end. The first five fields
are required: a snapshot with a NULL in any of them is rejected whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Declared record fields in output order: (name, type name, required).
DECLARED_FIELDS = (
    ("timestamp", "timestamp", True),
    ("id", "string", True),
    ("rank", "int", True),
    ("symbol", "string", True),
    ("name", "string", True),
    ("supply", "double", False),
    ("maxsupply", "double", False),
    ("marketcapusd", "double", False),
    ("volumeusd24hr", "double", False),
    ("priceusd", "double", False),
    ("changepercent24hr", "double", False),
    ("vwap24hr", "double", False),
    ("explorer", "string", False),
)

# Record key that carries chain addresses; it is never loaded.
TOKENS_KEY = "tokens"

_SPARK_TYPES = {
    "timestamp": T.TimestampNTZType(),
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    type_name: str
    required: bool

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.type_name]


@dataclass(frozen=True)
class TypeMap:
    """Ordered name-to-type map of the record fields."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    def type_of(self, name: str) -> str:
        for f in self.fields:
            if f.name == name:
                return f.type_name
        raise KeyError(name)

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


DEFAULT_TYPE_MAP = TypeMap(tuple(Field(n, t, r) for n, t, r in DECLARED_FIELDS))


def type_map_from_frame(df: DataFrame) -> TypeMap:
    """Build a TypeMap from a ``(column_name, data_type, required, position)`` table.

    The table is schema metadata of a fixed, small size (one row per declared field), so it is
    read on the driver to build the projection.
    """
    rows = df.select("column_name", "data_type", "required", "position").collect()
    if not rows:
        raise ValueError("type map is empty")
    unknown = sorted({r["data_type"] for r in rows} - set(_SPARK_TYPES))
    if unknown:
        raise ValueError(f"unsupported data types in type map: {unknown}")
    rows = sorted(rows, key=lambda r: r["position"])
    return TypeMap(tuple(Field(r["column_name"], r["data_type"], bool(r["required"])) for r in rows))


def stored_schema(type_map: TypeMap = DEFAULT_TYPE_MAP) -> T.StructType:
    """Schema of the stored table: ``index``, the record fields, ``snapshot_date``."""
    return T.StructType(
        [T.StructField("index", T.LongType(), True)]
        + list(type_map.struct().fields)
        + [T.StructField("snapshot_date", T.DateType(), True)]
    )


STORED_COLUMNS = ["index"] + [f[0] for f in DECLARED_FIELDS] + ["snapshot_date"]
RECORD_COLUMNS = [f[0] for f in DECLARED_FIELDS]
REQUIRED_COLUMNS = [f[0] for f in DECLARED_FIELDS if f[2]]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("snapshot_id", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
