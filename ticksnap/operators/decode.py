"""Decode landed API responses into envelopes, records and typed snapshot rows.

Everything up to the typed rows is one narrow, code-generated stage: parse, classify, explode
and cast run in one pass over the bodies. Removing repeated landings is an aggregate that
combines copies before its shuffle; rejecting a snapshot is a window over its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksnap.functions.envelope import (
    KIND_OK,
    body_items,
    data_list,
    data_texts,
    envelope_kind,
    lowercase_map,
    record_count,
    record_texts,
    unknown_keys,
    whole_body,
)
from ticksnap.functions.parse import lenient_value, strict_value
from ticksnap.schema import DEFAULT_TYPE_MAP, TOKENS_KEY, TypeMap
from ticksnap.session import session_setting

_V = "_envelope"


def decode_envelopes(landed: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed envelope, its ``kind`` and ``n_records`` to each landed row.

    The parsed VARIANT column ``_envelope`` is kept for :func:`explode_envelopes`. Of a key that an object
    repeats the last value counts.
    """
    # Spark settles how to treat repeated keys when the column is made.
    with session_setting(landed.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = landed.withColumn("_items", body_items(F.col(body)))
        parsed = parsed.withColumn(_V, whole_body(F.col(body), F.col("_items"))).drop("_items")
    return (
        parsed
        .withColumn("kind", envelope_kind(F.col(body), F.col(_V)))
        .withColumn("n_records", record_count(F.col("kind"), F.col(_V)).cast("int"))
    )


def explode_envelopes(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``data`` of every ok envelope: ``keep`` columns, ``pos``, ``rec``.

    ``rec`` is the element as VARIANT; ``pos`` its 0-based position in the list.
    """
    return decoded.where(F.col("kind") == KIND_OK).select(
        *keep, F.posexplode(data_list(F.col(_V))).alias("pos", "rec")
    )


def typed_record_columns(
    m_lower: Column, type_map: TypeMap, strict: bool = False, skip: tuple[str, ...] = ("timestamp",)
) -> list[tuple[str, Column, Column]]:
    """For each declared field not in ``skip``: (name, typed value, raw text)."""
    out = []
    for f in type_map.fields:
        if f.name in skip:
            continue
        text = m_lower[f.name]
        conv = strict_value if strict else lenient_value
        out.append((f.name, conv(text, f.type_name), text))
    return out


def _known_map(m: Column, type_map: TypeMap) -> Column:
    """The record map ``m`` with lowercase keys, unchanged; fails naming the keys that are not declared."""
    unknown = unknown_keys(m, type_map.names + [TOKENS_KEY])
    return F.when(
        F.size(unknown) > 0, F.raise_error(F.concat(F.lit("undeclared record key: "), F.array_join(unknown, ", ")))
    ).otherwise(m)


def landed_records(
    landed: DataFrame,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
    strict: bool = False,
    on_unknown: str = "fail",
) -> DataFrame:
    """Typed rows of every landed response, from one parse of each body.

    Each ok envelope gives one row per record; every other envelope gives one row with a NULL
    ``pos`` so that its ``kind`` can be quarantined from the same pass. Parsing, explode and
    typing are one code-generated narrow stage.

    Repeated landings of a ``request_id`` are removed first, with an aggregate on (request_id,
    pos) that combines copies on the map side, so even a response landed very many times does not
    load one task. ``rejected`` is then true on every row of a snapshot holding a row with a NULL
    required field or, when ``strict``, a value that does not convert; that window holds one
    snapshot's records, a group bounded by the API's page size.

    Columns: ``request_id``, ``snapshot_id``, ``source_file``, ``kind``, ``pos``, ``timestamp``,
    the declared fields and ``rejected``.
    """
    keep = ["request_id", "snapshot_id", "source_file", "fetched_at"]
    decoded = decode_envelopes(landed.select(*keep, "body"))
    recs = decoded.select(
        *keep, "kind", F.posexplode_outer(F.when(F.col("kind") == KIND_OK, data_list(F.col(_V)))).alias("pos", "rec")
    )
    recs = recs.withColumn("_m", lowercase_map(record_texts(F.col("rec"))))
    allowed = type_map.names + [TOKENS_KEY]
    cols = []
    broken = F.lit(False)
    for name, value, text in typed_record_columns(F.col("_m"), type_map, strict=strict):
        if name == "id" and on_unknown == "fail":
            unknown = unknown_keys(F.col("_m"), allowed)
            value = F.when(
                F.size(unknown) > 0,
                F.raise_error(F.concat(F.lit("undeclared record key: "), F.array_join(unknown, ", "))),
            ).otherwise(value)
        cols.append(value.alias(name))
        if name in type_map.required:
            broken = broken | value.isNull()
        if strict:
            broken = broken | (text.isNotNull() & value.isNull())
    if "timestamp" in type_map.required:
        broken = broken | F.col("fetched_at").isNull()
    rows = recs.select(
        "request_id",
        "snapshot_id",
        "source_file",
        "kind",
        F.col("pos").cast("int").alias("pos"),
        F.col("fetched_at").alias("timestamp"),
        *cols,
        (F.col("pos").isNotNull() & broken).alias("_broken"),
    )
    once = rows.dropDuplicates(["request_id", "pos"])
    per_snapshot = Window.partitionBy("request_id")
    flagged = once.withColumn("rejected", F.max(F.col("_broken").cast("int")).over(per_snapshot) > 0)
    return flagged.select(*[c for c in rows.columns if c != "_broken"], "rejected")


def snapshot_records(
    landed: DataFrame,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
    strict: bool = False,
    on_unknown: str = "fail",
) -> DataFrame:
    """The record rows of :func:`landed_records` (ok envelopes only)."""
    rows = landed_records(landed, type_map, strict=strict, on_unknown=on_unknown)
    return rows.where(F.col("pos").isNotNull()).drop("kind", "source_file")


def accepted_envelopes(
    landed: DataFrame,
    keep: list[str],
    type_map: TypeMap = DEFAULT_TYPE_MAP,
    on_unknown: str = "fail",
) -> DataFrame:
    """The landed rows whose body loads, with their records as one list of maps with lowercase keys.

    Same parsing and snapshot rejection as :func:`landed_records`, decided within the row itself. Only the required
    fields are typed for that; :func:`typed_rows` types the rest. Columns: ``keep`` (which must hold
    ``fetched_at``) and ``_recs``.
    """
    decoded = decode_envelopes(landed.select(*keep, "body"))
    # One list per step: a function over a list computes whatever it is given anew at each mention.
    rows = decoded.select(*keep, F.when(F.col("kind") == KIND_OK, data_texts(F.col(_V))).alias("_recs"))
    rows = rows.withColumn("_recs", F.transform("_recs", lowercase_map))
    if on_unknown == "fail":
        rows = rows.withColumn("_recs", F.transform("_recs", lambda m: _known_map(m, type_map)))

    def complete(m: Column) -> Column:
        flag = F.lit(True)
        for name, value, _ in typed_record_columns(m, type_map):
            if name in type_map.required:
                flag = flag & value.isNotNull()
        return flag

    loads = F.forall("_recs", complete) & F.col("fetched_at").isNotNull()
    # Out of a list of one, because Spark would move a filter on the column itself below and parse each body again.
    once = rows.select(*keep, F.explode(F.array(F.when(loads, F.col("_recs")))).alias("_recs"))
    return once.where(F.col("_recs").isNotNull())


def typed_rows(accepted: DataFrame, keep: list[str], type_map: TypeMap = DEFAULT_TYPE_MAP) -> DataFrame:
    """One row per record of the ``_recs`` lists of :func:`accepted_envelopes`.

    Columns: ``keep``, ``pos`` and the declared fields but ``timestamp``.
    """
    recs = accepted.select(*keep, F.posexplode("_recs").alias("pos", "_m"))
    typed = [value.alias(name) for name, value, _ in typed_record_columns(F.col("_m"), type_map)]
    return recs.select(*keep, F.col("pos").cast("int").alias("pos"), *typed)


def envelope_records(
    landed: DataFrame,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
    on_unknown: str = "fail",
) -> DataFrame:
    """The loadable typed records of each landed row, decided within the row itself.

    There is no grouping at all, so it also runs on a streaming DataFrame. Repeated landings are
    not removed here.

    Columns: ``request_id``, ``snapshot_id``, ``pos``, ``timestamp`` and the declared fields.
    """
    keep = ["request_id", "snapshot_id", "fetched_at"]
    rows = typed_rows(accepted_envelopes(landed, keep, type_map, on_unknown), keep, type_map)
    fields = [f.name for f in type_map.fields if f.name != "timestamp"]
    return rows.select("request_id", "snapshot_id", "pos", F.col("fetched_at").alias("timestamp"), *fields)
