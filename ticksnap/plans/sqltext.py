"""Fragments of the DuckDB SQL that states what the jobs return, for tests.

The SQL runs on DuckDB over the same Parquet tables, registered as views under their
table names. It shares no code with the Spark jobs: JSON is parsed by DuckDB's own functions.
"""

from __future__ import annotations

from ticksnap.schema import DECLARED_FIELDS, REQUIRED_COLUMNS


def trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def lenient_int(x: str) -> str:
    t = trim(x)
    return (
        rf"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\.[0-9]*)?$') "
        rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def strict_int(x: str) -> str:
    t = trim(x)
    return rf"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"


def _special(t: str, short_inf: bool) -> str:
    pos = "'infinity', '+infinity'" + (", 'inf', '+inf'" if short_inf else "")
    neg = "'-infinity'" + (", '-inf'" if short_inf else "")
    return (
        f"WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN lower({t}) IN ({pos}) THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN lower({t}) IN ({neg}) THEN CAST('-Infinity' AS DOUBLE)"
    )


def lenient_double(x: str) -> str:
    t = trim(x)
    return (
        rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$') "
        rf"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) {_special(t, False)} END"
    )


def strict_double(x: str) -> str:
    t = trim(x)
    return (
        rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        rf"THEN TRY_CAST({t} AS DOUBLE) {_special(t, True)} END"
    )


def stamp(x: str) -> str:
    t = trim(x)
    return (
        rf"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?$') "
        rf"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )


def lenient(x: str, type_name: str) -> str:
    return {"int": lenient_int, "double": lenient_double, "timestamp": stamp, "string": lambda v: v}[type_name](x)


def strict(x: str, type_name: str) -> str:
    return {"int": strict_int, "double": strict_double, "timestamp": stamp, "string": lambda v: v}[type_name](x)


def typed_text_columns(source: str = "") -> str:
    """``<cast>(col) AS col`` for the declared fields of a text table (``source.`` prefix)."""
    return ", ".join(f"{lenient(source + chr(34) + n + chr(34), t)} AS \"{n}\"" for n, t, _ in DECLARED_FIELDS)


def json_field(rec: str, name: str) -> str:
    """Text of the record key equal to ``name`` ignoring case (NULL when absent or null)."""
    key = f"list_filter(json_keys({rec}), lambda k: lower(k) = '{name}')[1]"
    return f"json_extract_string({rec}, '$.\"' || {key} || '\"')"


def json_typed_columns(rec: str, strict_values: bool = False) -> str:
    conv = strict if strict_values else lenient
    return ", ".join(
        f"{conv(json_field(rec, n), t)} AS \"{n}\"" for n, t, _ in DECLARED_FIELDS if n != "timestamp"
    )


def json_raw_columns(rec: str) -> str:
    return ", ".join(f"{json_field(rec, n)} AS \"raw_{n}\"" for n, _, _ in DECLARED_FIELDS if n != "timestamp")


def required_present(prefix: str = "") -> str:
    return " AND ".join(f'{prefix}"{c}" IS NOT NULL' for c in REQUIRED_COLUMNS)


def clean(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}))"


ENVELOPE_KIND = (
    r"CASE WHEN body IS NULL OR regexp_replace(body, '^\s+|\s+$', '', 'g') = '' THEN 'missing' "
    "WHEN NOT json_valid(body) THEN 'not_json' "
    "WHEN json_type(body, '$.data') IS NULL AND json_type(body, '$.error') IS NULL THEN 'no_data' "
    "WHEN json_type(body, '$.error') IS NOT NULL AND coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'error' "
    "WHEN json_type(body, '$.data') = 'NULL' THEN 'null_data' "
    "WHEN json_type(body, '$.data') <> 'ARRAY' THEN 'not_list' "
    "WHEN json_array_length(body, '$.data') = 0 THEN 'empty' ELSE 'ok' END"
)

# Distinct landed responses with their kind, and one row per record of each ok envelope.
LANDED_RECORDS_CTE = f"""
landed AS (SELECT DISTINCT request_id, snapshot_id, fetched_at, source_file, body FROM landed_responses),
kinds AS (SELECT *, {ENVELOPE_KIND} AS kind FROM landed),
recs AS (
  SELECT request_id, snapshot_id, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS rec,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
  FROM kinds WHERE kind = 'ok')
"""

_DOUBLES = ("supply", "maxsupply", "marketcapusd", "volumeusd24hr", "priceusd", "changepercent24hr", "vwap24hr")
_ALL_VALUES = ("rank", "symbol", "name", "supply", "maxsupply", "marketcapusd", "volumeusd24hr", "priceusd",
               "changepercent24hr", "vwap24hr", "explorer", "snapshot_date")


def dedup_cte(columns: tuple[str, ...] = _ALL_VALUES, name: str = "d") -> str:
    """One row per (timestamp, id) keeping ``columns``: the lowest index, then the fewest NULL or
    NaN values among ``columns``, then the smallest values in column order (NULLs first)."""
    holes = " + ".join(
        f'CAST("{c}" IS NULL OR isnan("{c}") AS INTEGER)' if c in _DOUBLES else f'CAST("{c}" IS NULL AS INTEGER)'
        for c in columns
    ) or "0"
    ties = "".join(f', "{c}" NULLS FIRST' for c in columns)
    cols = "".join(f', "{c}"' for c in columns)
    return (
        f'{name} AS (SELECT "timestamp", id, "index"{cols} FROM market_timeseries\n'
        f'      QUALIFY row_number() OVER (PARTITION BY "timestamp", id ORDER BY "index", {holes}{ties}) = 1)'
    )


DEDUP_STORED_CTE = dedup_cte()

STORED_SELECT = (
    '"timestamp", id, rank, symbol, name, supply, maxsupply, marketcapusd, volumeusd24hr, priceusd, '
    "changepercent24hr, vwap24hr, explorer"
)
