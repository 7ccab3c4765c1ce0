"""Expressions that decode API response envelopes ``{"data": [record, ...], ...}``.

Bodies are parsed into Spark's VARIANT type with ``try_parse_json``, once unless they hold numbers like 1.50. Unlike ``from_json``,
VARIANT keeps a JSON null, a missing key, a non-list ``data`` and malformed text apart, so an API
error never passes for an empty snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticksnap.functions.parse import WHITE_SPACE

# Envelope kinds, from the least to the most usable.
KIND_MISSING = "missing"  # body NULL or only white space
KIND_NOT_JSON = "not_json"  # does not parse
KIND_NO_DATA = "no_data"  # parses, but not an object, or neither data nor error key
KIND_ERROR = "error"  # error key present and data not a list
KIND_NULL_DATA = "null_data"  # data is JSON null
KIND_NOT_LIST = "not_list"  # data is an object, string, number or boolean
KIND_EMPTY = "empty"  # data is []
KIND_OK = "ok"  # data is a non-empty list

GOOD_KINDS = (KIND_OK, KIND_EMPTY)
BAD_KINDS = (KIND_MISSING, KIND_NOT_JSON, KIND_NO_DATA, KIND_ERROR, KIND_NULL_DATA, KIND_NOT_LIST)


_END = "end of body"

#: Numbers that VARIANT would write in another way: fractions, exponents, very long ones and minus zero.
_REWRITTEN = r"[:,\[]\s*+(?:-?+[0-9]++[.eE]|-?+[0-9]{18}|-0)"
#: A number, and whatever comes between it and the one before: white space, signs, words and whole strings.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def body_items(body: Column) -> Column:
    """The body as the first of two items of a list, as VARIANT; NULL when it is no JSON.

    The parser stops after the first value that it reads and ignores what follows. Text after the body, or
    a second body, breaks the list.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))


def whole_body(body: Column, items: Column) -> Column:
    """The body as VARIANT, NULL when it is not one valid JSON value; ``items`` is ``body_items(body)``.

    Numbers keep their text: where VARIANT would change it, they are read as strings.
    """
    whole = F.try_variant_get(items, "$[1]", "string") == F.lit(_END)
    quoted = F.try_parse_json(F.regexp_replace(body, _NUMBER, '$1"$2"'))
    return F.when(whole & body.rlike(_REWRITTEN), quoted).when(whole, F.try_variant_get(items, "$[0]", "variant"))


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def data_list(v: Column) -> Column:
    """The ``data`` member as ARRAY<VARIANT>, NULL unless it is a JSON list."""
    return _member(v, "data").try_cast("array<variant>")


def envelope_kind(body: Column, v: Column) -> Column:
    """Classify a body; ``v`` is ``whole_body(body, body_items(body))``."""
    data = _member(v, "data")
    err = _member(v, "error")
    arr = data.try_cast("array<variant>")
    # Tells a list that has a first item without a copy of all its records.
    first = F.try_variant_get(v, "$.data[0]", "variant")
    return (
        F.when(body.isNull() | (F.btrim(body, F.lit(WHITE_SPACE)) == ""), F.lit(KIND_MISSING))
        .when(v.isNull(), F.lit(KIND_NOT_JSON))
        .when(first.isNotNull(), F.lit(KIND_OK))
        .when(data.isNull() & err.isNull(), F.lit(KIND_NO_DATA))
        .when(err.isNotNull() & arr.isNull(), F.lit(KIND_ERROR))
        .when(F.is_variant_null(data), F.lit(KIND_NULL_DATA))
        .when(arr.isNull(), F.lit(KIND_NOT_LIST))
        .otherwise(F.lit(KIND_EMPTY))
    )


def record_count(kind: Column, v: Column) -> Column:
    """Length of ``data`` for ok and empty envelopes, else 0."""
    return F.when(kind.isin(*GOOD_KINDS), F.size(data_list(v))).otherwise(F.lit(0))


def record_map(rec: Column) -> Column:
    """A record as MAP<STRING, VARIANT> keyed as spelled; NULL when it is not a JSON object."""
    return rec.try_cast("map<string,variant>")


def record_texts(rec: Column) -> Column:
    """A record as MAP<STRING, STRING>: ``record_map`` with the ``variant_text`` of each value."""
    return rec.try_cast("map<string,string>")


def data_texts(v: Column) -> Column:
    """The ``data`` member as a list of ``record_texts``, NULL unless it is a JSON list."""
    return _member(v, "data").try_cast("array<map<string,string>>")


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings as given, numbers by their text, NULL for JSON null."""
    return F.when(~F.is_variant_null(v), v.cast("string"))


def lowered_keys(m: Column) -> Column:
    """The keys of a record map, lowercased."""
    return F.transform(F.map_keys(m), lambda k: F.lower(k))


def colliding_keys(m: Column) -> Column:
    """Keys of a record map that share their lowercase form with another key."""
    keys = F.map_keys(m)
    return F.filter(
        keys, lambda k: F.size(F.filter(keys, lambda j: F.lower(j) == F.lower(k))) > 1
    )


def lowercase_map(m: Column) -> Column:
    """The record map with lowercase keys; fails naming the keys when two of them collide."""
    return F.when(has_collision(m), collision_error(m)).otherwise(
        F.transform_keys(m, lambda k, _: F.lower(k))
    )


def has_collision(m: Column) -> Column:
    """True when two keys of a record map have the same lowercase form."""
    return F.size(F.array_distinct(lowered_keys(m))) < F.size(m)


def collision_error(m: Column) -> Column:
    """An error naming the colliding keys of a record map."""
    clash = F.array_join(F.array_sort(colliding_keys(m)), ", ")
    return F.raise_error(F.concat(F.lit("record keys collide when lowercased: "), clash))


def unknown_keys(m: Column, known: list[str]) -> Column:
    """Keys of a record map whose lowercase form is not in ``known``."""
    allowed = F.array(*[F.lit(k) for k in known])
    return F.filter(F.map_keys(m), lambda k: ~F.array_contains(allowed, F.lower(k)))
