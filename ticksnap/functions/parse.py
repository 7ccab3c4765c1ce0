"""Column expressions that turn text into typed values.

All rules run as built-in Spark expressions (regular expressions and ``try_cast``), so they stay
inside whole-stage code generation and never depend on the session's ANSI setting.

Two families exist:

* lenient: text that does not convert becomes NULL (the loader's default);
* strict: used where a bad value must reject a snapshot or fail a job; the caller decides what
  to do with the ``*_ok`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a value: ASCII white space and the Unicode spaces.
WHITE_SPACE = (
    " \t\n\r\u000b\u000c\u001c\u001d\u001e\u001f\u0085\u00a0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Integer part of a plain decimal number: sign, digits, optional fraction.
_INT_PART = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
_STRICT_INT = r"^[+-]?[0-9]+$"
# Decimal or exponent notation, optionally followed by a d/f type suffix.
_DOUBLE_SUFFIXED = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
_DOUBLE_PLAIN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Timestamp text: date, time, up to six fraction digits.
_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

_NAN_WORDS = ["nan", "+nan", "-nan"]
_POS_INF_WORDS = ["infinity", "+infinity"]
_NEG_INF_WORDS = ["-infinity"]
_POS_INF_SHORT = ["inf", "+inf"]
_NEG_INF_SHORT = ["-inf"]


def trimmed(c: Column) -> Column:
    """The text with surrounding white space removed (no regular expression: it stops at the
    first other character from each end)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def lenient_int(c: Column) -> Column:
    """Integer part of ``[+-]digits[.digits]`` if it fits INT, else NULL (' 7 ' -> 7, '1.9' -> 1)."""
    t = trimmed(c)
    part = F.regexp_extract(t, _INT_PART, 1)
    return F.when(part != "", part.try_cast("int"))


def strict_int(c: Column) -> Column:
    """Optional sign and digits within INT, else NULL ('1.9' -> NULL)."""
    t = trimmed(c)
    return F.when(t.rlike(_STRICT_INT), t.try_cast("int"))


def _special_double(lower: Column, allow_short_inf: bool) -> Column:
    pos = _POS_INF_WORDS + (_POS_INF_SHORT if allow_short_inf else [])
    neg = _NEG_INF_WORDS + (_NEG_INF_SHORT if allow_short_inf else [])
    return (
        F.when(lower.isin(_NAN_WORDS), F.lit(float("nan")))
        .when(lower.isin(pos), F.lit(float("inf")))
        .when(lower.isin(neg), F.lit(float("-inf")))
    )


def lenient_double(c: Column) -> Column:
    """Decimal or exponent text with an optional d/f suffix, or NaN/Infinity in any case.

    Anything else becomes NULL: '1e3' -> 1000.0, '1.5d' -> 1.5, 'nan' -> NaN, 'n/a' -> NULL.
    """
    t = trimmed(c)
    numeric = F.regexp_replace(t, "[dDfF]$", "").try_cast("double")
    return F.when(t.rlike(_DOUBLE_SUFFIXED), numeric).otherwise(
        _special_double(F.lower(t), allow_short_inf=False)
    )


def strict_double(c: Column) -> Column:
    """Decimal or exponent text, or NaN, Infinity or inf in any case; anything else is NULL."""
    t = trimmed(c)
    return F.when(t.rlike(_DOUBLE_PLAIN), t.try_cast("double")).otherwise(
        _special_double(F.lower(t), allow_short_inf=True)
    )


def parse_stamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits as TIMESTAMP_NTZ, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(_STAMP), t.try_cast("timestamp_ntz"))


def stamp_text(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff``, always six fraction digits."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def lenient_value(c: Column, type_name: str) -> Column:
    """Convert text to a declared type leniently."""
    if type_name == "int":
        return lenient_int(c)
    if type_name == "double":
        return lenient_double(c)
    if type_name == "timestamp":
        return parse_stamp(c)
    if type_name == "string":
        return c.cast("string")
    raise ValueError(f"unsupported type {type_name!r}")


def strict_value(c: Column, type_name: str) -> Column:
    """Convert text to a declared type by the strict rules (integers without a fraction)."""
    if type_name == "int":
        return strict_int(c)
    if type_name == "double":
        return strict_double(c)
    if type_name == "timestamp":
        return parse_stamp(c)
    if type_name == "string":
        return c.cast("string")
    raise ValueError(f"unsupported type {type_name!r}")
