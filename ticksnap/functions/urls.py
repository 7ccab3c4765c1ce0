"""Keep API keys out of stored URLs and error text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder the request planner writes instead of a key.
KEY_PLACEHOLDER = "{api_key}"
MASK = "***"
# An apiKey query parameter (name case-sensitive); its value runs to the next & or the end.
_API_KEY_PARAM = r"([?&]apiKey=)[^&]*"
_API_KEY_VALUE = r"[?&]apiKey=([^&]*)"


def redact_api_key(text: Column) -> Column:
    """``text`` with the value of every ``apiKey`` query parameter replaced by ``***``."""
    return F.regexp_replace(text, _API_KEY_PARAM, f"$1{MASK}")


def had_literal_key(url: Column) -> Column:
    """True when some ``apiKey`` value in ``url`` is a real key, not the placeholder."""
    values = F.regexp_extract_all(url, F.lit(_API_KEY_VALUE), 1)
    return F.exists(values, lambda v: v != F.lit(KEY_PLACEHOLDER))


def fill_api_key(url: str, api_key: str | None) -> str:
    """Put the key into a planned URL's placeholder (done on executors, never stored)."""
    return url.replace(KEY_PLACEHOLDER, api_key) if api_key else url


def redact_text(text: str, api_key: str | None = None) -> str:
    """Mask ``apiKey`` values (and the key itself, wherever it appears) in plain text."""
    import re

    out = re.sub(r"([?&]apiKey=)[^&\s'\"]*", r"\1" + MASK, text)
    if api_key:
        out = out.replace(api_key, MASK)
    return out
