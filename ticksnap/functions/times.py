"""Zone-free conversions between wall-clock stamps (TIMESTAMP_NTZ) and instants (TIMESTAMP).

Stamps are stored without a zone and hold UTC by convention. Streaming watermarks and event-time
windows need TIMESTAMP values; these conversions go through microseconds since the epoch, so
they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(c: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def as_instant(c: Column) -> Column:
    """A TIMESTAMP_NTZ (UTC wall clock) as a TIMESTAMP instant."""
    return F.timestamp_micros(ntz_micros(c))


def as_wall_clock(c: Column) -> Column:
    """A TIMESTAMP instant as a UTC TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))
