"""Zone-free time arithmetic on ``TIMESTAMP_NTZ`` values.

Converting a wall-clock timestamp through the session time zone would shift
gaps across daylight-saving changes, so differences are taken directly on
the wall-clock values as microseconds since 1970-01-01 00:00:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time ``c``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _as_col(c).cast("timestamp_ntz"))


def micros_to_ntz(c: Column | str) -> Column:
    """The wall-clock time ``c`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", _as_col(c), F.expr(_EPOCH))
