"""Order-time parsing.

Accepted shapes, after stripping white space: ``YYYY-MM-DD`` (midnight),
``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``, both with optional
fractional seconds, and ``MM/DD/YYYY`` (month first, midnight). Anything else,
including impossible calendar dates such as 2024-02-30, is null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import strip

DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
MONTH_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def parse_timestamp(c: Column) -> Column:
    """Order-time text to timestamp_ntz, or null when it is not one of the shapes."""
    return timestamp_from_stripped(strip(c))


def timestamp_from_stripped(s: Column) -> Column:
    """As parse_timestamp, for text already stripped of white space."""
    canonical = (
        F.when(s.rlike(DATE_ONLY) | s.rlike(DATE_TIME), F.regexp_replace(s, "T", " "))
        .when(s.rlike(MONTH_FIRST), F.regexp_replace(s, MONTH_FIRST, "$3-$1-$2"))
    )
    return canonical.try_cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """ISO 8601 text ``YYYY-MM-DDTHH:MM:SS``, with ``.ffffff`` only when the microseconds are not zero."""
    text = F.replace(ts.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
    micros = F.split_part(text, F.lit("."), F.lit(2))
    return F.when(micros == "", text).otherwise(F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(micros, 6, "0")))


def time_literal(value: _dt.datetime) -> Column:
    """A constant timestamp_ntz that no session or machine time zone shifts; an aware time is taken in UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def now_utc() -> Column:
    """The time at which the query is defined, in UTC."""
    return time_literal(_dt.datetime.now(_dt.timezone.utc))
