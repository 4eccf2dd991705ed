"""Text and time expressions.

Times in the ledger are ``timestamp_ntz`` read as UTC. Everything here derives
from the stored date and clock fields, so results do not depend on the session
time zone (a cast to ``timestamp`` would shift values across daylight-saving
changes in a non-UTC session).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def email_norm(col: Column) -> Column:
    """A login name compared case-insensitively, ignoring trailing spaces only."""
    return F.lower(F.rtrim(col))


def stripped(col: Column) -> Column:
    """``col`` without surrounding ASCII white space, tabs and line ends included."""
    return F.btrim(col, F.lit(" \t\n\v\f\r"))


def single_json(text: Column) -> Column:
    """``text`` if it is one JSON value and nothing else, or NULL.

    Spark's JSON functions ignore whatever follows the first value. So the text
    becomes the first element of an array whose second is the text's own digest,
    which the text cannot contain: only if the text is a single value does that
    element stand where it should.
    """
    mark = F.sha2(text, 256)
    array = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    return F.when(F.get_json_object(array, "$[1]") == mark, text)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a ``timestamp_ntz`` read as UTC (truncated)."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * SECONDS_PER_DAY
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def epoch_micros(ts: Column) -> Column:
    """Epoch microseconds of a ``timestamp_ntz`` read as UTC."""
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000
    return epoch_seconds(ts) * 1_000_000 + fraction


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond fraction (NULL if either is NULL)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def from_epoch_seconds(seconds: Column) -> Column:
    """The ``timestamp_ntz`` of whole epoch seconds."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def rfc3339(ts: Column) -> Column:
    """UTC RFC 3339 text: ``yyyy-MM-ddTHH:mm:ss`` plus the fraction without
    trailing zeros (no period when it is zero), then ``Z``."""
    return F.concat(F.regexp_replace(ts.cast("string"), " ", "T"), F.lit("Z"))


def bool_text(col: Column) -> Column:
    """``true`` or ``false``."""
    return F.when(col, F.lit("true")).when(~col, F.lit("false"))


def utf8_length(col: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(col).cast("long")


def event_time(ts: Column) -> Column:
    """The instant (``timestamp``) of a ``timestamp_ntz`` read as UTC, for
    watermarks and event-time windows; independent of the session zone."""
    return F.timestamp_micros(epoch_micros(ts))


def wall_time(instant: Column) -> Column:
    """The UTC ``timestamp_ntz`` of an instant; the inverse of :func:`event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def truncate_to_hour(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, staying ``timestamp_ntz``
    (``date_trunc`` would convert through the session time zone)."""
    seconds = epoch_seconds(ts)
    return from_epoch_seconds(seconds - seconds % 3600)
