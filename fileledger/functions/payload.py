"""EDI payload lines.

A payload is text of ``|``-separated lines: ``HDR|doc|sender|receiver|time``,
optional ``NTE|text``, detail lines ``LIN|n|location|quantity|unit`` and a
trailer ``TRL|count``. Lines end in LF or CRLF. These helpers split whole
payloads with array functions, so a file of any length stays one row until a
job chooses to explode it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_lines(text: Column) -> Column:
    """The non-empty lines of a payload, with a trailing CR removed from each."""
    lines = F.transform(F.split(text, "\n", -1), lambda x: F.regexp_replace(x, "\r\\z", ""))
    return F.filter(lines, lambda x: F.length(x) > 0)


def fields(line: Column) -> Column:
    return F.split(line, "\\|", -1)


def is_record(line: Column, tag: str) -> Column:
    return line.startswith(f"{tag}|")
