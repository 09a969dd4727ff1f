"""Planning-time parsing and epoch conversion as native column expressions.

Planning times arrive as text. Two rules exist:

* strict: exactly ``YYYY-MM-DD HH:MM:SS``, no surrounding spaces, no fraction;
* lenient: after trimming white space, ``YYYY-MM-DD``, a space or ``T``, then
  ``HH:MM`` or ``HH:MM:SS`` with an optional decimal fraction.

Under both, the date and time must exist. The text shape is checked with a
regular expression and the value with ``try_cast``, which yields null for
impossible dates instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
LENIENT_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"

# Zoneless times are read as UTC when converted to epoch seconds.
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(text: Column | str) -> Column:
    """Timestamp of text that is exactly 'YYYY-MM-DD HH:MM:SS', else null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_SHAPE), t.try_cast("timestamp_ntz"))


def trim_space(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_lenient(text: Column | str) -> Column:
    """Timestamp of trimmed ISO-like text (space or T, optional seconds and
    fraction), else null. Only text that needs it is trimmed."""
    t, trimmed = _col(text), trim_space(text)
    return (F.when(t.rlike(LENIENT_SHAPE), t.try_cast("timestamp_ntz"))
            .when(trimmed.rlike(LENIENT_SHAPE), trimmed.try_cast("timestamp_ntz")))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zoneless time."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH), _col(ts))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Zoneless time that lies ``seconds`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH))


def floor_to_minutes(ts: Column | str, minutes: int) -> Column:
    """Round a zoneless time down to a multiple of ``minutes`` since the epoch."""
    step = minutes * 60
    secs = epoch_seconds(ts)
    return from_epoch_seconds(secs - F.pmod(secs, F.lit(step)))
