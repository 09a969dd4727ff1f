"""Display labels: status names, id fallbacks and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AVAILABLE = "Available"
NOT_AVAILABLE = "Not Available"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_status(code: Column | str) -> Column:
    """Status 1 (available) or 2 (not available); any other code is null."""
    c = _col(code)
    return F.when(c.isin(1, 2), c)


def status_label(code: Column | str) -> Column:
    c = _col(code)
    return F.when(c == 1, F.lit(AVAILABLE)).when(c == 2, F.lit(NOT_AVAILABLE))


def id_label(name: Column | str, ident: Column | str) -> Column:
    """The name, or the id as decimal text when there is no name."""
    return F.coalesce(_col(name), _col(ident).cast("string"))


def percent_label(pct: Column | str) -> Column:
    """One decimal, rounded half to even on the binary value, then '%'.

    93.75 gives '93.8%', 6.25 gives '6.2%', 100 gives '100.0%'.
    """
    text = F.format_number(_col(pct), 1)
    return F.concat(F.regexp_replace(text, ",", ""), F.lit("%"))


def flag_text(flag: Column | str) -> Column:
    """Booleans as 'true' / 'false', numbers as digits."""
    return _col(flag).cast("string")
