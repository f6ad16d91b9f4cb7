"""Turning raw text (dates, clock times, numbers) into typed values as column expressions.

All parsers are built from Spark's own functions, so they stay inside generated code, and
every one of them returns NULL rather than raising on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned decimal number such as 12, 12.5, 12. or .5
_DECIMAL = r"(\d+\.?\d*|\.\d+)"
# Two or three colon-separated parts (M:S or H:M:S); only the first part may carry a minus.
CLOCK_PATTERN = rf"^-?{_DECIMAL}(:{_DECIMAL}){{1,2}}\z"
# A plain unsigned decimal number of seconds.
SECONDS_PATTERN = rf"^{_DECIMAL}\z"
# A signed decimal number, with or without an exponent.
NUMBER_PATTERN = rf"^[+-]?{_DECIMAL}([eE][+-]?\d{{1,3}})?\z"
# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Date from exact ``yyyy-MM-dd`` text; anything else (markers, other layouts, impossible days) is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def clock_seconds(c: Column | str, bare_seconds: bool = False) -> Column:
    """Seconds from clock text ``M:S`` or ``H:M:S`` (surrounding spaces trimmed).

    ``1:26.500`` is 86.5 and ``1:02:03.5`` is 3723.5. A leading minus applies to the first
    part only, so ``-1:30`` is -30. With ``bare_seconds`` a plain decimal such as ``23.456`` is
    also accepted as seconds. Everything else, markers and junk included, is NULL.
    """
    t = F.trim(_col(c))
    parts = F.split(t, ":")
    n = F.size(parts)
    p0 = F.get(parts, 0).cast("double")
    p1 = F.get(parts, 1).cast("double")
    p2 = F.get(parts, 2).cast("double")
    clock = t.rlike(CLOCK_PATTERN)
    out = F.when(clock & (n == 2), p0 * 60.0 + p1).when(clock & (n == 3), p0 * 3600.0 + p1 * 60.0 + p2)
    if bare_seconds:
        out = out.when(t.rlike(SECONDS_PATTERN), t.cast("double"))
    return out


def number(c: Column | str, kind: str = "double") -> Column:
    """A number from text as any tool may write it: ``12``, ``-12.50``, ``.5`` or ``1e2``, with spaces around it.

    ``kind`` is the SQL type wanted. For a whole type, ``2.0`` and ``1e2`` are 2 and 100, while ``2.5`` and numbers out
    of range are NULL. So is everything else, such as ``12d``, ``0x1F``, ``NaN`` and markers.
    """
    t = F.trim(_col(c))
    plain = F.when(t.rlike(NUMBER_PATTERN), t)
    if kind not in ("tinyint", "smallint", "int", "bigint"):
        return plain.try_cast(kind)
    # Decimals hold all whole numbers of 64 bits exactly, which doubles don't.
    exact = plain.try_cast("decimal(38,18)")
    return F.when(exact == F.floor(exact), exact).try_cast(kind)
