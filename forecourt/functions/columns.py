"""Column expressions used across the marts, reports and cost queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing paths carry the sale date in a Hive-style directory name.
SALE_DATE_DIRECTORY = r"sale_date=(\d{4}-\d{2}-\d{2})"

# A strict integer: optional minus sign and decimal digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Integer value of landed text, or NULL.

    The text is trimmed of spaces; it must then be an optional minus sign and
    digits within the 32-bit range.  Decimals such as ``18990.50``, ``n/a`` and
    empty text give NULL instead of failing the job under ANSI mode.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def directory_date(path: str | Column) -> Column:
    """DATE from the ``sale_date=YYYY-MM-DD`` directory in a landing path.

    The ten characters after the marker are shape-checked and cast; this
    avoids running a pattern search over the whole path on every row.
    """
    p = _col(path)
    at = F.instr(p, "sale_date=")
    text = F.substring(p, at + 10, 10)
    return F.when((at > 0) & text.rlike(DATE_TEXT), text.try_cast("date"))


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: str | Column, den: str | Column, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as DOUBLE.

    ``num`` and ``den`` are integral.  The rounding is done in exact integer
    arithmetic, so a quotient that sits on a tie is never misrounded by
    floating point.  A zero or NULL denominator gives NULL.
    """
    n = _col(num).cast("long") * F.lit(10**scale)
    d = _col(den).cast("long")
    magnitude = int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def round_half_away(x: str | Column, scale: int = 0) -> Column:
    """Round a DOUBLE or DECIMAL half away from zero (Spark's HALF_UP)."""
    return F.round(_col(x), scale)


def mean_of(c: str | Column) -> Column:
    """Mean of the non-null values as a correctly rounded DOUBLE.

    Summing integers exactly as BIGINT and dividing once avoids the drift of
    a floating-point running sum.
    """
    v = _col(c)
    return F.try_divide(F.sum(v.cast("long")), F.count(v))


def violation(predicate: Column) -> Column:
    """True when a rule's predicate is false or NULL."""
    return ~F.coalesce(predicate, F.lit(False))


def keyed_unit_hash(*parts: str | Column, salt: str) -> Column:
    """Stable unsigned 32-bit value from the MD5 of ``parts || ':' || salt``.

    The first 8 hex digits of the digest are read as an unsigned integer, so
    the value is the same on any engine and under any data layout.
    """
    text = F.concat_ws(":", *[_col(p) for p in parts], F.lit(salt))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return F.weekday(_col(d)) + 1


def utc_date(instant: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int"))
