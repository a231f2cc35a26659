"""Column expressions shared by the operators: exact rounding and display text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any count, narrow enough that decimal division keeps 18 digits
# after the point, far below the distance of an integer ratio from a rounding tie.
_EXACT = "decimal(20,0)"


def ratio_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` of two integer columns, rounded half away from zero.

    The quotient is computed exactly in decimal arithmetic, so 201 / 200 gives 1.01
    at two places.  NULL when the denominator is 0 or either side is NULL.  The
    result is a double; a rounded loss never comes out as -0.0.
    """
    quotient = F.try_divide(numerator.cast(_EXACT), denominator.cast(_EXACT))
    return F.round(quotient, places).cast("double")


def round_half_away(value: Column, places: int) -> Column:
    """Round a double half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(value, places).cast("double")


def html_escaped(text: Column) -> Column:
    """Escape ``& < > " '`` for HTML, ampersand first so no entity is escaped twice."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def _pattern(value: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern such as ``0.0`` (half-even rounding)."""
    return F.call_function("format_number", value, F.lit(pattern))


def compact_count(count: Column) -> Column:
    """Short star counts: ``1.50M`` from a million, ``10.0K`` from ten thousand,
    ``2,561`` from a thousand, plain digits below.  Halves round to even on the
    double quotient, as Python's float formatting does."""
    return (
        F.when(count >= 1_000_000, F.concat(_pattern(count / F.lit(1_000_000.0), "0.00"), F.lit("M")))
        .when(count >= 10_000, F.concat(_pattern(count / F.lit(1_000.0), "0.0"), F.lit("K")))
        .when(count >= 1_000, F.format_number(count, 0))
        .otherwise(count.cast("string"))
    )


def thousands(count: Column) -> Column:
    """An integer with a comma every three digits; NULL counts as 0."""
    return F.format_number(F.coalesce(count, F.lit(0)).cast("long"), 0)


def signed_whole(value: Column) -> Column:
    """A number rounded to a whole (halves to even) with one sign: ``+`` unless negative."""
    text = _pattern(value, "0")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(value < 0, text).otherwise(
        F.concat(F.lit("+"), text)
    )


def shortened(text: Column, limit: int = 120, keep: int = 117, empty: str = "No description available") -> Column:
    """Card text: a placeholder for NULL or empty text, an ellipsis past ``limit`` code points."""
    return (
        F.when(text.isNull() | (text == ""), F.lit(empty))
        .when(F.length(text) > limit, F.concat(F.substring(text, 1, keep), F.lit("...")))
        .otherwise(text)
    )


def ntz(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A DATE literal from a ``date`` or ISO text."""
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("date")


def utc_timestamp(iso_text: Column) -> Column:
    """Parse ISO-8601 text such as ``2026-05-01T09:51:52Z`` to a zone-less UTC timestamp.

    The text is in UTC, so its wall-clock time is taken as it stands and the
    session's zone plays no part. Unparsable text gives NULL.
    """
    return iso_text.try_cast("timestamp_ntz")
