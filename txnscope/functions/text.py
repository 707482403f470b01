"""Text formatting of numbers without scientific notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC = r"^(-?)(\d)(?:\.(\d+))?E(-?\d+)$"
# Java's shortest-digit rendering is exact below 17 significant digits; with
# 17 or more it may carry digits that are not needed to read the value back.
_MAX_TRUSTED_DIGITS = 16


def shortest_text(value: Column) -> Column:
    """The double as text with the fewest significant digits that read back
    as the same double (Java style, e.g. ``8.646423821618422E17``)."""
    text = value.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"[.]", "")
    digits = F.length(F.regexp_replace(mantissa, r"^0+", ""))
    candidates = F.array(*[F.format_string(f"%.{p - 1}e", value) for p in range(1, 18)])
    shortest = F.filter(candidates, lambda c: c.cast("double") == value)[0]
    java_style = F.regexp_replace(F.regexp_replace(shortest, r"e\+?", "E"), r"E(-?)0+(\d)", "E$1$2")
    return F.when(digits > _MAX_TRUSTED_DIGITS, java_style).otherwise(text)


def plain_decimal_text(value: Column) -> Column:
    """A double as its shortest decimal text with at least one digit after
    the point and no exponent: 25.0, 1500.0, 12.34, 10000000.0, 0.0001.

    Spark renders doubles like Java (``1.0E7``); this rewrites the exponent
    form into positional digits with built-in string functions.
    """
    text = shortest_text(value)
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    lead = F.regexp_extract(text, _SCIENTIFIC, 2)
    frac = F.regexp_extract(text, _SCIENTIFIC, 3)
    exp = F.regexp_extract(text, _SCIENTIFIC, 4).cast("int")
    digits = F.concat(lead, F.regexp_replace(frac, "0+$", ""))
    n = F.length(digits)
    int_part = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(F.substring(digits, 1, exp + 1))
    frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(F.substring(digits, exp + 2, 1 << 30))
    positive = F.concat(sign, int_part, F.lit("."), frac_part)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(value.isNull(), None).when(text.rlike(_SCIENTIFIC), expanded).otherwise(text)


def round_tenths_exact(x: Column) -> Column:
    """Round a double to tenths by its exact binary value, ties to even, as an
    integer count of tenths.

    ``10 * x`` is formed exactly as the unevaluated sum ``s + err`` of two
    doubles (``8x`` and ``2x`` are exact; TwoSum recovers the rounding error),
    so values like 42.65, stored just below the decimal tie, round down as
    correctly rounded formatting does, not up as a half-up rule on the
    shortest decimal text would.
    """
    a = x * 8.0
    b = x * 2.0
    s = a + b
    bb = s - a
    err = (a - (s - bb)) + (b - bb)
    n0 = F.floor(s)
    u = (s - n0) - 0.5
    up = (
        F.when(u > 0, True)
        .when(u < 0, False)
        .when(err > 0, True)
        .when(err < 0, False)
        .otherwise(F.pmod(n0, F.lit(2)) == 1)
    )
    return n0 + F.when(up, 1).otherwise(0)


# Above this magnitude tenths no longer fit the exact integer rounding, and
# doubles have no fractional digits left to round anyway.
_EXACT_TENTHS_BELOW = 1e15


def percent_one_decimal(fraction: Column) -> Column:
    """0.85 -> '85.0%': the fraction times 100 with one correctly rounded decimal."""
    raw = fraction * 100.0
    in_range = F.abs(raw) < F.lit(_EXACT_TENTHS_BELOW)
    x = F.when(in_range, raw).otherwise(F.lit(0.0))
    tenths = round_tenths_exact(x)
    magnitude = F.abs(tenths)
    negative = (tenths < 0) | ((tenths == 0) & (x < 0))
    text = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.floor(magnitude / 10).cast("string"),
        F.lit("."),
        F.pmod(magnitude, F.lit(10)).cast("string"),
        F.lit("%"),
    )
    return (
        F.when(fraction.isNull() | F.isnan(fraction), F.lit(None).cast("string"))
        .when(in_range, text)
        .otherwise(F.format_string("%.1f%%", raw))
    )
