"""Display text for values: currency, percent, integer, plain and compact forms.

Rounding is half away from zero at the last shown digit, applied to the
value's shortest decimal spelling (so 0.0425 as a percent is 4.3%, even
though its binary double sits a hair below).  The value is first turned into
a decimal, rounded there, and only then printed, so ``format_number``'s own
half-even rounding never comes into play.  From 1e26 on, where that decimal
has no room, the double itself is printed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,12)"


def _decimal(x: Column) -> Column:
    return x.try_cast(_DEC)


def _print(d: Column, digits: int, grouped: bool) -> Column:
    """Print an already rounded decimal with exactly ``digits`` decimals."""
    if grouped:
        return F.format_number(d, digits)
    return d.try_cast(f"decimal(38,{digits})").cast("string")


def _large(x: Column, digits: int, grouped: bool) -> Column:
    """A finite double beyond the decimal's range, printed as it is."""
    text = F.format_number(x.cast("double"), digits)
    return F.when(F.abs(x) < float("inf"), text if grouped else F.replace(text, F.lit(",")))


def _fixed(x: Column, digits: int, grouped: bool) -> Column:
    """``x`` (a double) rounded half away from zero and printed with ``digits`` decimals."""
    return F.coalesce(_print(F.round(_decimal(x), digits), digits, grouped), _large(x, digits, grouped))


def _fixed_scaled(x: Column, shift: int, digits: int, grouped: bool) -> Column:
    """Like ``_fixed`` for ``x * 10 ** shift``: rounded once, before it is scaled."""
    scaled = F.try_multiply(F.round(_decimal(x), digits + shift), F.lit(10.0 ** shift).cast("decimal(10,6)"))
    return F.coalesce(_print(scaled, digits, grouped), _large(x * 10.0 ** shift, digits, grouped))


def format_value(value: Column, value_format: Column) -> Column:
    """``n/a`` when missing; ``$1,235`` / ``$-40``; ``4.3%``; ``1,235``; ``12.35``."""
    return (F.when(value.isNull(), "n/a")
            .when(value_format == "currency", F.concat(F.lit("$"), _fixed(value, 0, True)))
            .when(value_format == "percent", F.concat(_fixed_scaled(value, 2, 1, False), F.lit("%")))
            .when(value_format == "integer", _fixed(value, 0, True))
            .otherwise(_fixed(value, 2, False)))


def format_signed_change(change: Column, value_format: Column) -> Column:
    """``+`` / ``-`` / nothing (for exactly 0), then the formatted magnitude."""
    sign = F.when(change > 0, "+").when(change < 0, "-").otherwise("")
    return F.when(change.isNull(), "n/a").otherwise(F.concat(sign, format_value(F.abs(change), value_format)))


def format_compact(value: Column) -> Column:
    """``2.5M``, ``1.2K``, ``4.3%`` for non-zero fractions, else a grouped integer; '' when missing."""
    a = F.abs(value)
    return (F.when(value.isNull(), "")
            .when(a >= 1_000_000, F.concat(_fixed_scaled(value, -6, 1, False), F.lit("M")))
            .when(a >= 1_000, F.concat(_fixed_scaled(value, -3, 1, False), F.lit("K")))
            .when((value != 0) & (a < 1), F.concat(_fixed_scaled(value, 2, 1, False), F.lit("%")))
            .otherwise(_fixed(value, 0, True)))
