"""Exact ratios, means and decimal parsing.

Shares and means are reported rounded half away from zero. A quotient kept to
a few digits and then rounded would be rounded twice, so ratios are computed
as whole numbers: how many units of the last place fit, with half a unit added.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(32,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: str | Column, den: str | Column, places: int = 2,
                  scale: int = 1, as_type: str = "double") -> Column:
    """``round(scale * num / den, places)``, exact, NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are counts or decimal amounts of up to 6 places; ``scale`` is 100 for a
    percent and 1 for a fraction.
    """
    n = _col(num).cast(_WIDE)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    twice = F.abs(n) * F.lit(2 * scale * 10 ** places).cast("decimal(11,0)")
    units = F.call_function("div", twice + F.abs(d), F.abs(d) * 2).cast("decimal(20,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return (signed * F.lit(Decimal(1).scaleb(-places))).cast(as_type)


def exact_mean(total: str | Column, count: str | Column, places: int,
               as_type: str = "double") -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return rounded_ratio(total, count, places=places, scale=1, as_type=as_type)


# A plain decimal number with an optional sign and a point as separator.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(col: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Trimmed text read as a decimal with a point, NULL if NULL or malformed.

    Currency signs, thousands separators, decimal commas and exponents do not
    parse. Values with more digits than ``scale`` are rounded half up.
    """
    t = F.trim(_col(col))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parses_as_decimal(col: str | Column) -> Column:
    """True when ``parse_decimal`` gives a number; text with too many digits does not parse (NULL for NULL input)."""
    return F.when(_col(col).isNotNull(), parse_decimal(col).isNotNull())
