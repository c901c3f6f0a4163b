"""Text rendering of values on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, with a fractional digit and no E notation.

    202500.0 -> '202500.0', 1.17E8 -> '117000000.0', 1.0E-4 -> '0.0001'. Null stays null.
    """
    s = x.cast("double").cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(frac)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp - n), F.lit(".0"))
    split = F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."),
                     F.substr(digits, exp + 2, F.lit(1 << 20)))
    small_frac = F.when(frac == F.lit("0"), F.lit("")).otherwise(frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, small_frac)
    expanded = F.when(exp < 0, small).when(exp >= n, whole).otherwise(split)
    return F.when(F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == F.lit(float("inf"))), s) \
            .when(s.rlike(_SCI), expanded).otherwise(s)
