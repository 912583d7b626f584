"""Exact decimal helpers.

Spark's decimal division rounds its quotient to a fixed scale before any later ``round``,
so ``round(sum / n, 2)`` can round twice and land on the wrong side of a half once ``n``
is large.  ``half_up_ratio`` stays in integers (Spark's exact ``div``) until the final
scale shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, scale: int, out_type: str) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` digits.

    ``numerator`` is any exact number, ``denominator`` a positive integer; null when the
    denominator is 0 or null.
    """
    unit = 10 ** scale
    num = (F.abs(numerator) * F.lit(unit)).cast("decimal(38,2)")
    den = denominator.cast("decimal(20,0)")
    units = F.call_function("div", num * 2 + den, den * 2)
    value = (F.signum(numerator).cast("long") * units).cast("decimal(38,0)") / F.lit(unit)
    return F.when(denominator > 0, value.cast(out_type))
