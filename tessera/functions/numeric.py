"""Exact rounding of ratios of integers.

Rounding a double to 2 places gives different answers across engines when the
value sits on a half (8.665 is stored as 8.66499...). Ratios of integer counts
and sums are instead rounded half away from zero in integer arithmetic, which
is exact for any size of data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers."""
    a, b = a.cast("decimal(38,0)"), b.cast("decimal(38,0)")
    return ((a - a % b) / b).cast("long")


def ratio_2dp(num, den, scale: int = 1) -> Column:
    """``round(scale * num / den, 2)``, half away from zero; null when ``den`` is 0
    or null. ``num``, ``den`` and ``scale`` are integers."""
    n, d = _c(num).cast("long") * scale, _c(den).cast("long")
    mag = _idiv(F.abs(n) * 200 + d, d * 2)
    return F.when(d != 0, F.signum(n) * mag / 100.0).cast("double")


def pct_2dp(num, den) -> Column:
    """Percentage ``100 * num / den`` to 2 places."""
    return ratio_2dp(num, den, 100)


def mean_2dp(total, count) -> Column:
    """Mean of integers ``total / count`` to 2 places."""
    return ratio_2dp(total, count, 1)


def sql_ratio_2dp(num: str, den: str, scale: int = 1) -> str:
    """The same rounding as DuckDB SQL text, for reference queries."""
    n = f"(({num}) * {scale})"
    return (
        f"CASE WHEN ({den}) <> 0 THEN sign({n}) * ((abs({n}) * 200 + ({den})) // (({den}) * 2)) / 100.0 END"
    )
