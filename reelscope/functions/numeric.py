"""Exact decimal ratios and means.

Indicators feed ranks, tiers and classes, so one wrong last digit changes a
label. Everything stays in decimal until the output:

* per-video indicators are exact ratios rounded half to even (``bround``);
* report means are exact ``sum / count`` rounded half away from zero
  (``round``). Spark's ``avg`` on decimals rounds at scale + 4 first and on
  integers returns a double, so it is not used for rounded means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_INT = T.DecimalType(20, 0)
WIDE_PRODUCT = T.DecimalType(23, 0)  # a few hundred times any counter


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_even(num: Column, den: Column, scale: int, out: T.DecimalType) -> Column:
    """``num / den`` as an exact decimal rounded half to even; 0 unless den > 0."""
    exact = F.try_divide(num.cast(WIDE_PRODUCT), den.cast(WIDE_INT))
    return (F.when(den > 0, F.bround(exact, scale)).otherwise(F.lit(0))).cast(out)


def ratio_half_up(num: Column, den: Column, scale: int, out: T.DecimalType) -> Column:
    """``num / den`` rounded half away from zero; NULL when den is 0 or NULL."""
    exact = F.try_divide(num.cast(T.DecimalType(30, 4)), den.cast(WIDE_INT))
    return F.when(den != 0, F.round(exact, scale)).cast(out)


def exact_mean(c: Column | str) -> Column:
    """Unrounded exact decimal mean of non-null values (aggregate)."""
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c).cast(WIDE_INT))


def mean_half_up(c: Column | str, scale: int, out: T.DecimalType | None = None) -> Column:
    """Exact mean of non-null values rounded half away from zero (aggregate).

    Integer inputs are widened to decimal first so the division is exact.
    NULL when there is no value.
    """
    c = _col(c)
    mean = F.round(exact_mean(c), scale)
    return mean.cast(out) if out is not None else mean


def int_mean_half_up(c: Column | str, scale: int, out: T.DecimalType) -> Column:
    """As :func:`mean_half_up` for integer columns such as views."""
    return mean_half_up(_col(c).cast(WIDE_INT), scale, out)


def sample_stddev(c: Column | str, scale: int, out: T.DecimalType) -> Column:
    """Sample standard deviation rounded half away from zero; NULL for one row."""
    sd = F.stddev_samp(_col(c).cast("double"))
    return F.round(sd.cast(T.DecimalType(38, 10)), scale).cast(out)
