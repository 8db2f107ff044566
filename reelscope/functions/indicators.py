"""The four per-video engagement indicators.

All are exact ratios of the API counters rounded half to even: engagement
rate, interaction depth and virality index to 4 places, view velocity to 2.
They are computed in a type that holds any ratio of counters, so that one
extreme video can be reported; :func:`fit_stored_types` gives the stored types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions import numeric, times
from reelscope.schemas import EXACT_KPI, KPI2, KPI4

STORED_TYPES = {"engagement_rate": KPI4, "idr": KPI4, "vii": KPI4, "vvi": KPI2}


def _wide(counter: Column) -> Column:
    return counter.cast(numeric.WIDE_INT)


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """100 * (likes + comments) / views; 0 unless views > 0."""
    return numeric.ratio_even((_wide(likes) + comments) * 100, views, 4, EXACT_KPI)


def interaction_depth(comments: Column, likes: Column) -> Column:
    """100 * comments / likes; 0 unless likes > 0."""
    return numeric.ratio_even(_wide(comments) * 100, likes, 4, EXACT_KPI)


def virality_index(likes: Column, comments: Column, views: Column) -> Column:
    """100 * (likes + 3 * comments) / views; 0 unless views > 0."""
    return numeric.ratio_even((_wide(likes) + _wide(comments) * 3) * 100, views, 4, EXACT_KPI)


def view_velocity(views: Column, published_at: Column, as_of: Column) -> Column:
    """Views per whole elapsed 24-hour period up to ``as_of``, at least one period."""
    periods = F.greatest(times.whole_days_between(published_at, as_of), F.lit(1))
    return numeric.ratio_even(views, periods, 2, EXACT_KPI)


def fit_stored_types(videos: DataFrame) -> DataFrame:
    """Indicators in their stored types; a value too large for its type is NULL."""
    return videos.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in STORED_TYPES.items()})
