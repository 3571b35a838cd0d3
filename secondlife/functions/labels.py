"""Velocity labels and buying targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from secondlife.schemas import AGING, PRIME

AGING_THRESHOLD_DAYS = 90


def predicted_days(prediction: Column) -> Column:
    """Whole days, rounded half to even."""
    return F.bround(prediction, 0).cast("int")


def velocity_label(days: Column, threshold: float = AGING_THRESHOLD_DAYS) -> Column:
    return F.when(days > threshold, F.lit(AGING)).when(days.isNotNull(), F.lit(PRIME))


def mover_category(days_in_stock: Column, median: Column) -> Column:
    """Prime at or below the median (negatives too); everything else, NULLs included, aging."""
    return F.when(days_in_stock <= median, F.lit(PRIME)).otherwise(F.lit(AGING))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or the divisor is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
