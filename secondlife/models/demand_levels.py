"""When the demand for a phone model shifted: its days cut into periods of steady sales.

The cut has the largest Poisson likelihood, less the logarithm of the series' length for
every period.  It is found exactly, from the last day backwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.session import ship_with_closures

LEVELS_SCHEMA = "product_id long, first_day int, last_day int, units long, daily_units double"


def steady_periods(counts: np.ndarray, least_days: int = 30) -> list[int]:
    """First days (from 0) of the best periods of at least ``least_days``; none for a shorter series.

    Of equally good cuts, the one with fewest periods wins, then the one with the earliest starts."""
    n = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    best, periods, following = np.full(n + 1, -np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n] = 0
    for start in range(n - least_days, -1, -1):
        ends = np.arange(start + least_days, n + 1)
        units = total[ends] - total[start]
        value = units * np.log(np.maximum(units, 1) / (ends - start)) - np.log(n) + best[ends]
        # Equal sums may differ in their last digits.
        tied = np.flatnonzero(value >= value.max() - 1e-9 * max(1.0, abs(value.max())))
        chosen = tied[np.argmin(periods[ends[tied]])]
        best[start], following[start], periods[start] = value[chosen], ends[chosen], periods[ends[chosen]] + 1
    starts = [0] if n >= least_days else []
    while starts and following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_levels(daily: DataFrame, as_of, least_days: int = 30) -> DataFrame:
    """Periods of steady demand of each series in ``daily`` (``product_id, ds, y``: days with sales only) up to ``as_of``.

    A task gets one row per day of a series, so its input is bounded by the length of the history."""
    def levels(series: pd.DataFrame) -> pd.DataFrame:
        first, n = series["day"].min(), int(series["end_day"].iloc[0] - series["day"].min() + 1)
        counts = np.zeros(n, np.int64)
        counts[series["day"] - first] = series["y"]
        starts = np.array(steady_periods(counts, least_days), int)
        ends = np.append(starts[1:], n)[:len(starts)]
        units = np.array([counts[a:b].sum() for a, b in zip(starts, ends)], np.int64)
        return pd.DataFrame({"product_id": series["product_id"].iloc[0], "first_day": first + starts, "last_day": first + ends - 1,
                             "units": units, "daily_units": units / (ends - starts)})

    days = daily.select("product_id", F.unix_date("ds").alias("day"), F.unix_date(dates.as_date(as_of)).alias("end_day"), "y")
    return (days.groupBy("product_id").applyInPandas(levels, LEVELS_SCHEMA)
            .select("product_id", F.date_from_unix_date("first_day").alias("start_date"), F.date_from_unix_date("last_day").alias("end_date"),
                    "units", "daily_units"))


ship_with_closures(__import__(__name__, fromlist=["steady_periods"]))
