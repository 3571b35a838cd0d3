"""Daily demand forecasts: a capped logistic trend with weekly and yearly seasonality.

Fitting runs per series inside ``groupBy(product_id).applyInPandas``; a series holds at
most one row per day, so each task's input is bounded by the history length, and all
series fit in one job.  Following Taylor and Letham ("Forecasting at Scale", 2018),
sales are modelled as cap(t) * sigmoid(trend + seasonality), with a linear trend and
Fourier terms (weekly order 3 once two weeks of history exist, yearly order 10 once two
years do).  The curve is fitted to the daily counts by ridge-penalised least squares, so
days that sell more than the cap pull it to the cap and no further.  The 80% interval
comes from the 10th and 90th percentiles of the residuals over the square root of the
fit, so it narrows as the cap falls.  Parameters are stored as a table; forecasting is a separate job of plain
column expressions over that table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.session import ship_with_closures

WEEKLY_ORDER = 3
YEARLY_ORDER = 10
WEEK = 7.0
YEAR = 365.25
RIDGE = 0.1
FIT_STEPS = 200
N_COEF = 2 + 2 * WEEKLY_ORDER + 2 * YEARLY_ORDER

PARAMS_SCHEMA = ("product_id long, first_ds date, last_ds date, span double, base_cap double, "
                 "release_date date, successor_release_date date, coef array<double>, "
                 "resid_lo double, resid_hi double, n_days long")


def _design(day_numbers: np.ndarray, t: np.ndarray, weekly: bool, yearly: bool) -> np.ndarray:
    cols = [np.ones_like(t), t]
    for period, order, on in ((WEEK, WEEKLY_ORDER, weekly), (YEAR, YEARLY_ORDER, yearly)):
        for k in range(1, order + 1):
            angle = 2 * math.pi * k * day_numbers / period
            cols.append(np.sin(angle) if on else np.zeros_like(t))
        for k in range(1, order + 1):
            angle = 2 * math.pi * k * day_numbers / period
            cols.append(np.cos(angle) if on else np.zeros_like(t))
    return np.column_stack(cols)


def _capped(x: np.ndarray, cap: np.ndarray, coef: np.ndarray) -> np.ndarray:
    return cap / (1 + np.exp(-np.clip(x @ coef, -50, 50)))


def _fit_curve(x: np.ndarray, y: np.ndarray, cap: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Coefficients of the capped curve closest to the counts, by damped Gauss-Newton steps."""
    def loss(c: np.ndarray) -> float:
        return float(np.sum((y - _capped(x, cap, c)) ** 2) / y.mean() + penalty @ c ** 2)

    coef, damping = np.zeros(x.shape[1]), 1.0
    best = loss(coef)
    for _ in range(FIT_STEPS):
        fitted = _capped(x, cap, coef)
        slope = x * (fitted * (1 - fitted / cap))[:, None]
        bend = slope.T @ slope / y.mean() + np.diag(penalty)
        step = np.linalg.solve(bend + damping * np.diag(np.diag(bend)), slope.T @ (y - fitted) / y.mean() - penalty * coef)
        found = loss(coef + step)
        if found < best:
            settled = best - found < 1e-9 * best
            coef, best, damping = coef + step, found, damping / 4
            if settled:
                break
        elif damping > 1e9:
            break
        else:
            damping *= 4
    return coef


def _weighted_percentiles(values: np.ndarray, weights: np.ndarray, percents: list[float]) -> np.ndarray:
    order = np.argsort(values)
    below = np.cumsum(weights[order]) - weights[order] / 2
    return np.interp(np.array(percents) / 100, below / weights.sum(), values[order])


def _fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    days = pdf["day_number"].to_numpy(dtype=float)
    first, last = days.min(), days.max()
    span = max(last - first, 1.0)
    t = (days - first) / span
    y = pdf["y"].to_numpy(dtype=float)
    cap = pdf["cap"].to_numpy(dtype=float)
    weekly = span >= 14
    yearly = span >= 730
    x = _design(days, t, weekly, yearly)
    penalty = np.full(N_COEF, RIDGE)
    penalty[:2] = 1e-3
    coef = _fit_curve(x, y, cap, penalty)
    fitted = _capped(x, cap, coef)
    # Weighted by the fit: days whose cap is nearly zero say little about the spread of sales.
    lo, hi = _weighted_percentiles((y - fitted) / np.sqrt(fitted), fitted, [10, 90])
    row = pdf.iloc[0]
    return pd.DataFrame([{
        "product_id": int(row["product_id"]), "first_ds": pdf["ds"].iloc[0], "last_ds": pdf["ds"].iloc[-1],
        "span": float(span), "base_cap": float(row["base_cap"]), "release_date": row["release_date"],
        "successor_release_date": row["successor_release_date"], "coef": [float(c) for c in coef],
        "resid_lo": float(min(lo, 0.0)), "resid_hi": float(max(hi, 0.0)), "n_days": int(len(pdf))}])


def fit_demand(daily: DataFrame, products: DataFrame, cap_multiplier: float = 1.5) -> DataFrame:
    """One parameter row per series of ``daily`` (product_id, ds, y, cap)."""
    p = products.select("product_id", "release_date", "successor_release_date")
    rows = (daily.join(p, "product_id")
            .withColumn("day_number", F.unix_date("ds"))
            .withColumn("base_cap", F.lit(cap_multiplier) * F.max("y").over(Window.partitionBy("product_id"))))
    cols = ["product_id", "ds", "day_number", "y", "cap", "base_cap", "release_date", "successor_release_date"]
    return rows.select(*cols).groupBy("product_id").applyInPandas(_fit_series, PARAMS_SCHEMA)


def forecast_demand(params: DataFrame, periods: int = 90) -> DataFrame:
    """Daily predictions with 80% bounds for the ``periods`` days after each series'
    last sale."""
    return forecast_dates(params, F.date_add("last_ds", 1), F.date_add("last_ds", periods))


def forecast_dates(params: DataFrame, first: Column, last: Column) -> DataFrame:
    """Predictions for every date from ``first`` to ``last``, as column expressions over the
    stored parameters (no Python workers)."""
    days = params.select("*", F.explode(F.sequence(first, last)).alias("date"))
    day_number = F.unix_date("date").cast("double")
    t = (day_number - F.unix_date("first_ds").cast("double")) / F.col("span")
    terms = [F.col("coef")[0], F.col("coef")[1] * t]
    i = 2
    for period, order in ((WEEK, WEEKLY_ORDER), (YEAR, YEARLY_ORDER)):
        for fn in (F.sin, F.cos):
            for k in range(1, order + 1):
                terms.append(F.col("coef")[i] * fn(F.lit(2 * math.pi * k / period) * day_number))
                i += 1
    z = terms[0]
    for term in terms[1:]:
        z = z + term
    cap = dates.lifecycle_cap(F.col("date"), F.col("release_date"), F.col("successor_release_date"),
                              F.col("base_cap"))
    pred = cap / (1 + F.exp(-z))
    return days.select("product_id", "date", pred.alias("prediction"),
                       (pred + F.col("resid_lo") * F.sqrt(pred)).alias("lower_bound"),
                       (pred + F.col("resid_hi") * F.sqrt(pred)).alias("upper_bound"))


ship_with_closures(__import__(__name__, fromlist=["_fit_series"]))
