"""Date and product-lifecycle features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLIDAY_MONTHS = (11, 12)
DATE_COLUMNS = ("release_date", "successor_release_date", "acquisition_date", "transaction_date")


def as_date(value) -> Column:
    """A date literal from 'yyyy-MM-dd' text, a date, or a column."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def date_feature_columns(d: Column, release: Column, successor: Column) -> list[Column]:
    """Calendar and lifecycle features of a product at date ``d``.

    ``has_successor`` is 1 as soon as a successor date is known, even when it lies
    after ``d``; the day count is then negative.
    """
    return [
        F.datediff(d, release).alias("days_since_model_release"),
        F.coalesce(F.datediff(d, successor), F.lit(0)).alias("days_since_successor_release"),
        F.when(successor.isNotNull(), 1).otherwise(0).alias("has_successor"),
        F.month(d).alias("month_of_year"),
        F.when(F.month(d).isin(*HOLIDAY_MONTHS), 1).otherwise(0).alias("is_holiday_season"),
    ]


def coerce_date(col: Column) -> Column:
    """Any value to a date; text that is not a date becomes NULL."""
    return col.try_cast("date")


def coerce_dates(rows: DataFrame) -> DataFrame:
    """``rows`` with whichever date columns they have parsed into dates, NULL where the text is none."""
    return rows.withColumns({c: coerce_date(F.col(c)) for c in DATE_COLUMNS if c in rows.columns})


def lifecycle_cap(ds: Column, release: Column, successor: Column, base_cap: Column) -> Column:
    """Demand ceiling: falls linearly to zero over two years from release, and from half
    the ceiling to zero over one year once the successor has shipped; never below 0.01."""
    d = 1.0 - F.datediff(ds, release) / F.lit(730.0)
    after = 0.5 - F.datediff(ds, successor) / F.lit(365.0)
    d = F.when(successor.isNotNull() & (ds > successor), F.least(d, after)).otherwise(d)
    return F.greatest(F.lit(0.01), base_cap * d)
