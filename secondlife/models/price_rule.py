"""The factors of the book-value rule, learnt from what phones really cost.

The rule multiplies list price, a factor per grade, a daily decay and a drop after the
successor's release, so its logarithm is linear in all six parameters and least squares
needs only sums per grade.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.schemas import PHONE

GRADES = ("A", "B", "C", "D")


def purchase_sums(units: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per grade over usable purchases.  ``age`` is in days, ``late`` is 1 after the successor's release, ``worth`` the logarithm of price over list price."""
    phones = products.filter((F.col("product_type") == PHONE) & F.col("release_date").isNotNull()).select(
        "product_id", "original_msrp", "release_date", "successor_release_date")
    rows = (units.filter(F.col("grade").isin(*GRADES) & (F.col("acquisition_price") > 0)).join(phones, "product_id")
            .filter("acquisition_price <= original_msrp")
            .select("grade", F.greatest(F.lit(0), F.datediff("acquisition_date", "release_date")).alias("age"),
                    F.coalesce(F.col("acquisition_date") > F.col("successor_release_date"), F.lit(False)).cast("int").alias("late"),
                    F.log(F.col("acquisition_price").cast("double") / F.col("original_msrp").cast("double")).alias("worth")))
    whole = lambda column: F.sum(column.cast("decimal(20,0)"))  # exact at any number of rows
    age, late = F.col("age"), F.col("late")
    return rows.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"), whole(age).alias("age"), whole(late).alias("late"), whole(age * age).alias("age_age"),
        whole(age * late).alias("age_late"), F.avg("worth").alias("worth"),
        F.covar_pop("age", "worth").alias("age_worth"), F.covar_pop("late", "worth").alias("late_worth"))


def solve_price_rule(sums: list) -> dict[str, float | None]:
    """The six parameters with the smallest squared error; None for those that the purchases leave open.

    Spreads within grades are kept as exact fractions, so that "left open" is no matter of rounding."""
    aa = al = ll = Fraction(0)
    a_worth = l_worth = 0.0
    means = {}
    for row in sums:
        n, age, late = int(row["n"]), int(row["age"]), int(row["late"])
        means[row["grade"]] = Fraction(age, n), Fraction(late, n), row["worth"]
        aa += int(row["age_age"]) - Fraction(age * age, n)
        al += int(row["age_late"]) - Fraction(age * late, n)
        ll += late - Fraction(late * late, n)
        a_worth += n * row["age_worth"]
        l_worth += n * row["late_worth"]
    spread = aa * ll - al * al
    # ``free`` are the directions (daily, drop) in which the slopes may move without changing the fit within grades.
    if spread:
        daily, drop, free = (float(ll) * a_worth - float(al) * l_worth) / float(spread), (float(aa) * l_worth - float(al) * a_worth) / float(spread), []
    elif aa:
        daily, drop, free = a_worth / float(aa), 0.0, [(-al / aa, Fraction(1))]
    elif ll:
        daily, drop, free = 0.0, l_worth / float(ll), [(Fraction(1), Fraction(0))]
    else:
        daily, drop, free = 0.0, 0.0, [(Fraction(1), Fraction(0)), (Fraction(0), Fraction(1))]
    found: dict[str, float | None] = {}
    for grade in GRADES:
        fixed = grade in means and all(a * means[grade][0] + b * means[grade][1] == 0 for a, b in free)
        found[f"grade_{grade}"] = (math.exp(means[grade][2] - daily * float(means[grade][0]) - drop * float(means[grade][1]))
                                   if fixed else None)
    found["daily_decay_rate"] = None if any(a for a, _ in free) else -math.expm1(daily)
    found["successor_release_drop"] = None if any(b for _, b in free) else math.exp(drop)
    return found
