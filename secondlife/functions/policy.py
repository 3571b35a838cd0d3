"""Pricing policy: depreciation, margins, markdowns and expected time on market.

The constants are the chain's policy values; each formula is a column expression so
it runs inside whole-stage code generation over any table of units.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PricingPolicy:
    # Book value: share of list price kept at purchase, daily decay, successor hit.
    initial_value_factor: float = 0.9
    daily_decay: float = 0.9998
    successor_factor: float = 0.8
    # Book-value factor per cosmetic grade; any other grade text gets the default.
    grade_value: dict = field(default_factory=lambda: {"A": 0.94, "B": 0.78, "C": 0.65, "D": 0.40})
    grade_value_default: float = 0.5
    # Maximum selling margin: base plus a tier premium, minus a grade penalty.
    margin_base: float = 1.05
    margin_tier_premium: float = 0.07
    grade_penalty: dict = field(default_factory=lambda: {"A": 0.0, "B": 0.012, "C": 0.03, "D": 0.50})
    grade_penalty_default: float = 0.07
    # Markdown: margin lost per day held, and the floor margin.
    daily_markdown: float = 0.0005
    margin_floor: float = 0.90
    accessory_markup: float = 1.2
    # Days on market: triangular spread from 1 day, mode and high by tier, scaled by grade.
    days_low: float = 1.0
    mode_base: float = 120.0
    mode_tier_slope: float = 105.0
    high_base: float = 365.0
    high_tier_slope: float = 275.0
    grade_days_scale: dict = field(default_factory=lambda: {"A": 1.0, "B": 1.5, "C": 2.0, "D": 2.5})
    grade_days_scale_default: float = 2.0


DEFAULT_POLICY = PricingPolicy()


def lookup(key: Column, table: dict, default: float) -> Column:
    """Exact-text lookup of a grade in a small policy table."""
    expr = None
    for k, v in table.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def round_money(x: Column) -> Column:
    """Half-up rounding to cents, as decimal(12,2)."""
    return F.round(x.cast("decimal(20,6)"), 2).cast("decimal(12,2)")


def book_value(msrp: Column, release: Column, successor: Column, grade: Column, as_of: Column,
               policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    age = F.datediff(as_of, release)
    value = (msrp.cast("double") * policy.initial_value_factor
             * F.pow(F.lit(policy.daily_decay), F.greatest(F.lit(0), age).cast("double")))
    value = F.when(successor.isNotNull() & (as_of > successor), value * policy.successor_factor).otherwise(value)
    value = value * lookup(grade, policy.grade_value, policy.grade_value_default)
    value = F.greatest(F.lit(0.0), value)
    return F.when(release.isNotNull(), round_money(value))


def tier_scale(tier: Column, tier_min: Column, tier_max: Column) -> Column:
    """Tier min-max scaled over the catalogue's phones; 1 when all tiers are equal."""
    return (F.when(tier.isNull(), F.lit(None).cast("double"))
            .when(tier_max == tier_min, F.lit(1.0))
            .otherwise((tier - tier_min) / (tier_max - tier_min)))


def max_margin(t: Column, grade: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    return (F.lit(policy.margin_base) + F.lit(policy.margin_tier_premium) * t
            - lookup(grade, policy.grade_penalty, policy.grade_penalty_default))


def markdown_unit_price(msrp: Column, cost: Column, margin: Column, days_held: Column,
                        policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    factor = F.greatest(F.lit(policy.margin_floor), margin - F.lit(policy.daily_markdown) * days_held)
    price = F.least(msrp.cast("double"), cost.cast("double") * factor)
    return F.when(cost.isNotNull() & margin.isNotNull(), round_money(price))


def accessory_price(msrp: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    return F.round(msrp * F.lit(policy.accessory_markup).cast("decimal(4,2)"), 2).cast("decimal(12,2)")


def expected_days(t: Column, grade: Column, policy: PricingPolicy = DEFAULT_POLICY) -> Column:
    """Mean of the triangular spread (low, mode, high) of days to sell."""
    s = lookup(grade, policy.grade_days_scale, policy.grade_days_scale_default)
    high = (F.lit(policy.high_base) - F.lit(policy.high_tier_slope) * t) * s
    mode = F.least((F.lit(policy.mode_base) - F.lit(policy.mode_tier_slope) * t) * s, high)
    return (F.lit(policy.days_low) + mode + high) / 3.0
