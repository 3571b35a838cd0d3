"""Rule-based valuation of inventory: book value, margins, markdowns, time on market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.functions import dates, labels, policy as pol
from secondlife.schemas import ACCESSORY, IN_STOCK, PHONE


def tier_bounds(products: DataFrame) -> DataFrame:
    """One-row table of the phone tier range (a bounded, broadcastable side)."""
    return (products.filter((F.col("product_type") == PHONE) & F.col("model_tier").isNotNull())
            .agg(F.min("model_tier").alias("tier_min"), F.max("model_tier").alias("tier_max")))


def _units_with_products(units: DataFrame, products: DataFrame, in_stock_only: bool) -> DataFrame:
    u = units.filter(F.col("status") == IN_STOCK) if in_stock_only else units
    p = products.select("product_id", "original_msrp", "model_tier", "release_date", "successor_release_date")
    return u.join(p, "product_id")


def _with_tier_scale(df: DataFrame, products: DataFrame) -> DataFrame:
    return (df.crossJoin(F.broadcast(tier_bounds(products)))
            .withColumn("t", pol.tier_scale(F.col("model_tier"), F.col("tier_min"), F.col("tier_max"))))


def depreciated_value(units: DataFrame, products: DataFrame, as_of,
                      policy: pol.PricingPolicy = pol.DEFAULT_POLICY, in_stock_only: bool = False) -> DataFrame:
    rows = _units_with_products(units, products, in_stock_only)
    return rows.select("unit_id", pol.book_value(F.col("original_msrp"), F.col("release_date"),
                                                 F.col("successor_release_date"), F.col("grade"),
                                                 dates.as_date(as_of), policy).alias("book_value"))


def max_margin(units: DataFrame, products: DataFrame, policy: pol.PricingPolicy = pol.DEFAULT_POLICY,
               in_stock_only: bool = False) -> DataFrame:
    rows = _with_tier_scale(_units_with_products(units, products, in_stock_only), products)
    return rows.select("unit_id", pol.max_margin(F.col("t"), F.col("grade"), policy).alias("max_margin"))


def markdown_prices(units: DataFrame, products: DataFrame, as_of,
                    policy: pol.PricingPolicy = pol.DEFAULT_POLICY) -> DataFrame:
    """In-stock phones repriced by days held; every accessory at the markup."""
    rows = _with_tier_scale(_units_with_products(units, products, True), products)
    held = F.datediff(dates.as_date(as_of), F.col("acquisition_date"))
    unit_rows = rows.select(
        F.lit("unit").alias("item_type"), F.col("unit_id").alias("item_id"),
        pol.markdown_unit_price(F.col("original_msrp"), F.col("acquisition_price"),
                                pol.max_margin(F.col("t"), F.col("grade"), policy), held, policy).alias("price"))
    acc_rows = (products.filter(F.col("product_type") == ACCESSORY)
                .select(F.lit("accessory").alias("item_type"), F.col("product_id").alias("item_id"),
                        pol.accessory_price(F.col("original_msrp"), policy).alias("price")))
    return unit_rows.unionByName(acc_rows)


def rule_based_prices(units: DataFrame, products: DataFrame, as_of,
                      policy: pol.PricingPolicy = pol.DEFAULT_POLICY) -> DataFrame:
    """Stand-in prices of in-stock phones: book value, markdown price, list price, and the cost."""
    rows = _with_tier_scale(_units_with_products(units, products, True), products)
    asof = dates.as_date(as_of)
    return rows.select(
        "unit_id",
        pol.book_value(F.col("original_msrp"), F.col("release_date"), F.col("successor_release_date"), F.col("grade"),
                       asof, policy).alias("sell_low"),
        pol.markdown_unit_price(F.col("original_msrp"), F.col("acquisition_price"),
                                pol.max_margin(F.col("t"), F.col("grade"), policy),
                                F.datediff(asof, F.col("acquisition_date")), policy).alias("sell_median"),
        F.col("original_msrp").alias("sell_high"), F.col("acquisition_price").alias("buy_median"))


def expected_days_on_market(units: DataFrame, products: DataFrame, as_of,
                            policy: pol.PricingPolicy = pol.DEFAULT_POLICY, in_stock_only: bool = True) -> DataFrame:
    rows = _with_tier_scale(_units_with_products(units, products, in_stock_only), products)
    exp_days = pol.expected_days(F.col("t"), F.col("grade"), policy)
    sale_date = F.date_add(F.col("acquisition_date"), F.floor(exp_days).cast("int"))
    return rows.select("unit_id", exp_days.alias("expected_days"), sale_date.alias("expected_sale_date"),
                       (sale_date < dates.as_date(as_of)).alias("overdue"))


def velocity_labels(predictions: DataFrame, prediction_col: str, key: str = "unit_id") -> DataFrame:
    d = labels.predicted_days(F.col(prediction_col))
    return (predictions.filter(F.col(prediction_col).isNotNull())
            .select(key, d.alias("predicted_days"), labels.velocity_label(d).alias("velocity_label")))


def profit_targets(prices: DataFrame, desired_profit=0, key: str = "unit_id") -> DataFrame:
    """Targets = each selling price minus the desired profit; alert when the expected
    buy price is strictly above the high target."""
    profit = F.lit(str(desired_profit or 0)).cast("decimal(12,2)")
    t = {k: (F.col(f"sell_{k}").cast("decimal(12,2)") - profit) for k in ("low", "median", "high")}
    return prices.select(key, t["low"].alias("target_low"), t["median"].alias("target_median"),
                         t["high"].alias("target_high"), (F.col("buy_median") > t["high"]).alias("market_alert"))


def store_stock_valuation(units: DataFrame, products: DataFrame, as_of,
                          policy: pol.PricingPolicy = pol.DEFAULT_POLICY) -> DataFrame:
    """Per store: in-stock phones, their cost, book value and overdue count."""
    rows = _with_tier_scale(_units_with_products(units, products, True), products)
    asof = dates.as_date(as_of)
    exp_days = pol.expected_days(F.col("t"), F.col("grade"), policy)
    overdue = F.date_add(F.col("acquisition_date"), F.floor(exp_days).cast("int")) < asof
    value = pol.book_value(F.col("original_msrp"), F.col("release_date"), F.col("successor_release_date"),
                           F.col("grade"), asof, policy)
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("in_stock_units"),
        F.sum("acquisition_price").alias("cost_total"),
        F.sum(value).alias("book_value_total"),
        F.count(F.when(overdue, 1)).alias("overdue_units"))


AGE_BUCKETS = ((0, 30, "0-30"), (31, 90, "31-90"), (91, 180, "91-180"))
OLDEST_BUCKET = "181+"


def inventory_aging(units: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """In-stock phones per store and days-held bucket, with their cost: the view a
    buyer uses to decide where to mark down or transfer stock."""
    held = F.datediff(dates.as_date(as_of), F.col("acquisition_date"))
    bucket = F.when(held < 0, F.lit("not yet acquired"))
    for lo, hi, name in AGE_BUCKETS:
        bucket = bucket.when(held.between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    rows = units.filter(F.col("status") == IN_STOCK).join(products.select("product_id"), "product_id", "left_semi")
    return (rows.groupBy("store_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("units"), F.sum("acquisition_price").alias("cost_total"),
                 F.max(held).alias("oldest_days")))
