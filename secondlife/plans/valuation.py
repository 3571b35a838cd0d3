"""Rule-based valuation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF
from secondlife.functions import dates
from secondlife.models.price_rule import purchase_sums, solve_price_rule
from secondlife.operators import sell_through, valuation
from secondlife.schemas import PHONE
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize
from secondlife.sources.tables import ResaleTables


def depreciated_value(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Book value of every unit at ``as_of``."""
    t = ResaleTables(spark, tables_dir)
    return valuation.depreciated_value(t.units, t.products, as_of)


def max_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum selling margin of every unit."""
    t = ResaleTables(spark, tables_dir)
    return valuation.max_margin(t.units, t.products)


def markdown_price(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write and return the repriced stock list."""
    t = ResaleTables(spark, tables_dir)
    prices = valuation.markdown_prices(t.units, t.products, as_of)
    return materialize(prices, out_dir or work_dir(spark, "markdown"), "markdown_prices")


def expected_days_on_market(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected days to sell and overdue flag of in-stock phones."""
    t = ResaleTables(spark, tables_dir)
    return valuation.expected_days_on_market(t.units, t.products, as_of)


def velocity_label(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole days and prime/aging label from rule-based expected days."""
    t = ResaleTables(spark, tables_dir)
    exp = valuation.expected_days_on_market(t.units, t.products, as_of)
    return valuation.velocity_labels(exp, "expected_days")


def profit_targets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, desired_profit=0) -> DataFrame:
    """Buying targets and market alert with rule-based stand-in selling prices."""
    t = ResaleTables(spark, tables_dir)
    prices = valuation.rule_based_prices(t.units, t.products, as_of)
    return valuation.profit_targets(prices, desired_profit)


def store_stock_valuation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per store: in-stock phones, cost, book value, overdue count."""
    t = ResaleTables(spark, tables_dir)
    return valuation.store_stock_valuation(t.units, t.products, as_of)


def lifecycle_cap(spark: SparkSession, tables_dir: str, ds_list=None, base_cap: float = 1.0) -> DataFrame:
    """Demand ceiling of every phone with a release date on each listed date
    (default: the first of each month of 2026)."""
    t = ResaleTables(spark, tables_dir)
    ds_values = ds_list or [f"2026-{m:02d}-01" for m in range(1, 13)]
    days = spark.createDataFrame([(d,) for d in ds_values], "ds string").select(F.col("ds").cast("date").alias("ds"))
    phones = t.products.filter((F.col("product_type") == PHONE) & F.col("release_date").isNotNull())
    return (phones.crossJoin(F.broadcast(days))
            .select("product_id", "ds",
                    dates.lifecycle_cap(F.col("ds"), F.col("release_date"), F.col("successor_release_date"),
                                        F.lit(float(base_cap))).alias("cap")))


# Reference SQL (DuckDB dialect) for the valuation jobs; as-of date 2026-12-31.

_TIER = """(SELECT min(model_tier) AS lo, max(model_tier) AS hi FROM products
            WHERE product_type = 'Used Phone' AND model_tier IS NOT NULL)"""
_T = "CASE WHEN p.model_tier IS NULL THEN NULL WHEN b.hi = b.lo THEN 1.0 ELSE (p.model_tier - b.lo) / (b.hi - b.lo) END"
_GRADE_VALUE = "CASE u.grade WHEN 'A' THEN 0.94 WHEN 'B' THEN 0.78 WHEN 'C' THEN 0.65 WHEN 'D' THEN 0.40 ELSE 0.5 END"
_PENALTY = "CASE u.grade WHEN 'A' THEN 0.0 WHEN 'B' THEN 0.012 WHEN 'C' THEN 0.03 WHEN 'D' THEN 0.50 ELSE 0.07 END"
_SCALE = "CASE u.grade WHEN 'A' THEN 1.0 WHEN 'B' THEN 1.5 WHEN 'C' THEN 2.0 WHEN 'D' THEN 2.5 ELSE 2.0 END"
_BOOK = f"""CASE WHEN p.release_date IS NOT NULL THEN round(CAST(greatest(0.0,
      p.original_msrp::DOUBLE * 0.9 * pow(0.9998, greatest(0, date_diff('day', p.release_date, DATE '2026-12-31')))
      * CASE WHEN p.successor_release_date IS NOT NULL AND DATE '2026-12-31' > p.successor_release_date THEN 0.8 ELSE 1 END
      * {_GRADE_VALUE}) AS DECIMAL(20,6)), 2) END"""
_EXPECTED = f"""(1 + least((120 - 105 * ({_T})) * {_SCALE}, (365 - 275 * ({_T})) * {_SCALE})
      + (365 - 275 * ({_T})) * {_SCALE}) / 3.0"""

BOOK_VALUES_SQL = f"""
SELECT u.unit_id, CAST({_BOOK} AS DECIMAL(12,2)) AS book_value
FROM inventory_units u JOIN products p USING (product_id)"""

MAX_MARGINS_SQL = f"""
SELECT u.unit_id, 1.05 + 0.07 * ({_T}) - {_PENALTY} AS max_margin
FROM inventory_units u JOIN products p USING (product_id), {_TIER} b"""

MARKDOWN_PRICES_SQL = f"""
SELECT 'unit' AS item_type, u.unit_id AS item_id,
       CAST(CASE WHEN u.acquisition_price IS NOT NULL AND p.model_tier IS NOT NULL THEN round(CAST(least(p.original_msrp::DOUBLE,
         u.acquisition_price::DOUBLE * greatest(0.90, 1.05 + 0.07 * ({_T}) - {_PENALTY}
           - 0.0005 * date_diff('day', u.acquisition_date, DATE '2026-12-31'))) AS DECIMAL(20,6)), 2) END AS DECIMAL(12,2)) AS price
FROM inventory_units u JOIN products p USING (product_id), {_TIER} b WHERE u.status = 'In Stock'
UNION ALL
SELECT 'accessory', product_id, CAST(round(1.2 * original_msrp, 2) AS DECIMAL(12,2)) FROM products WHERE product_type = 'Accessory'"""

EXPECTED_DAYS_SQL = f"""
SELECT u.unit_id, {_EXPECTED} AS expected_days,
       u.acquisition_date + CAST(floor({_EXPECTED}) AS INTEGER) AS expected_sale_date,
       u.acquisition_date + CAST(floor({_EXPECTED}) AS INTEGER) < DATE '2026-12-31' AS overdue
FROM inventory_units u JOIN products p USING (product_id), {_TIER} b WHERE u.status = 'In Stock'"""

RULE_VELOCITY_LABELS_SQL = f"""
SELECT unit_id, CAST(round_even(expected_days, 0) AS INTEGER) AS predicted_days,
       CASE WHEN round_even(expected_days, 0) > 90 THEN 'Aging Inventory' ELSE 'Prime Inventory' END AS velocity_label
FROM ({EXPECTED_DAYS_SQL}) e WHERE expected_days IS NOT NULL"""

RULE_PROFIT_TARGETS_SQL = f"""
WITH m AS ({MARKDOWN_PRICES_SQL}), bv AS ({BOOK_VALUES_SQL})
SELECT u.unit_id, bv.book_value - 0 AS target_low, m.price - 0 AS target_median, p.original_msrp - 0 AS target_high,
       u.acquisition_price > p.original_msrp AS market_alert
FROM inventory_units u JOIN products p USING (product_id) JOIN bv USING (unit_id)
JOIN m ON m.item_type = 'unit' AND m.item_id = u.unit_id WHERE u.status = 'In Stock'"""

STORE_STOCK_VALUATION_SQL = f"""
SELECT u.store_id, count(*) AS in_stock_units, sum(u.acquisition_price) AS cost_total,
       sum(CAST({_BOOK} AS DECIMAL(12,2))) AS book_value_total,
       count(*) FILTER (WHERE u.acquisition_date + CAST(floor({_EXPECTED}) AS INTEGER) < DATE '2026-12-31') AS overdue_units
FROM inventory_units u JOIN products p USING (product_id), {_TIER} b WHERE u.status = 'In Stock' GROUP BY 1"""

MONTHLY_LIFECYCLE_CAPS_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS ds),
x AS (SELECT p.product_id, d.ds, p.release_date AS r, p.successor_release_date AS s,
             1 - date_diff('day', p.release_date, d.ds) / 730.0 AS d0
      FROM products p, d WHERE p.product_type = 'Used Phone' AND p.release_date IS NOT NULL)
SELECT product_id, ds, greatest(0.01, CASE WHEN s IS NOT NULL AND ds > s
         THEN least(d0, 0.5 - date_diff('day', s, ds) / 365.0) ELSE d0 END) AS cap FROM x"""


def inventory_aging_by_store(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-stock phones per store and days-held bucket with cost and the oldest unit."""
    t = ResaleTables(spark, tables_dir)
    return valuation.inventory_aging(t.units, t.products, as_of)


INVENTORY_AGING_SQL = """
WITH u AS (SELECT u.*, date_diff('day', u.acquisition_date, DATE '2026-12-31') AS held
           FROM inventory_units u WHERE u.status = 'In Stock' AND u.product_id IN (SELECT product_id FROM products))
SELECT store_id, CASE WHEN held < 0 THEN 'not yet acquired' WHEN held <= 30 THEN '0-30' WHEN held <= 90 THEN '31-90'
                      WHEN held <= 180 THEN '91-180' ELSE '181+' END AS age_bucket,
       count(*) AS units, sum(acquisition_price) AS cost_total, max(held) AS oldest_days
FROM u GROUP BY 1, 2"""


def calibrate_price_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factors of the book-value rule that fit real purchases best; null where the purchases leave one open."""
    t = ResaleTables(spark, tables_dir)
    sums = purchase_sums(t.units, t.products).collect()  # one row per grade
    return spark.createDataFrame(list(solve_price_rule(sums).items()), "parameter string, value double")


def sell_through_curves(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How fast each phone model and grade sells, units still in stock included."""
    t = ResaleTables(spark, tables_dir)
    return sell_through.sell_through_curves(sell_through.days_until_sale(t.units, t.transactions, as_of))


PRICE_RULE_SQL = """
WITH r AS (SELECT u.grade, greatest(0, date_diff('day', p.release_date, u.acquisition_date)) AS age,
                  coalesce(u.acquisition_date > p.successor_release_date, false)::INT AS late,
                  ln(u.acquisition_price::DOUBLE / p.original_msrp::DOUBLE) AS y
           FROM inventory_units u JOIN products p USING (product_id)
           WHERE p.product_type = 'Used Phone' AND p.release_date IS NOT NULL AND u.grade IN ('A', 'B', 'C', 'D')
             AND u.acquisition_price > 0 AND u.acquisition_price <= p.original_msrp),
m AS (SELECT grade, avg(age) AS age, avg(late) AS late, avg(y) AS y FROM r GROUP BY 1),
c AS (SELECT sum((r.age - m.age) ** 2) AS aa, sum((r.age - m.age) * (r.late - m.late)) AS al, sum((r.late - m.late) ** 2) AS ll,
             sum((r.age - m.age) * (r.y - m.y)) AS ay, sum((r.late - m.late) * (r.y - m.y)) AS ly FROM r JOIN m USING (grade)),
s AS (SELECT (ll * ay - al * ly) / (aa * ll - al * al) AS daily, (aa * ly - al * ay) / (aa * ll - al * al) AS fall FROM c)
SELECT 'grade_' || grade AS parameter, exp(y - daily * age - fall * late) AS value FROM m, s
UNION ALL SELECT 'daily_decay_rate', 1 - exp(daily) FROM s UNION ALL SELECT 'successor_release_drop', exp(fall) FROM s"""

SELL_THROUGH_SQL = """
WITH f AS (SELECT unit_id, min(transaction_date) AS first_sale FROM transactions GROUP BY 1),
u AS (SELECT u.product_id, u.grade, coalesce(first_sale <= DATE '2026-12-31', false) AS is_sold,
             date_diff('day', u.acquisition_date, CASE WHEN first_sale <= DATE '2026-12-31' THEN first_sale ELSE DATE '2026-12-31' END) AS days
      FROM inventory_units u LEFT JOIN f USING (unit_id)
      WHERE u.acquisition_date <= DATE '2026-12-31' AND NOT (first_sale IS NULL AND u.status = 'Sold')),
d AS (SELECT product_id, grade, days::INT AS days, count(*) FILTER (WHERE is_sold) AS sold, count(*) AS n FROM u WHERE days >= 0 GROUP BY 1, 2, 3),
r AS (SELECT *, (sum(n) OVER (PARTITION BY product_id, grade ORDER BY days DESC))::BIGINT AS at_risk FROM d)
SELECT product_id, grade, days, at_risk, sold, product(1 - sold / at_risk) OVER (PARTITION BY product_id, grade ORDER BY days) AS unsold_share
FROM r WHERE sold > 0"""
