"""Feature and label jobs over units and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF
from secondlife.operators import features, grade_history
from secondlife.schemas import PHONE
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize
from secondlife.sources.tables import ResaleTables


def _sold(t: ResaleTables) -> DataFrame:
    return features.sold_units(t.units, t.transactions, t.products)


def _sold_once(spark: SparkSession, t: ResaleTables) -> DataFrame:
    """Sold units as a written table, for jobs that read them more than once."""
    return materialize(_sold(t), work_dir(spark, "sold-units"), "sold_units")


def unit_details(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, in_stock_only: bool = False) -> DataFrame:
    """Units with product attributes and days held at ``as_of``."""
    t = ResaleTables(spark, tables_dir)
    return features.unit_details(t.units, t.products, as_of, in_stock_only)


def sold_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows: sold units with their sale lines."""
    return _sold(ResaleTables(spark, tables_dir))


def sales_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with product name, type and list price."""
    t = ResaleTables(spark, tables_dir)
    return features.sales_with_products(t.transactions, t.products)


def sales_of_type(spark: SparkSession, tables_dir: str, product_type: str = PHONE) -> DataFrame:
    """Sale lines of one product type."""
    t = ResaleTables(spark, tables_dir)
    return features.sales_of_type(t.transactions, t.products, product_type)


def drop_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with both a price and a date."""
    return features.drop_unlabelled(ResaleTables(spark, tables_dir).transactions)


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle and calendar features of each unit at its acquisition date."""
    t = ResaleTables(spark, tables_dir)
    return features.date_features(t.units, t.products)


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-to-list and age-to-tier ratios per unit."""
    t = ResaleTables(spark, tables_dir)
    return features.interaction_features(t.units, t.products)


def median_days_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of non-negative days in stock over sold units."""
    return features.median_days_in_stock(_sold(ResaleTables(spark, tables_dir)))


def label_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prime or aging label of each sold unit against the median."""
    return features.label_movers(_sold(ResaleTables(spark, tables_dir)))


def market_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing demand at each (product, sale date) of sold units."""
    t = ResaleTables(spark, tables_dir)
    probes = _sold(t).select("product_id", F.col("transaction_date").alias("probe_date"))
    return features.market_demand(probes, t.transactions)


def recent_sales_count(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Sales in the last ``days`` per (product, grade) present in inventory."""
    t = ResaleTables(spark, tables_dir)
    return features.recent_sales_count(t.units, t.transactions, as_of, days)


def rolling_grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 90-day sales count and mean days in stock at each sale."""
    return grade_history.rolling_grade_history(_sold_once(spark, ResaleTables(spark, tables_dir)))


def lag_grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing history as seen just before each sale."""
    return grade_history.lag_grade_history(_sold_once(spark, ResaleTables(spark, tables_dir)))


def latest_grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lagged history per product and grade."""
    return grade_history.latest_grade_history(_sold_once(spark, ResaleTables(spark, tables_dir)))


def attach_grade_history(spark: SparkSession, tables_dir: str, mode: str = "as_of") -> DataFrame:
    """Grade-history features of every unit (leak-free as of acquisition by default)."""
    t = ResaleTables(spark, tables_dir)
    return grade_history.attach_grade_history(t.units, _sold(t), mode=mode)


def chronological_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Earliest 80% of labelled sales train, the rest test."""
    split = features.chronological_split(_sold_once(spark, ResaleTables(spark, tables_dir)), fraction)
    return split.select("position", "unit_id", "transaction_id", "transaction_date", "split")


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Repeatable 80/20 split of units by hashed id."""
    units = ResaleTables(spark, tables_dir).units.select("unit_id")
    return features.random_split(units, "unit_id", test_fraction, seed)


# Reference SQL (DuckDB dialect) for the feature jobs; the as-of date is 2026-12-31.

SOLD_UNIT_ROWS_SQL = """
SELECT u.unit_id, t.transaction_id, u.product_id, u.store_id, u.grade, u.acquisition_date, u.acquisition_price,
       t.transaction_date, t.final_sale_price, date_diff('day', u.acquisition_date, t.transaction_date) AS days_in_stock
FROM inventory_units u JOIN transactions t ON t.unit_id = u.unit_id
WHERE u.status = 'Sold' AND u.product_id IN (SELECT product_id FROM products)
  AND t.final_sale_price IS NOT NULL AND t.transaction_date IS NOT NULL"""

UNIT_DETAILS_SQL = """
SELECT u.unit_id, u.product_id, u.store_id, u.grade, u.acquisition_date, u.acquisition_price, u.status,
       p.model_name, p.model_tier, p.original_msrp,
       date_diff('day', u.acquisition_date, DATE '2026-12-31') AS days_in_inventory
FROM inventory_units u JOIN products p USING (product_id)"""

SALES_WITH_PRODUCTS_SQL = """
SELECT t.transaction_id, t.unit_id, t.product_id, t.store_id, t.transaction_date, t.final_sale_price,
       p.model_name, p.product_type, p.original_msrp
FROM transactions t JOIN products p USING (product_id)"""

PHONE_SALE_LINES_SQL = """
SELECT t.* FROM transactions t WHERE t.product_id IN (SELECT product_id FROM products WHERE product_type = 'Used Phone')"""

LABELLED_SALE_LINES_SQL = """
SELECT * FROM transactions WHERE final_sale_price IS NOT NULL AND transaction_date IS NOT NULL"""

UNIT_DATE_FEATURES_SQL = """
SELECT u.unit_id,
       date_diff('day', p.release_date, u.acquisition_date) AS days_since_model_release,
       coalesce(date_diff('day', p.successor_release_date, u.acquisition_date), 0) AS days_since_successor_release,
       CASE WHEN p.successor_release_date IS NOT NULL THEN 1 ELSE 0 END AS has_successor,
       month(u.acquisition_date) AS month_of_year,
       CASE WHEN month(u.acquisition_date) IN (11, 12) THEN 1 ELSE 0 END AS is_holiday_season
FROM inventory_units u JOIN products p USING (product_id)"""

UNIT_RATIO_FEATURES_SQL = """
SELECT u.unit_id,
       CASE WHEN p.original_msrp <> 0 THEN u.acquisition_price::DOUBLE / p.original_msrp::DOUBLE END AS price_vs_msrp_ratio,
       CASE WHEN p.model_tier <> 0 THEN date_diff('day', p.release_date, u.acquisition_date) / p.model_tier END
         AS days_since_release_vs_tier
FROM inventory_units u JOIN products p USING (product_id)"""

MEDIAN_DAYS_IN_STOCK_SQL = f"""
SELECT median(days_in_stock)::DOUBLE AS median_days FROM ({SOLD_UNIT_ROWS_SQL}) s WHERE days_in_stock >= 0"""

MOVER_LABELS_SQL = f"""
SELECT s.unit_id, s.transaction_id, s.transaction_date, s.days_in_stock,
       CASE WHEN s.days_in_stock <= m.median_days THEN 'Prime Inventory' ELSE 'Aging Inventory' END AS mover_category
FROM ({SOLD_UNIT_ROWS_SQL}) s, ({MEDIAN_DAYS_IN_STOCK_SQL}) m"""

SEVEN_DAY_DEMAND_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, transaction_date AS probe_date FROM ({SOLD_UNIT_ROWS_SQL}) s)
SELECT p.product_id, p.probe_date,
       (SELECT count(*) FROM transactions t WHERE t.product_id = p.product_id
          AND t.transaction_date BETWEEN p.probe_date - 7 AND p.probe_date - 1) AS market_demand_7d
FROM p"""

RECENT_SALES_BY_PRODUCT_GRADE_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, grade FROM inventory_units),
c AS (SELECT u.product_id, u.grade, count(*) AS n FROM transactions t JOIN inventory_units u USING (unit_id)
      WHERE t.transaction_date BETWEEN DATE '2026-12-31' - 90 AND DATE '2026-12-31' GROUP BY 1, 2)
SELECT pairs.product_id, pairs.grade, coalesce(c.n, 0) AS recent_sales FROM pairs LEFT JOIN c USING (product_id, grade)"""

_ORDERED_SOLD_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY product_id, grade ORDER BY transaction_date, unit_id, transaction_id) AS seq
FROM ({SOLD_UNIT_ROWS_SQL}) s"""

TRAILING_90_DAY_GRADE_HISTORY_SQL = f"""
WITH o AS ({_ORDERED_SOLD_SQL})
SELECT a.product_id, a.grade, a.seq, a.unit_id, a.transaction_id, a.transaction_date, a.days_in_stock,
       count(*) AS sales_last_90d, avg(b.days_in_stock)::DOUBLE AS avg_days_last_90d
FROM o a JOIN o b ON a.product_id = b.product_id AND a.grade = b.grade
  AND b.transaction_date >= a.transaction_date - 89
  AND (b.transaction_date < a.transaction_date OR (b.transaction_date = a.transaction_date AND b.seq <= a.seq))
GROUP BY ALL"""

LAGGED_GRADE_HISTORY_SQL = f"""
WITH r AS ({TRAILING_90_DAY_GRADE_HISTORY_SQL})
SELECT product_id, grade, seq, unit_id, transaction_id, transaction_date, days_in_stock,
       lag(sales_last_90d) OVER w AS grade_specific_sales_last_90d,
       lag(avg_days_last_90d) OVER w AS grade_specific_avg_days_last_90d
FROM r WINDOW w AS (PARTITION BY product_id, grade ORDER BY seq)"""

LATEST_GRADE_HISTORY_SQL = f"""
SELECT product_id, grade, arg_max(grade_specific_sales_last_90d, seq) AS grade_specific_sales_last_90d,
       arg_max(grade_specific_avg_days_last_90d, seq) AS grade_specific_avg_days_last_90d
FROM ({LAGGED_GRADE_HISTORY_SQL}) l GROUP BY 1, 2"""

AS_OF_GRADE_HISTORY_SQL = f"""
WITH r AS ({TRAILING_90_DAY_GRADE_HISTORY_SQL}),
m AS (SELECT u.unit_id, arg_max(r.sales_last_90d, r.seq) AS c, arg_max(r.avg_days_last_90d, r.seq) AS a
      FROM inventory_units u JOIN r ON r.product_id = u.product_id AND r.grade = u.grade
       AND r.transaction_date < u.acquisition_date GROUP BY u.unit_id)
SELECT u.unit_id, coalesce(m.c, 0) AS grade_specific_sales_last_90d,
       coalesce(m.a, 0)::DOUBLE AS grade_specific_avg_days_last_90d
FROM inventory_units u LEFT JOIN m USING (unit_id)"""

TIME_ORDERED_SPLIT_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY transaction_date, unit_id, transaction_id) AS position,
                  count(*) OVER () AS n FROM ({SOLD_UNIT_ROWS_SQL}) s)
SELECT position, unit_id, transaction_id, transaction_date,
       CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM o"""
