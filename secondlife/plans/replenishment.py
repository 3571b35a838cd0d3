"""Jobs that keep accessories in stock where they sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secondlife import DEFAULT_AS_OF
from secondlife.operators import replenishment
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize
from secondlife.sources.tables import ResaleTables


def _balance(spark: SparkSession, tables_dir: str, as_of, days: int) -> DataFrame:
    t = ResaleTables(spark, tables_dir)
    return replenishment.stock_and_sales(t.stock, t.transactions, t.products, t.stores, as_of, days)


def stock_cover_by_store(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Days that each physical store's accessory stock lasts at the pace of its last 30 days of sales, to decide what to reorder."""
    return replenishment.stock_cover(_balance(spark, tables_dir, as_of, days), days)


def transfer_accessory_stock(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Write the list of accessory transfers from stores with spare stock to stores that hold less than they sell in 30 days."""
    moves = replenishment.transfers(_balance(spark, tables_dir, as_of, days))
    return materialize(moves, out_dir or work_dir(spark, "transfers"), "accessory_transfers")


# Reference SQL (DuckDB dialect).

STOCK_COVER_SQL = """
WITH held AS (SELECT store_id, product_id, sum(quantity) AS stock FROM accessory_inventory GROUP BY ALL),
sold AS (SELECT store_id, product_id, count(*) AS sold FROM transactions
         WHERE transaction_date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31' GROUP BY ALL)
SELECT store_id, product_id, coalesce(stock, 0)::BIGINT AS stock, coalesce(sold, 0) AS sold_30d,
       CASE WHEN sold > 0 THEN greatest(0, coalesce(stock, 0)) * 30.0::DOUBLE / sold END AS cover_days
FROM held FULL JOIN sold USING (store_id, product_id)
WHERE store_id IN (SELECT store_id FROM stores WHERE location_type = 'Physical Store')
  AND product_id IN (SELECT product_id FROM products WHERE product_type = 'Accessory')"""

ACCESSORY_TRANSFERS_SQL = f"""
WITH gaps AS (SELECT product_id, store_id, stock - sold_30d AS gap FROM ({STOCK_COVER_SQL})),
spare AS (SELECT *, sum(gap) OVER (PARTITION BY product_id ORDER BY store_id) AS upto FROM gaps WHERE gap > 0),
lack AS (SELECT product_id, store_id, -gap AS gap, sum(-gap) OVER (PARTITION BY product_id ORDER BY store_id) AS upto FROM gaps WHERE gap < 0)
SELECT product_id, s.store_id AS from_store_id, l.store_id AS to_store_id,
       (least(s.upto, l.upto) - greatest(s.upto - s.gap, l.upto - l.gap))::BIGINT AS quantity
FROM spare s JOIN lack l USING (product_id) WHERE s.upto > l.upto - l.gap AND l.upto > s.upto - s.gap"""
