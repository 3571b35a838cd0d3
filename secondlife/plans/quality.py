"""Ingest, lookups, encodings and model-quality jobs that need no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF
from secondlife.models.features import encode_long, with_model_features
from secondlife.operators import evaluation, features, valuation
from secondlife.session import work_dir
from secondlife.sources.ingest import ingest_tables
from secondlife.sources.tables import ResaleTables


def ingest_resale_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the five base tables into clean and quarantined tables; counts per table."""
    return ingest_tables(spark, tables_dir, out_dir or work_dir(spark, "ingest"))


def lookup_units_by_id(spark: SparkSession, tables_dir: str, unit_ids: list[int] | None = None) -> DataFrame:
    """Units by id with product names.  A literal list becomes a pushed-down IN filter on
    the scan; by default the ids are the phones of the cart batch (a semi-join)."""
    t = ResaleTables(spark, tables_dir)
    units = t.units.select("unit_id", "product_id", "store_id", "status", "acquisition_price")
    if unit_ids is not None:
        picked = units.filter(F.col("unit_id").isin(sorted(set(unit_ids))))
    else:
        ids = t.carts.select(F.col("phone.unit_id").alias("unit_id")).where(F.col("unit_id").isNotNull()).distinct()
        picked = units.join(ids, "unit_id", "left_semi")
    return (picked.join(t.products.select("product_id", "model_name"), "product_id", "left")
            .select("unit_id", "product_id", "model_name", "store_id", "status", "acquisition_price"))


def _unit_features(t: ResaleTables) -> DataFrame:
    return with_model_features(t.units, t.products, "acquisition_date")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form one-hot plus numeric encoding of every unit's model features."""
    return encode_long(_unit_features(ResaleTables(spark, tables_dir)))


def top_impacts(contributions: DataFrame, k: int = 7, key: str = "unit_id", value: str = "value") -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(F.abs(F.col(value)).desc(), F.col("feature").asc())
    return (contributions.filter(F.col(value) != 0).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int"), F.regexp_replace("feature", "_", " ").alias("feature_name"),
                    F.round(F.col(value).cast("decimal(30,10)"), 2).cast("double").alias("impact")))


def top_feature_impacts(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """Seven largest encoded values per unit, as stand-in contributions."""
    return top_impacts(encode_features(spark, tables_dir), k)


def mean_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of acquisition cost as a stand-in prediction of the sale price."""
    t = ResaleTables(spark, tables_dir)
    sold = features.sold_units(t.units, t.transactions, t.products)
    return evaluation.mean_absolute_error(sold, "final_sale_price", "acquisition_price")


def classification_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Prime/aging report of rule-based expected days against the median labels."""
    t = ResaleTables(spark, tables_dir)
    sold = features.sold_units(t.units, t.transactions, t.products)
    median = features.median_days_in_stock(sold)
    labels = features.label_movers(sold, median)
    exp = valuation.expected_days_on_market(t.units, t.products, as_of, in_stock_only=False)
    scored = (labels.join(exp.select("unit_id", "expected_days"), "unit_id")
              .filter(F.col("expected_days").isNotNull())
              .crossJoin(F.broadcast(median))
              .withColumn("predicted", F.when(F.col("expected_days") > F.col("median_days"), "Aging Inventory")
                          .otherwise("Prime Inventory")))
    return evaluation.classification_report(scored, "mover_category", "predicted")


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sale-line series per phone model with the lifecycle cap."""
    from secondlife.operators.demand import daily_sales as series
    t = ResaleTables(spark, tables_dir)
    return series(t.transactions, t.products)


# Reference SQL (DuckDB dialect).

COST_AS_PRICE_ERROR_SQL = """
SELECT count(*) AS n, avg(abs(t.final_sale_price - u.acquisition_price))::DOUBLE AS mae
FROM inventory_units u JOIN transactions t ON t.unit_id = u.unit_id
WHERE u.status = 'Sold' AND u.product_id IN (SELECT product_id FROM products)
  AND t.final_sale_price IS NOT NULL AND t.transaction_date IS NOT NULL AND u.acquisition_price IS NOT NULL"""

CART_UNITS_SQL = """
SELECT u.unit_id, u.product_id, p.model_name, u.store_id, u.status, u.acquisition_price
FROM inventory_units u LEFT JOIN products p USING (product_id)
WHERE u.unit_id IN (SELECT phone.unit_id FROM carts WHERE phone.unit_id IS NOT NULL)"""

PHONE_DAILY_SERIES_SQL = """
WITH s AS (SELECT model_name, min(product_id) AS product_id FROM products WHERE product_type = 'Used Phone' GROUP BY 1),
sp AS (SELECT s.model_name, s.product_id, p.release_date AS r, p.successor_release_date AS sr
       FROM s JOIN products p USING (product_id) WHERE p.release_date IS NOT NULL),
d AS (SELECT sp.product_id, t.transaction_date AS ds, count(*) AS y, any_value(sp.r) AS r, any_value(sp.sr) AS sr
      FROM transactions t JOIN products p ON p.product_id = t.product_id AND p.product_type = 'Used Phone'
      JOIN sp ON sp.model_name = p.model_name WHERE t.transaction_date >= sp.r GROUP BY 1, 2),
k AS (SELECT *, sum(y) OVER (PARTITION BY product_id) AS total, max(y) OVER (PARTITION BY product_id) AS mx FROM d),
c AS (SELECT *, 1 - date_diff('day', r, ds) / 730.0 AS d0 FROM k WHERE total >= 20)
SELECT product_id, ds, y, greatest(0.01, 1.5 * mx * CASE WHEN sr IS NOT NULL AND ds > sr
         THEN least(d0, 0.5 - date_diff('day', sr, ds) / 365.0) ELSE d0 END) AS cap, 0.0 AS floor FROM c"""
