"""Unit and sale features: joins, date features, demand counts, labels and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondlife.functions import dates, labels
from secondlife.operators.numbering import id_block, number_rows
from secondlife.schemas import IN_STOCK, SOLD

SOLD_UNIT_COLUMNS = ["unit_id", "transaction_id", "product_id", "store_id", "grade", "acquisition_date",
                     "acquisition_price", "transaction_date", "final_sale_price", "days_in_stock"]


def unit_details(units: DataFrame, products: DataFrame, as_of, in_stock_only: bool = False) -> DataFrame:
    """Units with product attributes and days held at ``as_of`` (negative if bought later)."""
    u = units.filter(F.col("status") == IN_STOCK) if in_stock_only else units
    return (u.join(products.select("product_id", "model_name", "model_tier", "original_msrp"), "product_id")
            .select("unit_id", "product_id", "store_id", "grade", "acquisition_date", "acquisition_price",
                    "status", "model_name", "model_tier", "original_msrp",
                    F.datediff(dates.as_date(as_of), F.col("acquisition_date")).alias("days_in_inventory")))


def sold_units(units: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Sold units x their sale lines x product, dropping rows with no price or date.

    ``product_id`` and ``store_id`` are the unit's (the acquiring store)."""
    sold = units.filter(F.col("status") == SOLD).select(
        "unit_id", "product_id", "store_id", "grade", "acquisition_date", "acquisition_price")
    lines = (transactions.filter(F.col("final_sale_price").isNotNull() & F.col("transaction_date").isNotNull())
             .select("unit_id", "transaction_id", "transaction_date", "final_sale_price"))
    return (sold.join(lines, "unit_id")
            .join(products.select("product_id"), "product_id", "left_semi")
            .select(*SOLD_UNIT_COLUMNS[:-1],
                    F.datediff("transaction_date", "acquisition_date").alias("days_in_stock")))


def sales_with_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    return (transactions.join(products.select("product_id", "model_name", "product_type", "original_msrp"),
                              "product_id")
            .select("transaction_id", "unit_id", "product_id", "store_id", "transaction_date",
                    "final_sale_price", "model_name", "product_type", "original_msrp"))


def sales_of_type(transactions: DataFrame, products: DataFrame, product_type: str) -> DataFrame:
    of_type = products.filter(F.col("product_type") == F.lit(product_type)).select("product_id")
    return transactions.join(of_type, "product_id", "left_semi").select(*transactions.columns)


def drop_unlabelled(df: DataFrame, cols=("final_sale_price", "transaction_date")) -> DataFrame:
    return df.dropna(subset=list(cols))


def date_features(rows: DataFrame, products: DataFrame, date_col: str = "acquisition_date",
                  key: str = "unit_id") -> DataFrame:
    """Calendar and lifecycle features of each row's product at ``date_col``."""
    p = products.select("product_id", "release_date", "successor_release_date")
    return (rows.join(p, "product_id")
            .select(key, *dates.date_feature_columns(F.col(date_col), F.col("release_date"),
                                                     F.col("successor_release_date"))))


def interaction_features(units: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("product_id", "original_msrp", "release_date", "model_tier")
    return (units.join(p, "product_id")
            .select("unit_id",
                    labels.safe_ratio(F.col("acquisition_price"), F.col("original_msrp")).alias("price_vs_msrp_ratio"),
                    labels.safe_ratio(F.datediff("acquisition_date", "release_date"), F.col("model_tier"))
                    .alias("days_since_release_vs_tier")))


def exact_median(values: DataFrame, col: str, name: str = "median") -> DataFrame:
    """Exact interpolated median as a one-row table, via a histogram of the values.

    The values (day counts) have few distinct levels, so the histogram is small even
    when the input is not; only the histogram is ordered in one place.
    """
    hist = values.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    w_all = Window.partitionBy()
    ranked = hist.select("v", "c",
                         F.sum("c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                         F.sum("c").over(w_all.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"))
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    agg = ranked.agg(F.min(F.when(F.col("cum") >= lo_rank, F.col("v"))).alias("lo"),
                     F.min(F.when(F.col("cum") >= hi_rank, F.col("v"))).alias("hi"))
    # An empty input still gives one row, with NULL.
    return agg.select(((F.col("lo").cast("double") + F.col("hi").cast("double")) / 2).alias(name))


def median_days_in_stock(sold: DataFrame) -> DataFrame:
    nonneg = sold.filter(F.col("days_in_stock") >= 0).select("days_in_stock")
    return exact_median(nonneg, "days_in_stock", "median_days")


def label_movers(sold: DataFrame, median: DataFrame | None = None) -> DataFrame:
    m = median if median is not None else median_days_in_stock(sold)
    return (sold.crossJoin(F.broadcast(m.select(F.col(m.columns[0]).alias("_m"))))
            .select("unit_id", "transaction_id", "transaction_date", "days_in_stock",
                    labels.mover_category(F.col("days_in_stock"), F.col("_m")).alias("mover_category")))


def daily_line_counts(transactions: DataFrame) -> DataFrame:
    """Sale lines per product and day (repeats count): the pre-aggregate behind every
    trailing-window demand count, bounded by products x days."""
    return (transactions.groupBy("product_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("lines")))


def market_demand(probes: DataFrame, transactions: DataFrame, lookback_days: int = 7,
                  date_col: str = "probe_date") -> DataFrame:
    """For each distinct (product_id, probe date): sale lines of the product dated
    probe - lookback .. probe - 1, over all stores and grades, 0 when none.

    The range join is a window over the union of daily counts and zero-count probe
    rows, partitioned by product, so each task sees at most two rows per day."""
    p = probes.select("product_id", F.col(date_col).alias("d")).distinct()
    daily = daily_line_counts(transactions).select("product_id", F.col("transaction_date").alias("d"), "lines")
    both = (daily.select("product_id", "d", "lines", F.lit(False).alias("is_probe"))
            .unionByName(p.select("product_id", "d", F.lit(0).cast("bigint").alias("lines"),
                                  F.lit(True).alias("is_probe"))))
    w = (Window.partitionBy("product_id").orderBy(F.unix_date("d"))
         .rangeBetween(-lookback_days, -1))
    return (both.withColumn("market_demand_7d", F.coalesce(F.sum("lines").over(w), F.lit(0)).cast("bigint"))
            .filter("is_probe")
            .select("product_id", F.col("d").alias(date_col), "market_demand_7d"))


def recent_sales_count(units: DataFrame, transactions: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per (product_id, grade) of inventory: sale lines of such units in [as_of - days, as_of]."""
    end = dates.as_date(as_of)
    recent = (transactions.filter((F.col("transaction_date") >= F.date_sub(end, days))
                                  & (F.col("transaction_date") <= end))
              .select("unit_id"))
    counts = (recent.join(units.select("unit_id", "product_id", "grade"), "unit_id")
              .groupBy("product_id", "grade").agg(F.count(F.lit(1)).alias("recent_sales")))
    pairs = units.select("product_id", "grade").distinct()
    return (pairs.join(counts, ["product_id", "grade"], "left")
            .select("product_id", "grade", F.coalesce("recent_sales", F.lit(0)).cast("bigint").alias("recent_sales")))


def chronological_split(sold: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Positions 1..n by (transaction_date, unit_id, transaction_id); the first
    floor(fraction * n) are 'train'.  Numbering is bucketed by sale date and unit-id block,
    so even a day holding a large share of the sales is split across tasks."""
    numbered = number_rows(sold, [F.col("unit_id"), F.col("transaction_id")],
                           [F.col("transaction_date"), id_block(F.col("unit_id"))], name="position", total="_total")
    return (numbered.withColumn("split", F.when(F.col("position") <= F.floor(F.col("_total") * F.lit(fraction)), "train")
                                .otherwise("test"))
            .drop("_total"))


def random_split(rows: DataFrame, key: str = "unit_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A split that depends only on (seed, key): a 64-bit hash mapped to [0, 1)."""
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(key)), F.lit(buckets)) / F.lit(float(buckets))
    return rows.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))
