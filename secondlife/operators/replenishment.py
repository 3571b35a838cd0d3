"""Accessory stock of physical stores against their recent sales: cover in days, and transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.schemas import ACCESSORY, PHYSICAL_STORE


def stock_and_sales(stock: DataFrame, transactions: DataFrame, products: DataFrame, stores: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Stock and sale lines of the last ``days`` days for each accessory and physical store that has either.

    Stock rows of a pair are added up and may be negative; repeated sale lines count each time."""
    end = dates.as_date(as_of)
    recent = transactions.filter((F.col("transaction_date") > F.date_sub(end, days)) & (F.col("transaction_date") <= end))
    held = stock.groupBy("store_id", "product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("stock"), F.lit(0).cast("long").alias("sold"))
    sold = recent.groupBy("store_id", "product_id").agg(F.lit(0).cast("long").alias("stock"), F.count(F.lit(1)).alias("sold"))
    return (held.unionByName(sold)
            .join(products.filter(F.col("product_type") == ACCESSORY).select("product_id"), "product_id", "left_semi")
            .join(stores.filter(F.col("location_type") == PHYSICAL_STORE).select("store_id"), "store_id", "left_semi")
            .groupBy("store_id", "product_id").agg(F.sum("stock").alias("stock"), F.sum("sold").alias("sold")))


def stock_cover(balance: DataFrame, days: int = 30) -> DataFrame:
    """How many days the stock lasts at the pace of recent sales; null where nothing was sold."""
    cover = F.when(F.col("sold") > 0, F.greatest(F.lit(0), F.col("stock")) * F.lit(float(days)) / F.col("sold"))
    return balance.select("store_id", "product_id", "stock", F.col("sold").alias("sold_30d"), cover.alias("cover_days"))


def transfers(balance: DataFrame) -> DataFrame:
    """Moves from stores with more stock than recent sales to stores with less, in order of their ids.

    Per product, the spare units of all stores stand in one line, and the lacking units of all
    stores in another, so each store has a range in its line.  Wherever a range begins, giver
    or taker change; units between two such places go from one store to one other.  Every store
    adds one row, so stores are never paired with each other."""
    gap = F.col("stock") - F.col("sold")
    sides = balance.filter(gap != 0).select("product_id", "store_id", (gap > 0).alias("gives"), F.abs(gap).alias("units"))
    line = Window.partitionBy("product_id", "gives").orderBy("store_id")
    placed = sides.withColumn("end", F.sum("units").over(line)).withColumn("start", F.col("end") - F.col("units"))
    whole = Window.partitionBy("product_id")
    moved = F.least(F.max(F.when(F.col("gives"), F.col("end"))).over(whole), F.max(F.when(~F.col("gives"), F.col("end"))).over(whole))
    both = F.count_if("gives").over(whole).between(1, F.count(F.lit(1)).over(whole) - 1)
    changes = (placed.withColumns({"moved": moved, "both": both}).filter(F.col("both") & (F.col("start") < F.col("moved")))
               .groupBy("product_id", "start", "moved")
               .agg(F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"), F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("taker")))
    along = Window.partitionBy("product_id").orderBy("start")
    until = F.coalesce(F.lead("start").over(along), F.col("moved"))
    return changes.select("product_id", F.last("giver", ignorenulls=True).over(along).alias("from_store_id"),
                          F.last("taker", ignorenulls=True).over(along).alias("to_store_id"), (until - F.col("start")).alias("quantity"))
