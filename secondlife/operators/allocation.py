"""Scarce stock shared among waiting carts, first come, first served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondlife.schemas import IN_STOCK


def phone_shares(carts: DataFrame, units: DataFrame) -> DataFrame:
    """One row per cart that asks for a phone: ``cart_id, item_id, allocated`` (1 for the first valid cart that wants an in-stock unit)."""
    asked = carts.select("cart_id", "submitted_at", "store_id", F.col("phone.unit_id").alias("item_id")).filter("item_id is not null")
    free = units.filter(F.col("status") == IN_STOCK).select(F.col("unit_id").alias("item_id"))
    # One winner for each unit, found by a combining aggregation: many carts may want the same phone.
    first = (asked.filter("store_id <> 0").groupBy("item_id").agg(F.min(F.struct("submitted_at", "cart_id")).alias("_first"))
             .join(free, "item_id", "left_semi").select("item_id", F.col("_first.cart_id").alias("_winner")))
    return (asked.join(first, "item_id", "left")
            .select("cart_id", "item_id", F.coalesce((F.col("cart_id") == F.col("_winner")).cast("long"), F.lit(0)).alias("allocated")))


def accessory_shares(carts: DataFrame, served: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per cart and accessory: ``cart_id, item_id, wanted, allocated``.  ``served`` has the ``cart_id`` of carts that got their phone.

    A cart gets what the running sum of earlier wishes leaves of the stock.  Sums run within a
    minute and over the totals of minutes, so a product that everyone wants isn't one task's work."""
    wishes = (carts.select("cart_id", "submitted_at", "store_id", F.explode("accessories").alias("e"))
              .filter("e.product_id is not null and e.quantity >= 1")
              .groupBy("cart_id", "submitted_at", "store_id", F.col("e.product_id").alias("item_id"))
              .agg(F.sum("e.quantity").alias("wanted"))
              .join(served.withColumn("_served", F.lit(True)), "cart_id", "left")
              .withColumn("_minute", F.coalesce(F.floor(F.unix_timestamp("submitted_at") / 60), F.lit(0))))
    place = ["store_id", "item_id"]
    in_turn = (Window.partitionBy(*place, "_minute").orderBy("submitted_at", "cart_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_minute = Window.partitionBy(*place).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    counted = wishes.filter("_served")
    held = stock.groupBy("store_id", F.col("product_id").alias("item_id")).agg(F.sum("quantity").alias("_held"))
    left = (counted.groupBy(*place, "_minute").agg(F.sum("wanted").alias("_sum"))
            .join(held, place)
            .select(*place, "_minute", (F.col("_held") - F.coalesce(F.sum("_sum").over(by_minute), F.lit(0))).alias("_left"))
            .filter("_left > 0"))
    given = (counted.withColumn("_before", F.sum("wanted").over(in_turn) - F.col("wanted"))
             .join(left, [*place, "_minute"])
             .select("cart_id", "item_id", F.greatest(F.lit(0), F.least("wanted", F.col("_left") - F.col("_before"))).alias("allocated")))
    return (wishes.select("cart_id", "item_id", "wanted").join(given, ["cart_id", "item_id"], "left")
            .withColumn("allocated", F.coalesce("allocated", F.lit(0))))


def allocate_stock(phones: DataFrame, accessories: DataFrame) -> DataFrame:
    """Both kinds of shares in one table."""
    return (phones.select("cart_id", F.lit("phone").alias("item_type"), "item_id", F.lit(1).cast("long").alias("wanted"), "allocated")
            .unionByName(accessories.select("cart_id", F.lit("accessory").alias("item_type"), "item_id",
                                            F.col("wanted").cast("long"), F.col("allocated").cast("long"))))
