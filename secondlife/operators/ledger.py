"""Batch changes to the tables: intake of units, checkout of carts, basket renumbering.

Each change is a pure function from the current tables and a batch of requests to the
new rows and the per-request report; writers in ``plans.ledger`` store the results.
New ids continue from the table's current maximum in request order, numbered with the
bucketed ordinal (no single-task window over the batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.operators.catalog import lowest_id_per_name
from secondlife.operators.numbering import id_block, number_rows
from secondlife.schemas import IN_STOCK, SOLD


def _blank(c):
    return c.isNull() | (c == F.lit(""))


def intake_report(requests: DataFrame, products: DataFrame, units: DataFrame,
                  start_id: DataFrame | None = None) -> DataFrame:
    """Distinct requests with product_id and error; accepted ones numbered after max(unit_id)."""
    reqs = requests.dropDuplicates(["request_id"])
    lookup = lowest_id_per_name(products)
    missing = (_blank(F.col("model_name")) | _blank(F.col("grade")) | F.col("store_id").isNull()
               | (F.col("store_id") == 0) | F.col("acquisition_price").isNull() | (F.col("acquisition_price") == 0))
    checked = (reqs.join(lookup, "model_name", "left")
               .withColumn("error", F.when(missing, F.lit("missing field"))
                           .when(F.col("product_id").isNull(), F.lit("unknown model")))
               .withColumn("product_id", F.when(F.col("error").isNull(), F.col("product_id"))))
    accepted = checked.filter(F.col("error").isNull())
    start = start_id if start_id is not None else units.agg(F.coalesce(F.max("unit_id"), F.lit(0)).alias("_max"))
    numbered = (number_rows(accepted, [F.col("request_id")], [id_block(F.col("request_id"))], name="_pos")
                .crossJoin(F.broadcast(start))
                .select("request_id", (F.col("_max") + F.col("_pos")).alias("unit_id")))
    return checked.join(numbered, "request_id", "left")


def intake_new_units(report: DataFrame, requests: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Accepted requests as in-stock units acquired on ``as_of``."""
    asof = dates.as_date(as_of)
    acc = report.filter(F.col("error").isNull()).select("request_id", "unit_id", "product_id")
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "store_id", "grade", "acquisition_price")
    rel = products.select("product_id", "release_date")
    return (acc.join(reqs, "request_id").join(rel, "product_id", "left")
            .select(F.col("unit_id").cast("bigint"), "product_id", "store_id", asof.alias("acquisition_date"), "grade",
                    F.datediff(asof, F.col("release_date")).alias("age_at_acquisition_days"),
                    "acquisition_price", F.lit(IN_STOCK).alias("status")))


def checked_carts(carts: DataFrame, units: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct carts with ``phone_product_id`` and ``error``, null for accepted ones.

    By default a phone may be sold again.  With ``strict``, a cart with a phone that is sold already
    is rejected; of several carts with one phone, the one with the lowest id gets it."""
    c = carts.dropDuplicates(["cart_id"])
    known = units.select(F.col("unit_id").alias("_uid"), F.col("product_id").alias("phone_product_id"), F.col("status").alias("_status"))
    checked = (c.join(known, F.col("phone.unit_id") == F.col("_uid"), "left")
               .withColumn("error", F.when(F.col("phone").isNull() | F.col("store_id").isNull()
                                           | (F.col("store_id") == 0), F.lit("missing phone or store"))
                           .when(F.col("_uid").isNull(), F.lit("unknown unit"))))
    if strict:
        checked = checked.withColumn("error", F.when(F.col("error").isNull() & (F.col("_status") == SOLD), F.lit("already sold")).otherwise(F.col("error")))
        # One row for each phone: however many carts want it, they are counted before they meet.
        winners = checked.filter("error is null").groupBy("_uid").agg(F.min("cart_id").alias("_winner"))
        checked = (checked.join(winners, "_uid", "left")
                   .withColumn("error", F.when(F.col("error").isNull() & (F.col("cart_id") != F.col("_winner")), F.lit("already sold"))
                               .otherwise(F.col("error"))).drop("_winner"))
    return checked.select(*carts.columns, "phone_product_id", "error")


def numbered_carts(checked: DataFrame, transactions: DataFrame, start_id: DataFrame | None = None) -> DataFrame:
    """Checked carts with their basket id (max(transaction_id) + position by cart_id) and number of sale lines."""
    accepted = checked.filter(F.col("error").isNull())
    start = start_id if start_id is not None else transactions.agg(
        F.coalesce(F.max("transaction_id"), F.lit(0)).alias("_max"))
    ids = (number_rows(accepted.select("cart_id"), [F.col("cart_id")], [id_block(F.col("cart_id"))], name="_pos")
           .crossJoin(F.broadcast(start))
           .select("cart_id", (F.col("_max") + F.col("_pos")).alias("transaction_id")))
    return (checked.join(ids, "cart_id", "left")
            .withColumn("lines_written", F.when(F.col("error").isNull(), 1 + F.size("accessories"))
                        .otherwise(0).cast("int")))


def cart_report(carts: DataFrame, units: DataFrame, transactions: DataFrame,
                start_id: DataFrame | None = None) -> DataFrame:
    """Distinct carts with error or basket id."""
    return numbered_carts(checked_carts(carts, units), transactions, start_id)


def cart_lines(report: DataFrame, as_of) -> DataFrame:
    """One phone line and one line per accessory entry of every accepted cart."""
    asof = dates.as_date(as_of)
    acc = report.filter(F.col("error").isNull())
    phone = acc.select("transaction_id", F.lit(1).alias("line_no"), F.col("phone.unit_id").alias("unit_id"),
                       F.col("phone_product_id").alias("product_id"), "store_id",
                       F.col("phone.price").alias("final_sale_price"))
    extras = (acc.select("transaction_id", "store_id", F.posexplode("accessories").alias("pos", "e"))
              .select("transaction_id", (F.col("pos") + 2).alias("line_no"), F.lit(None).cast("bigint").alias("unit_id"),
                      F.col("e.product_id").alias("product_id"), "store_id", F.col("e.price").alias("final_sale_price")))
    return (phone.unionByName(extras)
            .select(F.col("transaction_id").cast("bigint"), F.col("line_no").cast("int"), "unit_id", "product_id",
                    "store_id", asof.alias("transaction_date"), F.lit(None).cast("int").alias("age_at_sale_days"),
                    "final_sale_price", F.lit(None).cast("string").alias("transaction_type")))


def sold_unit_ids(report: DataFrame) -> DataFrame:
    """The phones of accepted carts."""
    return report.filter(F.col("error").isNull()).select(F.col("phone.unit_id").alias("unit_id")).distinct()


def with_units_sold(units: DataFrame, sold: DataFrame) -> DataFrame:
    """``units`` with the status of those in ``sold`` (``unit_id``, repeats allowed) set to sold."""
    return (units.join(sold.distinct().withColumn("_sold", F.lit(True)), "unit_id", "left")
            .withColumn("status", F.when(F.col("_sold"), F.lit(SOLD)).otherwise(F.col("status")))
            .select(*units.columns))


def mark_units_sold(units: DataFrame, report: DataFrame) -> DataFrame:
    return with_units_sold(units, sold_unit_ids(report))


def stock_taken(report: DataFrame) -> DataFrame:
    """Entry quantities of accepted carts, summed by store and product."""
    return (report.filter(F.col("error").isNull())
            .select("store_id", F.explode("accessories").alias("e"))
            .groupBy("store_id", F.col("e.product_id").alias("product_id"))
            .agg(F.sum("e.quantity").alias("quantity")))


def without_stock_taken(stock: DataFrame, taken: DataFrame) -> DataFrame:
    """Every stock row loses the summed quantities of its (store, product)."""
    q = taken.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_q"))
    return (stock.join(q, ["store_id", "product_id"], "left")
            .select("store_id", "product_id",
                    (F.col("quantity") - F.coalesce(F.col("_q"), F.lit(0))).cast("int").alias("quantity")))


def decrement_stock(stock: DataFrame, report: DataFrame) -> DataFrame:
    return without_stock_taken(stock, stock_taken(report))


def oversold(stock: DataFrame) -> DataFrame:
    """Store and product pairs whose stock is below zero, and by how much."""
    return (stock.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_left")).filter("_left < 0")
            .select("store_id", "product_id", (-F.col("_left")).alias("missing")))


def renumber_baskets(transactions: DataFrame) -> DataFrame:
    """Dense basket ids from 1 by (earliest sale date, old id), bucketed by date."""
    first = transactions.groupBy("transaction_id").agg(F.min("transaction_date").alias("first_date"))
    return number_rows(first, [F.col("transaction_id")], [F.col("first_date"), id_block(F.col("transaction_id"))],
                       name="new_transaction_id")


def stock_moves(stores: DataFrame, opening: DataFrame, taken_in: DataFrame, sold: DataFrame, closing: DataFrame,
                lines: DataFrame) -> DataFrame:
    """Per store its in-stock phones before and after, those taken in and sold (of the rows given), and the revenue of new sale lines."""
    counted = {"opening_units": opening.filter(F.col("status") == IN_STOCK), "taken_in": taken_in,
               "sold_units": sold.filter(F.col("status") == IN_STOCK), "closing_units": closing.filter(F.col("status") == IN_STOCK)}
    revenue = lines.groupBy("store_id").agg(F.sum("final_sale_price").alias("revenue"))
    moves = stores.select("store_id")
    for name, rows in counted.items():
        moves = moves.join(rows.groupBy("store_id").agg(F.count(F.lit(1)).alias(name)), "store_id", "left")
    return (moves.join(revenue, "store_id", "left")
            .select("store_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted],
                    F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")))
