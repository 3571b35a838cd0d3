"""Accessory recommender: popularity, co-purchases, scores, top-k and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.operators.catalog import lowest_id_per_name, with_base_model
from secondlife.schemas import ACCESSORY, PHONE

DISCONTINUATION_LABEL = "Discontinuation Alert"


def _typed_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    return transactions.select("transaction_id", "unit_id", "product_id").join(
        products.select("product_id", "product_type"), "product_id")


def accessory_popularity(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """All-time sale lines per accessory (partial aggregation absorbs the hot adapter)."""
    acc = products.filter(F.col("product_type") == ACCESSORY).select("product_id")
    return (transactions.select("product_id").join(acc, "product_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity")))


def first_phone_key():
    """Ordering key of a basket's phone lines: lowest unit_id (a missing id sorts last),
    then lowest product_id."""
    return F.struct(F.col("unit_id").isNull().alias("no_unit"), "unit_id", "product_id")


def basket_summary(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """One row per basket: its first phone (lowest unit_id, then product_id), whether it
    holds an accessory, and its distinct accessories."""
    lines = _typed_lines(transactions, products)
    is_phone = F.col("product_type") == PHONE
    is_acc = F.col("product_type") == ACCESSORY
    return lines.groupBy("transaction_id").agg(
        F.min(F.when(is_phone, first_phone_key())).alias("first_phone"),
        F.max(is_acc.cast("int")).alias("has_accessory"),
        F.array_sort(F.collect_set(F.when(is_acc, F.col("product_id")))).alias("accessory_ids"))


def mixed_baskets(transactions: DataFrame, products: DataFrame) -> DataFrame:
    b = basket_summary(transactions, products)
    return (b.filter(F.col("first_phone").isNotNull() & (F.col("has_accessory") == 1))
            .select("transaction_id", F.col("first_phone.product_id").alias("first_phone_product_id"),
                    "accessory_ids"))


def co_purchase_counts(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """(first phone's base model, accessory) -> accessory lines in such baskets."""
    lines = _typed_lines(transactions, products)
    first_phone = (lines.filter(F.col("product_type") == PHONE)
                   .groupBy("transaction_id")
                   .agg(F.min(first_phone_key()).alias("fp"))
                   .select("transaction_id", F.col("fp.product_id").alias("phone_product_id")))
    base = with_base_model(products).select(F.col("product_id").alias("phone_product_id"),
                                            F.col("base_model").alias("phone_base_model"))
    acc_lines = lines.filter(F.col("product_type") == ACCESSORY).select(
        "transaction_id", F.col("product_id").alias("accessory_product_id"))
    return (acc_lines.join(first_phone, "transaction_id")
            .join(base, "phone_product_id")
            .groupBy("phone_base_model", "accessory_product_id")
            .agg(F.count(F.lit(1)).alias("count")))


def score_accessories(edges: DataFrame, products: DataFrame, popularity: DataFrame,
                      co_purchase: DataFrame, pop_weight: float = 0.2, co_weight: float = 0.8) -> DataFrame:
    """Blend of popularity and co-purchase, each normalised by its maximum over the
    phone's compatible accessories; a term whose maximum is 0 contributes 0."""
    base = with_base_model(products).select(F.col("product_id").alias("phone_product_id"),
                                            F.col("base_model").alias("phone_base_model"))
    pop = popularity.select(F.col("product_id").alias("accessory_product_id"), F.col("popularity").alias("pop"))
    co = co_purchase.filter(F.col("phone_base_model").isNotNull()).select(
        "phone_base_model", "accessory_product_id", F.col("count").alias("co"))
    scored = (edges.join(base, "phone_product_id", "left")
              .join(pop, "accessory_product_id", "left")
              .join(co, ["phone_base_model", "accessory_product_id"], "left")
              .select("phone_product_id", "accessory_product_id",
                      F.coalesce("pop", F.lit(0)).cast("bigint").alias("pop"),
                      F.coalesce("co", F.lit(0)).cast("bigint").alias("co")))
    w = Window.partitionBy("phone_product_id")
    max_pop = F.max("pop").over(w)
    max_co = F.max("co").over(w)
    term = lambda v, m, wt: F.when(m > 0, F.lit(wt) * v / m).otherwise(F.lit(0.0))
    return scored.select("phone_product_id", "accessory_product_id", "pop", "co",
                         (term(F.col("pop"), max_pop, pop_weight) + term(F.col("co"), max_co, co_weight))
                         .alias("score"))


def top_accessories(scores: DataFrame, top_n: int = 3) -> DataFrame:
    """Best ``top_n`` per phone by score, then accessory id (a per-phone group limit)."""
    w = Window.partitionBy("phone_product_id").orderBy(F.desc("score"), F.asc("accessory_product_id"))
    return (scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
            .select("phone_product_id", F.col("rank").cast("int").alias("rank"), "accessory_product_id", "score"))


def resolve_phone_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct requests with the lowest-id phone of exactly the requested name."""
    phones = lowest_id_per_name(products, PHONE).select(F.col("model_name").alias("phone_model_name"),
                                                        F.col("product_id").alias("phone_product_id"))
    return requests.dropDuplicates(["request_id"]).join(phones, "phone_model_name")


def recommend_accessories(requests: DataFrame, products: DataFrame, top: DataFrame) -> DataFrame:
    reqs = resolve_phone_requests(requests, products).select("request_id", "phone_product_id")
    names = products.select(F.col("product_id").alias("accessory_product_id"), "model_name", "original_msrp")
    return (reqs.join(top, "phone_product_id").join(names, "accessory_product_id")
            .select("request_id", "rank", F.col("accessory_product_id").alias("product_id"), "model_name",
                    "original_msrp", "score"))


def recommend_in_stock(requests: DataFrame, products: DataFrame, top_pool: DataFrame, stock: DataFrame,
                       top_n: int = 3) -> DataFrame:
    """Take the pool (top five), keep those in stock at the request's store, renumber,
    keep ``top_n``; an accessory outside the pool is never promoted."""
    reqs = (resolve_phone_requests(requests.filter(F.col("store_id").isNotNull()), products)
            .select("request_id", "store_id", "phone_product_id"))
    in_stock = (stock.filter(F.col("quantity") > 0)
                .select("store_id", F.col("product_id").alias("accessory_product_id")).distinct())
    kept = (reqs.join(top_pool, "phone_product_id")
            .join(in_stock, ["store_id", "accessory_product_id"], "left_semi"))
    w = Window.partitionBy("request_id").orderBy("rank")
    names = products.select(F.col("product_id").alias("accessory_product_id"), "model_name", "original_msrp")
    return (kept.withColumn("new_rank", F.row_number().over(w)).filter(F.col("new_rank") <= top_n)
            .join(names, "accessory_product_id")
            .select("request_id", F.col("new_rank").cast("int").alias("rank"),
                    F.col("accessory_product_id").alias("product_id"), "model_name", "original_msrp"))


def recommendation_details(top: DataFrame, products: DataFrame) -> DataFrame:
    acc = products.select(F.col("product_id").alias("accessory_product_id"), "model_name", "product_type",
                          "original_msrp", "compatibility")
    return (top.join(acc, "accessory_product_id")
            .select("phone_product_id", "rank", F.col("accessory_product_id").alias("product_id"),
                    "model_name", "product_type", "original_msrp", "compatibility"))


def discontinuation_alerts(products: DataFrame, transactions: DataFrame, edges: DataFrame, stock: DataFrame,
                           as_of, days: int = 30, threshold: int = 10) -> DataFrame:
    """In-stock accessories whose compatible phones sold fewer than ``threshold`` lines in
    [as_of - days, as_of]; sales are counted per phone before touching the edges."""
    end = dates.as_date(as_of)
    candidates = stock.filter(F.col("quantity") > 0).select(F.col("product_id").alias("accessory_product_id")).distinct()
    phone_sales = (transactions.filter((F.col("transaction_date") >= F.date_sub(end, days))
                                       & (F.col("transaction_date") <= end))
                   .groupBy(F.col("product_id").alias("phone_product_id"))
                   .agg(F.count(F.lit(1)).alias("n")))
    per_acc = (edges.join(candidates, "accessory_product_id", "left_semi")
               .join(phone_sales, "phone_product_id", "left")
               .groupBy("accessory_product_id")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("compatible_phone_sales")))
    return (per_acc.filter(F.col("compatible_phone_sales") < threshold)
            .join(products.select(F.col("product_id").alias("accessory_product_id"), "model_name"),
                  "accessory_product_id")
            .select(F.col("accessory_product_id").alias("product_id"), "model_name", "compatible_phone_sales"))


def flag_discontinued(stock_rows: DataFrame, alerts: DataFrame) -> DataFrame:
    flagged = alerts.select("product_id", F.lit(DISCONTINUATION_LABEL).alias("discontinuation_label"))
    return (stock_rows.join(flagged, "product_id", "left")
            .select("store_id", "product_id", "quantity", "discontinuation_label"))


def recommender_hit_rate(baskets: DataFrame, products: DataFrame, top: DataFrame) -> DataFrame:
    """Share (percent) of mixed baskets whose first phone's top picks were bought."""
    names = products.select(F.col("product_id").alias("first_phone_product_id"), "model_name")
    phones = lowest_id_per_name(products, PHONE).select("model_name", F.col("product_id").alias("phone_product_id"))
    recs = top.groupBy("phone_product_id").agg(F.collect_list("accessory_product_id").alias("recs"))
    evaluated = (baskets.join(names, "first_phone_product_id").join(phones, "model_name")
                 .join(recs, "phone_product_id"))
    agg = evaluated.agg(F.count(F.lit(1)).alias("baskets_evaluated"),
                        F.coalesce(F.sum(F.arrays_overlap("accessory_ids", "recs").cast("int")), F.lit(0))
                        .cast("bigint").alias("hits"))
    return agg.select("baskets_evaluated", "hits",
                      F.when(F.col("baskets_evaluated") > 0, 100.0 * F.col("hits") / F.col("baskets_evaluated"))
                      .otherwise(F.lit(0.0)).alias("hit_rate"))


def blended_picks(scores: DataFrame, popularity_percents: list[int], top_n: int = 3) -> DataFrame:
    """Best ``top_n`` accessories of each phone for every weight of popularity (the rest goes to co-purchase).

    Scores are compared as whole numbers over a common denominator, so rounding never decides a rank."""
    phone = Window.partitionBy("phone_product_id")
    exact = lambda c: c.cast("decimal(16,0)")
    most = lambda name: exact(F.greatest(F.lit(1), F.max(name).over(phone)))
    percent, rest = F.col("popularity_percent").cast("decimal(3,0)"), (100 - F.col("popularity_percent")).cast("decimal(3,0)")
    points = (scores.select("phone_product_id", "accessory_product_id", (exact(F.col("pop")) * most("co")).alias("_pop"),
                            (exact(F.col("co")) * most("pop")).alias("_co"))
              .withColumn("popularity_percent", F.explode(F.array(*map(F.lit, popularity_percents))))
              .withColumn("_points", F.col("_pop") * percent + F.col("_co") * rest))
    order = Window.partitionBy("phone_product_id", "popularity_percent").orderBy(F.desc("_points"), "accessory_product_id")
    return (points.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
            .select("phone_product_id", "popularity_percent", "accessory_product_id"))


def basket_kinds(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Mixed baskets counted by the phone that stands for their first phone's name, and by their accessories."""
    names = products.select(F.col("product_id").alias("first_phone_product_id"), "model_name")
    phones = lowest_id_per_name(products, PHONE).select("model_name", F.col("product_id").alias("phone_product_id"))
    return (baskets.join(names, "first_phone_product_id").join(phones, "model_name")
            .groupBy("phone_product_id", "accessory_ids").agg(F.count(F.lit(1)).alias("baskets")))


def hits_by_blend(kinds: DataFrame, picks: DataFrame, blends: DataFrame) -> DataFrame:
    """How many baskets each blend's picks hit, one row per row of ``blends`` (``popularity_percent``); the best one is ``chosen``."""
    picked = picks.groupBy("phone_product_id", "popularity_percent").agg(F.collect_list("accessory_product_id").alias("_picks"))
    counted = (kinds.join(picked, "phone_product_id").groupBy("popularity_percent")
               .agg(F.sum("baskets").alias("_all"), F.sum(F.when(F.arrays_overlap("accessory_ids", "_picks"), F.col("baskets")).otherwise(0)).alias("_hits")))
    rows = blends.join(counted, "popularity_percent", "left").select(
        "popularity_percent", F.coalesce("_all", F.lit(0)).alias("baskets_evaluated"), F.coalesce("_hits", F.lit(0)).alias("hits"))
    best = rows.agg(F.max_by("popularity_percent", F.struct("hits", -F.col("popularity_percent"))).alias("_best"))
    share = F.when(F.col("baskets_evaluated") > 0, 100.0 * F.col("hits") / F.col("baskets_evaluated")).otherwise(F.lit(0.0))
    return rows.crossJoin(F.broadcast(best)).select("popularity_percent", "baskets_evaluated", "hits", share.alias("hit_rate"),
                                                    (F.col("popularity_percent") == F.col("_best")).alias("chosen"))
