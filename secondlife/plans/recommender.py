"""Recommender and discontinuation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF
from secondlife.functions import dates
from secondlife.operators import catalog, recommend
from secondlife.plans.catalog import BASE_MODEL_SQL, COMPATIBLE_PAIRS_SQL
from secondlife.schemas import ACCESSORY
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize, write_table
from secondlife.sources.tables import ResaleTables


def recommender_inputs(t: ResaleTables):
    edges = catalog.build_compatibility(t.products)
    pop = recommend.accessory_popularity(t.transactions, t.products)
    co = recommend.co_purchase_counts(t.transactions, t.products)
    return edges, pop, co


def _scores(t: ResaleTables) -> DataFrame:
    edges, pop, co = recommender_inputs(t)
    return recommend.score_accessories(edges, t.products, pop, co)


def accessory_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sale lines per accessory."""
    t = ResaleTables(spark, tables_dir)
    return recommend.accessory_popularity(t.transactions, t.products)


def co_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessory lines per (first phone base model, accessory)."""
    t = ResaleTables(spark, tables_dir)
    return recommend.co_purchase_counts(t.transactions, t.products)


def mixed_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets with a phone and an accessory."""
    t = ResaleTables(spark, tables_dir)
    return recommend.mixed_baskets(t.transactions, t.products)


def score_accessories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blended score of every compatible (phone, accessory) pair."""
    return _scores(ResaleTables(spark, tables_dir))


def top_accessories_per_phone(spark: SparkSession, tables_dir: str, top_n: int = 3) -> DataFrame:
    """Top three accessories per phone."""
    return recommend.top_accessories(_scores(ResaleTables(spark, tables_dir)), top_n)


def recommend_accessories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three accessories for each recommendation request."""
    t = ResaleTables(spark, tables_dir)
    top = recommend.top_accessories(_scores(t), 3)
    return recommend.recommend_accessories(t.recommendation_requests, t.products, top)


def recommend_in_stock_accessories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top picks limited to the request store's stock."""
    t = ResaleTables(spark, tables_dir)
    pool = recommend.top_accessories(_scores(t), 5)
    return recommend.recommend_in_stock(t.recommendation_requests, t.products, pool, t.stock, 3)


def recommendation_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows of every phone's top three, in rank order."""
    t = ResaleTables(spark, tables_dir)
    return recommend.recommendation_details(recommend.top_accessories(_scores(t), 3), t.products)


def _alerts(t: ResaleTables, as_of, days, threshold) -> DataFrame:
    edges = catalog.build_compatibility(t.products)
    return recommend.discontinuation_alerts(t.products, t.transactions, edges, t.stock, as_of, days, threshold)


def discontinuation_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                           threshold: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write and return the accessories to discontinue."""
    alerts = _alerts(ResaleTables(spark, tables_dir), as_of, days, threshold)
    return materialize(alerts, out_dir or work_dir(spark, "alerts"), "discontinuation_alerts")


def flag_discontinued(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accessory stock rows with their discontinuation flag."""
    t = ResaleTables(spark, tables_dir)
    rows = catalog.accessory_stock(t.stock, t.products, t.stores)
    return recommend.flag_discontinued(rows, _alerts(t, as_of, 30, 10))


def recommender_hit_rate(spark: SparkSession, tables_dir: str, eval_tables_dir: str | None = None) -> DataFrame:
    """Percent of mixed baskets that bought a top-three pick (state and baskets may
    come from different folders; the same folder gives the in-sample rate)."""
    t = ResaleTables(spark, tables_dir)
    e = ResaleTables(spark, eval_tables_dir) if eval_tables_dir else t
    top = recommend.top_accessories(_scores(t), 3)
    baskets = recommend.mixed_baskets(e.transactions, e.products)
    return recommend.recommender_hit_rate(baskets, t.products, top)


def refresh_recommender_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write popularity, co-purchase and edge tables; summarise per accessory."""
    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "recommender")
    edges, pop, co = recommender_inputs(t)
    edges = materialize(edges, out, "accessory_compatibility")
    pop = materialize(pop, out, "accessory_popularity")
    co = materialize(co, out, "co_purchase_counts")
    co_total = co.groupBy(F.col("accessory_product_id").alias("product_id")).agg(F.sum("count").alias("co_total"))
    n_edges = edges.groupBy(F.col("accessory_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("n_edges"))
    acc = t.products.filter(F.col("product_type") == ACCESSORY).select("product_id")
    return (acc.join(pop, "product_id", "left").join(co_total, "product_id", "left")
            .join(n_edges, "product_id", "left")
            .select("product_id",
                    F.coalesce("popularity", F.lit(0)).cast("bigint").alias("popularity"),
                    F.coalesce("co_total", F.lit(0)).cast("bigint").alias("co_purchase_total"),
                    F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("compatible_phones")))


def tune_recommender_weights(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 365, out_dir: str | None = None) -> DataFrame:
    """How well each blend of popularity and co-purchase, learnt from earlier sales, predicts the baskets of the last ``days``.

    Writes the chosen blend as ``recommender_weights`` (``pop_weight, co_weight``), as ``score_accessories`` takes them."""
    t = ResaleTables(spark, tables_dir)
    out, end = out_dir or work_dir(spark, "recommender-weights"), dates.as_date(as_of)
    cutoff, day = F.date_sub(end, days), F.col("transaction_date")
    earlier, later = t.transactions.filter(day <= cutoff), t.transactions.filter((day > cutoff) & (day <= end))
    kinds = materialize(recommend.basket_kinds(recommend.mixed_baskets(later, t.products), t.products), out, "later_baskets")
    # Only phones that stand in later baskets need scores.
    edges = catalog.build_compatibility(t.products).join(kinds.select("phone_product_id").distinct(), "phone_product_id", "left_semi")
    scores = recommend.score_accessories(edges, t.products, recommend.accessory_popularity(earlier, t.products),
                                         recommend.co_purchase_counts(earlier, t.products))
    percents = list(range(0, 101, 10))
    blends = spark.createDataFrame([(p,) for p in percents], "popularity_percent int")
    found = materialize(recommend.hits_by_blend(kinds, recommend.blended_picks(scores, percents), blends), out, "blends")
    write_table(found.filter("chosen").select((F.col("popularity_percent") / 100).alias("pop_weight"),
                                              (1 - F.col("popularity_percent") / 100).alias("co_weight")), out, "recommender_weights")
    return found


# Reference SQL (DuckDB dialect) for the recommender jobs; as-of date 2026-12-31.

ACCESSORY_SALE_LINE_COUNTS_SQL = """
SELECT t.product_id, count(*) AS popularity FROM transactions t
WHERE t.product_id IN (SELECT product_id FROM products WHERE product_type = 'Accessory') GROUP BY 1"""

_FIRST_PHONE_SQL = """
SELECT t.transaction_id, arg_min(t.product_id, [t.unit_id, t.product_id]) AS phone_product_id
FROM transactions t JOIN products p USING (product_id) WHERE p.product_type = 'Used Phone' GROUP BY 1"""

BASE_MODEL_CO_PURCHASES_SQL = f"""
WITH f AS ({_FIRST_PHONE_SQL}), bm AS ({BASE_MODEL_SQL})
SELECT bm.base_model AS phone_base_model, t.product_id AS accessory_product_id, count(*) AS count
FROM transactions t JOIN products p USING (product_id) JOIN f USING (transaction_id)
JOIN bm ON bm.product_id = f.phone_product_id
WHERE p.product_type = 'Accessory' GROUP BY 1, 2"""

PHONE_AND_ACCESSORY_BASKETS_SQL = f"""
WITH f AS ({_FIRST_PHONE_SQL})
SELECT t.transaction_id, f.phone_product_id AS first_phone_product_id, list_sort(list(DISTINCT t.product_id)) AS accessory_ids
FROM transactions t JOIN products p USING (product_id) JOIN f USING (transaction_id)
WHERE p.product_type = 'Accessory' GROUP BY 1, 2"""

ACCESSORY_SCORES_SQL = f"""
WITH e AS ({COMPATIBLE_PAIRS_SQL}), bm AS ({BASE_MODEL_SQL}),
pop AS ({ACCESSORY_SALE_LINE_COUNTS_SQL}), co AS ({BASE_MODEL_CO_PURCHASES_SQL}),
s AS (SELECT e.phone_product_id, e.accessory_product_id, coalesce(pop.popularity, 0) AS pop, coalesce(co.count, 0) AS co
      FROM e LEFT JOIN bm ON bm.product_id = e.phone_product_id
      LEFT JOIN pop ON pop.product_id = e.accessory_product_id
      LEFT JOIN co ON co.phone_base_model = bm.base_model AND co.accessory_product_id = e.accessory_product_id)
SELECT phone_product_id, accessory_product_id, pop, co,
       (CASE WHEN max(pop) OVER w > 0 THEN 0.2 * pop / max(pop) OVER w ELSE 0 END)
     + (CASE WHEN max(co) OVER w > 0 THEN 0.8 * co / max(co) OVER w ELSE 0 END) AS score
FROM s WINDOW w AS (PARTITION BY phone_product_id)"""

TOP_THREE_PER_PHONE_SQL = f"""
SELECT phone_product_id, rank, accessory_product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY phone_product_id ORDER BY score DESC, accessory_product_id)::INT AS rank
  FROM ({ACCESSORY_SCORES_SQL}) s) WHERE rank <= 3"""

_TOP_FIVE_SQL = TOP_THREE_PER_PHONE_SQL.replace("rank <= 3", "rank <= 5")

_REQUEST_PHONES_SQL = """
SELECT r.request_id, r.store_id, min(p.product_id) AS phone_product_id
FROM (SELECT DISTINCT request_id, phone_model_name, store_id FROM recommendation_requests) r
JOIN products p ON p.model_name = r.phone_model_name AND p.product_type = 'Used Phone' GROUP BY 1, 2"""

REQUEST_RECOMMENDATIONS_SQL = f"""
SELECT r.request_id, t.rank, t.accessory_product_id AS product_id, p.model_name, p.original_msrp, t.score
FROM ({_REQUEST_PHONES_SQL}) r JOIN ({TOP_THREE_PER_PHONE_SQL}) t USING (phone_product_id)
JOIN products p ON p.product_id = t.accessory_product_id"""

IN_STOCK_REQUEST_RECOMMENDATIONS_SQL = f"""
WITH k AS (
  SELECT r.request_id, t.rank AS old_rank, t.accessory_product_id
  FROM ({_REQUEST_PHONES_SQL}) r JOIN ({_TOP_FIVE_SQL}) t USING (phone_product_id)
  WHERE r.store_id IS NOT NULL AND EXISTS (SELECT 1 FROM accessory_inventory i WHERE i.store_id = r.store_id
        AND i.product_id = t.accessory_product_id AND i.quantity > 0)),
n AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY old_rank)::INT AS rank FROM k)
SELECT n.request_id, n.rank, n.accessory_product_id AS product_id, p.model_name, p.original_msrp
FROM n JOIN products p ON p.product_id = n.accessory_product_id WHERE n.rank <= 3"""

TOP_THREE_PRODUCT_ROWS_SQL = f"""
SELECT t.phone_product_id, t.rank, p.product_id, p.model_name, p.product_type, p.original_msrp, p.compatibility
FROM ({TOP_THREE_PER_PHONE_SQL}) t JOIN products p ON p.product_id = t.accessory_product_id"""

SLOW_COMPATIBLE_PHONE_ALERTS_SQL = f"""
WITH e AS ({COMPATIBLE_PAIRS_SQL}),
c AS (SELECT DISTINCT product_id FROM accessory_inventory WHERE quantity > 0),
s AS (SELECT product_id, count(*) AS n FROM transactions
      WHERE transaction_date BETWEEN DATE '2026-12-31' - 30 AND DATE '2026-12-31' GROUP BY 1),
a AS (SELECT e.accessory_product_id AS product_id, coalesce(sum(s.n), 0) AS compatible_phone_sales
      FROM e JOIN c ON c.product_id = e.accessory_product_id LEFT JOIN s ON s.product_id = e.phone_product_id
      GROUP BY 1)
SELECT a.product_id, p.model_name, a.compatible_phone_sales FROM a JOIN products p USING (product_id)
WHERE a.compatible_phone_sales < 10"""

FLAGGED_STOCK_ROWS_SQL = f"""
SELECT i.store_id, i.product_id, i.quantity,
       CASE WHEN i.product_id IN (SELECT product_id FROM ({SLOW_COMPATIBLE_PHONE_ALERTS_SQL}) x)
            THEN 'Discontinuation Alert' END AS discontinuation_label
FROM accessory_inventory i JOIN products p USING (product_id) JOIN stores s USING (store_id) WHERE i.quantity > 0"""

IN_SAMPLE_HIT_RATE_SQL = f"""
WITH b AS ({PHONE_AND_ACCESSORY_BASKETS_SQL}),
ph AS (SELECT model_name, min(product_id) AS phone_product_id FROM products WHERE product_type = 'Used Phone' GROUP BY 1),
r AS (SELECT phone_product_id, list(accessory_product_id) AS recs FROM ({TOP_THREE_PER_PHONE_SQL}) t GROUP BY 1),
e AS (SELECT b.accessory_ids, r.recs FROM b JOIN products p ON p.product_id = b.first_phone_product_id
      JOIN ph ON ph.model_name = p.model_name JOIN r ON r.phone_product_id = ph.phone_product_id)
SELECT count(*) AS baskets_evaluated, count(*) FILTER (WHERE list_has_any(accessory_ids, recs)) AS hits,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE list_has_any(accessory_ids, recs)) / count(*) ELSE 0 END
         AS hit_rate
FROM e"""

RECOMMENDER_STATE_SUMMARY_SQL = f"""
WITH pop AS ({ACCESSORY_SALE_LINE_COUNTS_SQL}), co AS ({BASE_MODEL_CO_PURCHASES_SQL}), e AS ({COMPATIBLE_PAIRS_SQL})
SELECT a.product_id, coalesce(pop.popularity, 0) AS popularity,
       coalesce((SELECT sum(count) FROM co WHERE co.accessory_product_id = a.product_id), 0) AS co_purchase_total,
       (SELECT count(*) FROM e WHERE e.accessory_product_id = a.product_id) AS compatible_phones
FROM products a LEFT JOIN pop USING (product_id) WHERE a.product_type = 'Accessory'"""

RECOMMENDER_BLENDS_SQL = f"""
WITH earlier AS (SELECT * FROM transactions WHERE transaction_date <= DATE '2026-12-31' - 365),
later AS (SELECT * FROM transactions WHERE transaction_date > DATE '2026-12-31' - 365 AND transaction_date <= DATE '2026-12-31'),
s AS (WITH transactions AS (SELECT * FROM earlier) SELECT phone_product_id, accessory_product_id, pop::HUGEINT AS pop, co::HUGEINT AS co
      FROM ({ACCESSORY_SCORES_SQL}) x),
b AS (WITH transactions AS (SELECT * FROM later) SELECT * FROM ({PHONE_AND_ACCESSORY_BASKETS_SQL}) x),
m AS (SELECT *, greatest(1, max(pop) OVER w) AS most_pop, greatest(1, max(co) OVER w) AS most_co FROM s WINDOW w AS (PARTITION BY phone_product_id)),
k AS (SELECT phone_product_id, accessory_product_id, p, row_number() OVER (PARTITION BY phone_product_id, p
             ORDER BY p * pop * most_co + (100 - p) * co * most_pop DESC, accessory_product_id) AS rank
      FROM m, (SELECT unnest(range(0, 101, 10)) AS p)),
r AS (SELECT phone_product_id, p, list(accessory_product_id) AS recs FROM k WHERE rank <= 3 GROUP BY 1, 2),
ph AS (SELECT model_name, min(product_id) AS phone_product_id FROM products WHERE product_type = 'Used Phone' GROUP BY 1),
h AS (SELECT r.p, count(*) AS n, count(*) FILTER (WHERE list_has_any(b.accessory_ids, r.recs)) AS hits
      FROM b JOIN products q ON q.product_id = b.first_phone_product_id JOIN ph ON ph.model_name = q.model_name
      JOIN r ON r.phone_product_id = ph.phone_product_id GROUP BY 1)
SELECT p::INT AS popularity_percent, n AS baskets_evaluated, hits, 100.0::DOUBLE * hits / n AS hit_rate,
       row_number() OVER (ORDER BY hits DESC, p) = 1 AS chosen FROM h"""
