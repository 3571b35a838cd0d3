"""Intake and checkout batch jobs, and the restartable checkout.

Updated tables are written as a new version of the state under ``out_dir`` (by default
a fresh folder under the session's checkpoint folder); the inputs are never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF, schemas
from secondlife.operators import allocation, catalog, ledger, recommend, valuation
from secondlife.session import work_dir
from secondlife.sources import fs
from secondlife.sources.sinks import materialize, write_table
from secondlife.sources.tables import ResaleTables, read_table, table_path

REPORT_COLUMNS = ["cart_id", "transaction_id", "lines_written", "error"]


def intake_units(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Accept valid intake requests as new in-stock units; write units and rejections."""
    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "intake")
    report = materialize(ledger.intake_report(t.intake_requests, t.products, t.units)
                         .select("request_id", "unit_id", "product_id", "error"), out, "intake_report")
    new_units = ledger.intake_new_units(report, t.intake_requests, t.products, as_of)
    write_table(t.units.unionByName(new_units), out, "inventory_units")
    rejected = (t.intake_requests.dropDuplicates(["request_id"])
                .join(report.filter(F.col("error").isNotNull()).select("request_id", "error"), "request_id"))
    write_table(rejected, out, "rejected_intake_requests")
    return report


def _planned_carts(t: ResaleTables, out: str, strict: bool = False) -> DataFrame:
    """The cart report.  Checked carts are written first, so that numbering doesn't look up their phones again."""
    checked = materialize(ledger.checked_carts(t.carts, t.units, strict), out, "checked_carts")
    return ledger.numbered_carts(checked, t.transactions)


def checkout_lines(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The sale lines a cart batch produces."""
    t, out = ResaleTables(spark, tables_dir), work_dir(spark, "cart-lines")
    return ledger.cart_lines(materialize(_planned_carts(t, out), out, "cart_report"), as_of)


def mark_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit statuses after the cart batch."""
    t = ResaleTables(spark, tables_dir)
    return ledger.mark_units_sold(t.units, ledger.checked_carts(t.carts, t.units)).select("unit_id", "status")


def decrement_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessory stock after the cart batch."""
    t = ResaleTables(spark, tables_dir)
    return ledger.decrement_stock(t.stock, ledger.checked_carts(t.carts, t.units))


def write_checkout_state(t: ResaleTables, report: DataFrame, lines: DataFrame, out: str) -> None:
    new_lines = lines.drop("line_no").select(*schemas.TRANSACTIONS.fieldNames())
    write_table(t.transactions.unionByName(new_lines), out, "transactions")
    write_table(ledger.mark_units_sold(t.units, report), out, "inventory_units")
    write_table(ledger.decrement_stock(t.stock, report), out, "accessory_inventory")
    rejected = report.filter(F.col("error").isNotNull()).select(*t.carts.columns, "error")
    write_table(rejected, out, "rejected_carts")


def checkout_carts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Apply a cart batch: write sale lines, statuses, stock and rejections; report per cart.

    By default a sold phone may be sold again and stock may fall below zero without notice.
    ``strict`` rejects such carts, and writes the missing stock as the table ``oversold``."""
    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "checkout")
    report = materialize(_planned_carts(t, out, strict), out, "cart_report")
    lines = ledger.cart_lines(report, as_of)
    write_checkout_state(t, report, lines, out)
    if strict:
        write_table(ledger.oversold(spark.read.parquet(table_path(out, "accessory_inventory"))), out, "oversold")
    return report.select(*REPORT_COLUMNS)


def renumber_baskets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense basket ids in time order; writes transactions with the new ids."""
    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "renumber")
    mapping = materialize(ledger.renumber_baskets(t.transactions), out, "basket_ids")
    renumbered = (t.transactions.join(mapping.select("transaction_id", "new_transaction_id"), "transaction_id")
                  .withColumn("transaction_id", F.col("new_transaction_id"))
                  .select(*schemas.TRANSACTIONS.fieldNames()))
    write_table(renumbered, out, "transactions")
    return mapping.select("transaction_id", "first_date", "new_transaction_id")


def _committed(spark: SparkSession, out: str) -> dict[str, str]:
    """The committed steps, each with the folder of the attempt that counts."""
    return {step: f"{out}/attempts/{step}-{attempt}"
            for step, attempt in (name.split("=") for name in fs.names(spark, f"{out}/commits"))}


def _commit(rows: DataFrame, out: str, step: str) -> None:
    """Write ``rows`` to a folder of their own; they count once the marker that names it exists."""
    attempt = uuid.uuid4().hex
    rows.write.parquet(f"{out}/attempts/{step}-{attempt}")
    fs.touch(rows.sparkSession, f"{out}/commits/{step}={attempt}")


def finished_checkout(spark: SparkSession, out: str) -> str | None:
    """The folder with the tables after a stepwise checkout; none before it has finished."""
    return _committed(spark, out).get("final")


def checkout_in_steps(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply a cart batch in one commit per submission day, resumable after a stop.

    The whole batch is planned first (acceptance and basket ids in cart_id order over
    the batch) and stored once.  A restart skips committed days and writes the others
    anew; what a stopped attempt left behind is never read.  When every day is committed
    the final tables are written and published all at once (``finished_checkout`` names their
    folder), and later runs change nothing.  Pass the same ``out_dir`` to resume."""
    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "checkout-steps")
    if "plan" not in _committed(spark, out):
        day = F.coalesce(F.to_date("submitted_at").cast("string"), F.lit("undated"))
        _commit(ledger.cart_report(t.carts, t.units, t.transactions).withColumn("step", day), out, "plan")
    done = _committed(spark, out)
    plan = spark.read.parquet(done["plan"])
    if "final" in done:
        return plan.select(*REPORT_COLUMNS)

    # One commit per submission day; the list of days is small and ordered on the driver.
    steps = [r["step"] for r in plan.select("step").distinct().orderBy("step").collect()]
    for step in steps:
        if step not in done:
            _commit(ledger.cart_lines(plan.filter(F.col("step") == step), as_of), out, step)
    done = _committed(spark, out)
    lines = spark.read.parquet(*[done[s] for s in steps]) if steps else ledger.cart_lines(plan, as_of)
    attempt = uuid.uuid4().hex
    write_checkout_state(t, plan.drop("step"), lines, f"{out}/attempts/final-{attempt}")
    fs.touch(spark, f"{out}/commits/final={attempt}")
    return plan.select(*REPORT_COLUMNS)


def allocate_cart_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each waiting cart gets, first come, first served: its phone, and accessories as far as the store's stock lasts."""
    t = ResaleTables(spark, tables_dir)
    out, carts = work_dir(spark, "allocation"), t.carts.dropDuplicates(["cart_id"])
    phones = materialize(allocation.phone_shares(carts, t.units), out, "phone_shares")
    served = phones.filter("allocated = 1").select("cart_id")
    return allocation.allocate_stock(phones, allocation.accessory_shares(carts, served, t.stock))


def _publish(spark: SparkSession, out: str, step: str, write) -> str:
    """The folder of a committed step.  If there is none yet, ``write`` fills a new one, which counts from its marker on."""
    if step not in _committed(spark, out):
        attempt = uuid.uuid4().hex
        write(f"{out}/attempts/{step}-{attempt}")
        fs.touch(spark, f"{out}/commits/{step}={attempt}")
    return _committed(spark, out)[step]


def closed_day(spark: SparkSession, out: str) -> str | None:
    """The folder with all tables after the nightly close; none before it has finished."""
    return _committed(spark, out).get("day")


def close_business_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply the day's intake, then its carts, renew price and alert lists, and report how each store's phone stock moved.

    All tables of the day become visible at once, in the folder that ``closed_day`` names.  After a
    stop, pass the same ``out_dir``: finished steps are kept, and nothing is applied twice."""
    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "day")
    taken_in = _publish(spark, out, "intake", lambda folder: intake_units(spark, tables_dir, as_of, folder))

    def close(folder: str) -> None:
        opening = t.units
        rejected = spark.read.parquet(table_path(taken_in, "rejected_intake_requests"))
        accepted = (spark.read.parquet(table_path(taken_in, "intake_report")).filter("error is null").select("request_id")
                    .join(t.intake_requests.dropDuplicates(["request_id"]), "request_id"))
        day = ResaleTables(spark, tables_dir)
        day.units = read_table(spark, taken_in, "inventory_units")
        report = materialize(_planned_carts(day, folder), folder, "cart_report")
        lines = ledger.cart_lines(report, as_of)
        write_checkout_state(day, report, lines, folder)
        write_table(rejected, folder, "rejected_intake_requests")
        units, transactions, stock = (read_table(spark, folder, name) for name in ("inventory_units", "transactions", "accessory_inventory"))
        write_table(valuation.markdown_prices(units, t.products, as_of), folder, "markdown_prices")
        write_table(recommend.discontinuation_alerts(t.products, transactions, catalog.build_compatibility(t.products), stock, as_of),
                    folder, "discontinuation_alerts")
        sold = day.units.join(ledger.sold_unit_ids(report), "unit_id", "left_semi")
        write_table(ledger.stock_moves(t.stores, opening, accepted, sold, units, lines), folder, "stock_moves")

    return spark.read.parquet(table_path(_publish(spark, out, "day", close), "stock_moves"))


# Reference SQL (DuckDB dialect) for the batch changes; as-of date 2026-12-31.

INTAKE_DECISIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM intake_requests),
n AS (SELECT model_name, min(product_id) AS pid FROM products GROUP BY 1),
c AS (SELECT r.request_id, n.pid,
             CASE WHEN r.model_name IS NULL OR r.model_name = '' OR r.grade IS NULL OR r.grade = ''
                    OR r.store_id IS NULL OR r.store_id = 0 OR r.acquisition_price IS NULL OR r.acquisition_price = 0
                  THEN 'missing field' WHEN n.pid IS NULL THEN 'unknown model' END AS error
      FROM r LEFT JOIN n USING (model_name))
SELECT request_id,
       CASE WHEN error IS NULL THEN (SELECT coalesce(max(unit_id), 0) FROM inventory_units)
            + row_number() OVER (PARTITION BY error IS NULL ORDER BY request_id) END AS unit_id,
       CASE WHEN error IS NULL THEN pid END AS product_id, error
FROM c"""

_CART_DECISIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM carts),
k AS (SELECT c.cart_id, c.store_id, c.phone, c.accessories, u.product_id AS phone_product_id,
             CASE WHEN c.phone IS NULL OR c.store_id IS NULL OR c.store_id = 0 THEN 'missing phone or store'
                  WHEN u.unit_id IS NULL THEN 'unknown unit' END AS error
      FROM c LEFT JOIN inventory_units u ON u.unit_id = c.phone.unit_id)
SELECT *, CASE WHEN error IS NULL THEN (SELECT coalesce(max(transaction_id), 0) FROM transactions)
            + row_number() OVER (PARTITION BY error IS NULL ORDER BY cart_id) END AS transaction_id
FROM k"""

CART_DECISIONS_SQL = f"""
SELECT cart_id, transaction_id, CAST(CASE WHEN error IS NULL THEN 1 + len(accessories) ELSE 0 END AS INTEGER)
       AS lines_written, error
FROM ({_CART_DECISIONS_SQL}) d"""

CART_SALE_LINES_SQL = f"""
WITH d AS (SELECT * FROM ({_CART_DECISIONS_SQL}) x WHERE error IS NULL),
e AS (SELECT transaction_id, store_id, generate_subscripts(accessories, 1) AS i, unnest(accessories) AS a FROM d)
SELECT transaction_id, 1 AS line_no, phone.unit_id AS unit_id, phone_product_id AS product_id, store_id,
       DATE '2026-12-31' AS transaction_date, NULL::INTEGER AS age_at_sale_days, phone.price AS final_sale_price,
       NULL::VARCHAR AS transaction_type FROM d
UNION ALL
SELECT transaction_id, i + 1, NULL, a.product_id, store_id, DATE '2026-12-31', NULL, a.price, NULL FROM e"""

UNIT_STATUS_AFTER_CARTS_SQL = f"""
SELECT u.unit_id, CASE WHEN u.unit_id IN (SELECT phone.unit_id FROM ({_CART_DECISIONS_SQL}) d WHERE error IS NULL)
                       THEN 'Sold' ELSE u.status END AS status
FROM inventory_units u"""

STOCK_AFTER_CARTS_SQL = f"""
WITH d AS (SELECT store_id, unnest(accessories) AS a FROM ({_CART_DECISIONS_SQL}) x WHERE error IS NULL),
q AS (SELECT store_id, a.product_id AS product_id, sum(a.quantity) AS q FROM d GROUP BY 1, 2)
SELECT i.store_id, i.product_id, CAST(i.quantity - coalesce(q.q, 0) AS INTEGER) AS quantity
FROM accessory_inventory i LEFT JOIN q USING (store_id, product_id)"""

BASKETS_IN_TIME_ORDER_SQL = """
SELECT transaction_id, min(transaction_date) AS first_date,
       row_number() OVER (ORDER BY min(transaction_date), transaction_id) AS new_transaction_id
FROM transactions GROUP BY transaction_id"""

STOCK_FOR_WAITING_CARTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM carts),
p AS (SELECT cart_id, submitted_at, phone.unit_id AS item_id,
             coalesce(store_id, 0) <> 0 AND phone.unit_id IN (SELECT unit_id FROM inventory_units WHERE status = 'In Stock') AS valid
      FROM c WHERE phone.unit_id IS NOT NULL),
g AS (SELECT *, (valid AND row_number() OVER (PARTITION BY item_id, valid ORDER BY submitted_at, cart_id) = 1)::BIGINT AS allocated FROM p),
e AS (SELECT cart_id, submitted_at, store_id, unnest(accessories) AS a FROM c),
w AS (SELECT cart_id, submitted_at, store_id, a.product_id AS item_id, sum(a.quantity)::BIGINT AS wanted,
             cart_id IN (SELECT cart_id FROM g WHERE allocated = 1) AS served
      FROM e WHERE a.product_id IS NOT NULL AND a.quantity >= 1 GROUP BY 1, 2, 3, 4),
s AS (SELECT store_id, product_id AS item_id, sum(quantity) AS held FROM accessory_inventory GROUP BY 1, 2),
r AS (SELECT w.*, greatest(0, coalesce(held, 0)) - sum(wanted) OVER (PARTITION BY w.store_id, w.item_id, served ORDER BY submitted_at, cart_id)
             + wanted AS remaining FROM w LEFT JOIN s ON s.store_id = w.store_id AND s.item_id = w.item_id)
SELECT cart_id, 'phone' AS item_type, item_id, 1::BIGINT AS wanted, allocated FROM g
UNION ALL
SELECT cart_id, 'accessory', item_id, wanted, CASE WHEN served THEN greatest(0, least(wanted, remaining)) ELSE 0 END::BIGINT FROM r"""

STOCK_MOVES_OF_THE_DAY_SQL = f"""
WITH a AS (SELECT d.unit_id, d.product_id, r.store_id, 'In Stock' AS status
           FROM ({INTAKE_DECISIONS_SQL}) d JOIN (SELECT DISTINCT * FROM intake_requests) r USING (request_id) WHERE d.error IS NULL),
u AS (SELECT unit_id, product_id, store_id, status FROM inventory_units UNION ALL SELECT * FROM a),
d AS (WITH inventory_units AS (SELECT * FROM u) SELECT * FROM ({_CART_DECISIONS_SQL}) x WHERE error IS NULL),
l AS (SELECT store_id, phone.price AS price FROM d UNION ALL
      SELECT store_id, x.price FROM (SELECT store_id, unnest(accessories) AS x FROM d)),
m AS (SELECT store_id, count(*) FILTER (WHERE status = 'In Stock') AS held,
             count(*) FILTER (WHERE status = 'In Stock' AND unit_id IN (SELECT phone.unit_id FROM d)) AS sold FROM u GROUP BY 1)
SELECT s.store_id, (SELECT count(*) FROM inventory_units i WHERE i.store_id = s.store_id AND i.status = 'In Stock') AS opening_units,
       (SELECT count(*) FROM a WHERE a.store_id = s.store_id) AS taken_in, coalesce(m.sold, 0) AS sold_units,
       coalesce(m.held - m.sold, 0) AS closing_units,
       coalesce((SELECT sum(price) FROM l WHERE l.store_id = s.store_id), 0)::DECIMAL(22,2) AS revenue
FROM stores s LEFT JOIN m USING (store_id)"""
