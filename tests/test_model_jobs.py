"""Jobs that score with trained models; the models are trained once and shared."""

import datetime

import pytest
from pyspark.sql import functions as F

from secondlife.operators import features
from secondlife.plans import models
from secondlife.session import work_dir
from secondlife.sources.tables import ResaleTables


@pytest.fixture(scope="module")
def trained(spark, small_tables_dir):
    return models.train_models(ResaleTables(spark, small_tables_dir))


@pytest.fixture
def shared(trained, monkeypatch):
    monkeypatch.setattr(models, "train_models", lambda t: trained)
    monkeypatch.setattr(models, "fit_sell_model", lambda t, rows: trained.sell)
    monkeypatch.setattr(models, "_trained_velocity", lambda spark, t: trained.velocity)


def test_sell_prices_cover_the_holdout_and_beat_the_median(spark, tables_dir):
    sales = models.labelled_sales(ResaleTables(spark, tables_dir))
    quoted = models.fit_sell_price(spark, tables_dir).join(sales.select("position", "final_sale_price"), "position")
    price = F.col("final_sale_price")
    usual = sales.filter("split = 'train'").agg(F.median(price)).first()[0]
    names = ["low_liquidate_price", "median_fair_market_price", "high_start_price"]
    got = quoted.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(price - F.col(names[1]))).alias("error"),
                     F.avg(F.abs(price - usual)).alias("usual_error"),
                     *[F.avg((price <= F.col(c)).cast("int")).alias(c) for c in names]).first()
    assert got["n"] == sales.filter("split = 'test'").count()
    assert got["error"] < got["usual_error"] / 5
    for name, share in zip(names, (0.2, 0.5, 0.8)):
        assert abs(got[name] - share) <= 0.05, (name, got[name])


def test_every_unit_is_priced_in_order(spark, small_tables_dir, shared):
    t = ResaleTables(spark, small_tables_dir)
    priced = models.price_inventory_units(spark, small_tables_dir)
    known = t.units.join(t.products, "product_id", "left_semi")
    assert priced.select("unit_id").exceptAll(known.select("unit_id")).count() == 0
    assert priced.count() == known.count()
    assert priced.filter("NOT (0 <= low_liquidate_price AND low_liquidate_price <= median_fair_market_price "
                         "AND median_fair_market_price <= high_start_price)").count() == 0


def test_velocity_and_store_counts_agree(spark, small_tables_dir, shared):
    t = ResaleTables(spark, small_tables_dir)
    scored = models.score_velocity(spark, small_tables_dir)
    in_stock = t.units.filter("status = 'In Stock'").join(t.products, "product_id", "left_semi")
    assert scored.count() == in_stock.count()
    aging = scored.filter("velocity_label = 'Aging Inventory'").join(t.units, "unit_id")
    rows = {r["store_id"]: r for r in models.combined_store_inventory(spark, small_tables_dir).collect()}
    stores = {r["store_id"] for r in t.stores.filter("location_type = 'Physical Store'").collect()}
    assert set(rows) == stores
    stocked = t.stock.filter("quantity > 0").join(t.products, "product_id", "left_semi")
    for column, counted in (("phone_units", in_stock), ("aging_phone_units", aging), ("accessory_types", stocked)):
        want = {r["store_id"]: r["count"] for r in counted.groupBy("store_id").count().collect()}
        assert {s: r[column] for s, r in rows.items()} == {s: want.get(s, 0) for s in stores}
    assert all(r["flagged_accessory_types"] <= r["accessory_types"] for r in rows.values())


def test_audit_has_every_metric(spark, small_tables_dir, shared):
    got = {(r["model"], r["metric"]): r["value"] for r in models.evaluate_models(spark, small_tables_dir).collect()}
    per_class = {("velocity", f"{m}_{c} Inventory") for m in ("precision", "recall", "f1") for c in ("Aging", "Prime")}
    assert set(got) == per_class | {("velocity", "accuracy"), ("velocity", "mae"), ("buy_price", "mae"),
                                    ("sell_price", "mae"), ("recommender", "hit_rate")}
    t = ResaleTables(spark, small_tables_dir)
    for rows, label, model in ((models.buy_rows(t), "acquisition_price", "buy_price"),
                               (models.labelled_sales(t), "final_sale_price", "sell_price")):
        usual = rows.filter("split = 'train'").agg(F.median(label)).first()[0]
        assert got[model, "mae"] < rows.filter("split = 'test'").agg(F.avg(F.abs(F.col(label) - usual))).first()[0]
    # The hit rate is a percentage, the other shares are fractions.
    assert all(0 <= v <= (100 if metric == "hit_rate" else 1) for (_, metric), v in got.items() if metric != "mae")


def test_training_saves_every_artifact(spark, small_tables_dir, shared):
    out = work_dir(spark, "t-trained")
    rows = {r["artifact"]: r for r in models.train_all_models(spark, small_tables_dir, out).collect()}
    assert set(rows) == {"buy_price", "sell_price", "velocity", "demand_params", "recommender_state",
                         "discontinuation_alerts", "sales_holdout"}
    for name in ("demand_params", "discontinuation_alerts", "sales_holdout"):
        assert spark.read.parquet(rows[name]["path"]).count() == rows[name]["size"]
    assert models.QuantileModel.load(spark, rows["sell_price"]["path"]).names


def test_a_quote_uses_only_sales_before_its_day(spark, small_tables_dir, trained):
    t = ResaleTables(spark, small_tables_dir)
    day = t.units.filter("acquisition_date between '2026-03-01' and '2026-09-01'").groupBy("acquisition_date").count() \
        .orderBy(F.desc("count"), "acquisition_date").first()[0]
    offers = t.units.filter(F.col("acquisition_date") == day).select("unit_id", "product_id", "grade", "acquisition_date")

    def quotes(known):
        sold = features.sold_units(known.units, known.transactions, t.products)
        demand = features.market_demand(offers, known.transactions, date_col="acquisition_date")
        return sorted(map(tuple, models.price_quotes(offers, t, trained, sold, demand, "unit_id").collect()))

    found = quotes(t)
    assert len(found) == offers.count() > 0
    assert found == quotes(t.up_to(day - datetime.timedelta(days=1)))


def test_backtest_quotes_every_phone_bought_in_the_last_year(spark, small_tables_dir, shared):
    t = ResaleTables(spark, small_tables_dir)
    rows = models.backtest_appraisals(spark, small_tables_dir)
    bought = t.units.filter("acquisition_date between '2026-01-01' and '2026-12-31'").join(t.products.filter("product_type = 'Used Phone'"), "product_id", "left_semi")
    assert rows.select("unit_id").exceptAll(bought.select("unit_id")).count() == 0 and rows.count() == bought.count()
    sale = t.transactions.groupBy("unit_id").agg(F.min("transaction_date").alias("day"))
    late = rows.join(t.units.select("unit_id", "acquisition_date"), "unit_id").join(sale, "unit_id", "left")
    assert late.filter(~F.col("actual_days").eqNullSafe(F.datediff("day", "acquisition_date"))).count() == 0
    usual = t.up_to("2025-12-31").units.agg(F.median("acquisition_price")).first()[0]
    error, usual_error = rows.agg(F.avg(F.abs(F.col("buy_median") - F.col("actual_cost"))), F.avg(F.abs(F.col("actual_cost") - usual))).first()
    assert error < usual_error
