"""Worked examples of the business rules, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from secondlife.functions import dates, labels, names, policy
from secondlife.models.features import CATEGORICAL, NUMERIC, encode_long
from secondlife.operators import catalog, demand, evaluation, features, grade_history, ledger, recommend, valuation
from secondlife.plans.quality import top_impacts
from tests.rows import accessory, day, phone, table


def test_base_model_pattern(spark):
    df = spark.createDataFrame([(n,) for n in ["Aurel 13 Pro Max 1TB", "Aurel 12 Mini Case", "Charger", "Aurel 123",
                                                "aurel 12", "Aurel  12", "Veltra 9 Plus Édition"]], "n string")
    got = [r[0] for r in df.select(names.base_model(F.col("n"))).collect()]
    assert got == ["Aurel 13 Pro", "Aurel 12 Mini", None, "Aurel 12", None, None, "Veltra 9 Plus"]


def test_compatibility_rules_odd_texts(spark):
    rules = ['{"type": "universal"}', "{'form_factor': 'x'}", '["usb-c"]', "null", "universal", "", None,
             '{"form_factor": }', '{"Form_Factor": "a", "connector": "usb-c", "min_tier": 15}']
    products = table(spark, "products", [accessory(i + 1, f"a{i}", r) for i, r in enumerate(rules)])
    got = {r["product_id"]: r for r in catalog.compatibility_rules(products).collect()}
    assert got[1]["rule_type"] == "universal" and got[1]["has_rule"]
    assert got[2]["form_factor"] == "x"
    assert [got[i]["has_rule"] for i in (3, 4, 5, 6, 7, 8)] == [False] * 6
    assert got[9]["form_factor"] is None and got[9]["connector"] == "usb-c" and got[9]["min_tier"] == 15.0


def test_compatibility_edges_any_condition_once(spark):
    products = table(spark, "products", [
        phone(1, "Aurel 12", tier=12.0, ff="f1", connector="usb-c"),
        phone(2, "Aurel 14", tier=14.5, ff="f2", connector="pin"),
        accessory(10, "Universal", '{"type": "universal"}'),
        accessory(11, "Case f1", '{"form_factor": "f1"}'),
        accessory(12, "Cable", '{"connector": "usb-c", "min_tier": 14.0}'),
        accessory(13, "Bad", '{"form_factor": }'),
    ])
    got = sorted(tuple(r) for r in catalog.build_compatibility(products).collect())
    assert got == [(1, 10), (1, 11), (1, 12), (2, 10), (2, 12)]


def test_date_features_successor_rules(spark):
    products = table(spark, "products", [phone(1, "A 1", release=day(0), successor=day(110)), phone(2, "A 2")])
    units = table(spark, "inventory_units", [
        {"unit_id": 1, "product_id": 1, "store_id": 1, "acquisition_date": day(100), "grade": "A", "status": "Sold"},
        {"unit_id": 2, "product_id": 2, "store_id": 1, "acquisition_date": day(100), "grade": "A", "status": "Sold"}])
    got = {r["unit_id"]: r for r in features.date_features(units, products).collect()}
    assert (got[1]["days_since_successor_release"], got[1]["has_successor"]) == (-10, 1)
    assert (got[2]["days_since_successor_release"], got[2]["has_successor"]) == (0, 0)


def test_market_demand_window_excludes_probe_day(spark):
    tx = table(spark, "transactions", [{"transaction_id": i, "product_id": 1, "store_id": 1, "transaction_date": day(d)}
                                       for i, d in enumerate([2, 3, 9, 9, 10])])
    probes = spark.createDataFrame([(1, day(d)) for d in (2, 10, 12, 30)], "product_id long, probe_date date")
    got = {r["probe_date"]: r["market_demand_7d"] for r in features.market_demand(probes, tx).collect()}
    assert [got[day(d)] for d in (2, 10, 12, 30)] == [0, 3, 3, 0]


def _sold_example(spark):
    rows = [(1, 1, day(0), 10), (2, 2, day(89), 20), (3, 3, day(89), 30), (4, 4, day(90), 40)]
    return spark.createDataFrame([(1, "A", u, t, d, s) for u, t, d, s in rows],
                                 "product_id long, grade string, unit_id long, transaction_id long, "
                                 "transaction_date date, days_in_stock int")


def test_rolling_lag_latest_grade_history(spark):
    sold = _sold_example(spark)
    rolling = sorted(grade_history.rolling_grade_history(sold).collect(), key=lambda r: r["seq"])
    assert [r["sales_last_90d"] for r in rolling] == [1, 2, 3, 3]
    assert [r["avg_days_last_90d"] for r in rolling] == [10, 15, 20, 30]
    lagged = sorted(grade_history.lag_grade_history(sold).collect(), key=lambda r: r["seq"])
    assert [r["grade_specific_sales_last_90d"] for r in lagged] == [None, 1, 2, 3]
    latest = grade_history.latest_grade_history(sold).collect()[0]
    assert (latest["grade_specific_sales_last_90d"], latest["grade_specific_avg_days_last_90d"]) == (3, 20.0)


def test_attach_grade_history_as_of_is_strictly_before(spark):
    sold = _sold_example(spark)
    units = spark.createDataFrame([(10, 1, "A", day(89)), (11, 1, "A", day(90)), (12, 1, "A", day(0)), (13, 2, "A", day(5))],
                                  "unit_id long, product_id long, grade string, acquisition_date date")
    got = {r["unit_id"]: (r[1], r[2]) for r in grade_history.attach_grade_history(units, sold).collect()}
    assert got[10] == (1, 10.0)       # last sale before day 89 is day 0
    assert got[11] == (3, 20.0)       # end of day 89: three sales in (0, 89]
    assert got[12] == (0, 0.0) and got[13] == (0, 0.0)


def test_median_and_movers(spark):
    sold = spark.createDataFrame([(i, i, day(0), d) for i, d in enumerate([-5, 1, 2, 3, 10, None])],
                                 "unit_id long, transaction_id long, transaction_date date, days_in_stock int")
    assert features.median_days_in_stock(sold).collect()[0][0] == 2.5
    got = [r["mover_category"] for r in sorted(features.label_movers(sold).collect(), key=lambda r: r["unit_id"])]
    assert got == ["Prime Inventory"] * 3 + ["Aging Inventory"] * 3


def test_median_even_odd_and_empty(spark):
    one = spark.createDataFrame([(v,) for v in [4, 1, 7]], "d int")
    assert features.exact_median(one, "d").collect()[0][0] == 4.0
    empty = spark.createDataFrame([], "d int")
    assert features.exact_median(empty, "d").collect()[0][0] is None


def test_velocity_label_half_even(spark):
    df = spark.createDataFrame([(1, 90.5), (2, 90.6)], "unit_id long, p double")
    got = {r["unit_id"]: (r["predicted_days"], r["velocity_label"]) for r in valuation.velocity_labels(df, "p").collect()}
    assert got == {1: (90, "Prime Inventory"), 2: (91, "Aging Inventory")}


def test_profit_targets(spark):
    df = spark.createDataFrame([(1, 400.0, 450.0, 500.0, Decimal("450.00")), (2, 400.0, 450.0, 500.0, Decimal("450.01"))],
                               "unit_id long, sell_low double, sell_median double, sell_high double, buy_median decimal(12,2)")
    got = {r["unit_id"]: r for r in valuation.profit_targets(df, 50).collect()}
    assert [float(got[1][c]) for c in ("target_low", "target_median", "target_high")] == [350, 400, 450]
    assert got[1]["market_alert"] is False and got[2]["market_alert"] is True


def test_lifecycle_cap(spark):
    df = spark.createDataFrame([(a,) for a in (0, 365, 366, 547)], "age int")
    out = df.select(dates.lifecycle_cap(F.date_add(F.lit(day(0)), F.col("age")), F.lit(day(0)),
                                        F.lit(day(365)), F.lit(6.0))).collect()
    assert [round(r[0], 5) for r in out] == [6.0, 3.0, 2.98356, 0.01]


def test_score_accessories_example(spark):
    products = table(spark, "products", [phone(1, "Aurel 12"), accessory(10, "x"), accessory(11, "y"), accessory(12, "z")])
    edges = spark.createDataFrame([(1, 10), (1, 11), (1, 12)], "phone_product_id long, accessory_product_id long")
    pop = spark.createDataFrame([(10, 100), (11, 50)], "product_id long, popularity long")
    co = spark.createDataFrame([("Aurel 12", 10, 2), ("Aurel 12", 11, 10)],
                               "phone_base_model string, accessory_product_id long, count long")
    got = {r["accessory_product_id"]: round(r["score"], 6)
           for r in recommend.score_accessories(edges, products, pop, co).collect()}
    assert got == {10: 0.36, 11: 0.9, 12: 0.0}


def test_in_stock_pool_never_promotes_rank_six(spark):
    products = table(spark, "products", [phone(1, "Aurel 12")] + [accessory(10 + r, f"a{r}") for r in range(1, 7)])
    pool = spark.createDataFrame([(1, r, 10 + r, 1.0 - r / 10) for r in range(1, 7)],
                                 "phone_product_id long, rank int, accessory_product_id long, score double")
    pool5 = pool.filter("rank <= 5")
    stock = table(spark, "accessory_inventory", [{"store_id": 1, "product_id": 10 + r, "quantity": 1} for r in (2, 5, 6)])
    reqs = table(spark, "recommendation_requests", [{"request_id": 1, "phone_model_name": "Aurel 12", "store_id": 1}])
    got = sorted((r["rank"], r["product_id"]) for r in recommend.recommend_in_stock(reqs, products, pool5, stock).collect())
    assert got == [(1, 12), (2, 15)]


def test_co_purchase_first_phone_only(spark):
    products = table(spark, "products", [phone(1, "Aurel 12"), phone(2, "Veltra 9"), accessory(10, "case")])
    tx = table(spark, "transactions", [
        {"transaction_id": 1, "unit_id": 5, "product_id": 1, "store_id": 1, "transaction_date": day(1)},
        {"transaction_id": 1, "unit_id": 7, "product_id": 2, "store_id": 1, "transaction_date": day(1)},
        {"transaction_id": 1, "product_id": 10, "store_id": 1, "transaction_date": day(1)},
        {"transaction_id": 1, "product_id": 10, "store_id": 1, "transaction_date": day(1)}])
    got = [tuple(r) for r in recommend.co_purchase_counts(tx, products).collect()]
    assert got == [("Aurel 12", 10, 2)]


def test_discontinuation_threshold(spark):
    products = table(spark, "products", [phone(1, "P1"), phone(2, "P2"), phone(3, "P3")]
                     + [accessory(10 + i, f"a{i}") for i in range(4)])
    edges = spark.createDataFrame([(1, 10), (2, 11), (3, 12)], "phone_product_id long, accessory_product_id long")
    tx = table(spark, "transactions", [{"transaction_id": 100 + i, "product_id": p, "store_id": 1,
                                        "transaction_date": dt.date(2026, 12, 20)}
                                       for p, n in ((2, 9), (3, 10)) for i in range(n)])
    stock = table(spark, "accessory_inventory", [{"store_id": 1, "product_id": 10 + i, "quantity": 3} for i in range(4)])
    got = sorted((r["product_id"], r["compatible_phone_sales"])
                 for r in recommend.discontinuation_alerts(products, tx, edges, stock, "2026-12-31").collect())
    assert got == [(10, 0), (11, 9)]


def test_chronological_split_seven_rows(spark):
    sold = spark.createDataFrame([(i, i, day(i % 3)) for i in range(7)], "unit_id long, transaction_id long, transaction_date date")
    got = features.chronological_split(sold).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 5, "test": 2}


def test_valuation_policy_examples(spark):
    df = spark.createDataFrame([(365,), (366,)], "age int").select(
        policy.book_value(F.lit(Decimal("1000.00")), F.lit(day(0)), F.lit(day(365)), F.lit("B"),
                          F.date_add(F.lit(day(0)), F.col("age"))).alias("v"))
    assert [float(r[0]) for r in df.collect()] == [652.58, 521.96]
    t = F.lit(0.5)
    row = spark.range(1).select(
        policy.max_margin(t, F.lit("B")).alias("mb"), policy.max_margin(t, F.lit("D")).alias("md"),
        policy.markdown_unit_price(F.lit(Decimal("1000")), F.lit(Decimal("500")), policy.max_margin(t, F.lit("B")),
                                   F.lit(40)).alias("pb"),
        policy.markdown_unit_price(F.lit(Decimal("1000")), F.lit(Decimal("500")), policy.max_margin(t, F.lit("D")),
                                   F.lit(40)).alias("pd"),
        policy.expected_days(t, F.lit("B")).alias("e")).collect()[0]
    assert round(row["mb"], 6) == 1.073 and round(row["md"], 6) == 0.585
    assert float(row["pb"]) == 526.5 and float(row["pd"]) == 450.0
    assert int(row["e"]) == 147


def test_checkout_lines_and_negative_stock(spark):
    units = table(spark, "inventory_units", [{"unit_id": 5, "product_id": 1, "store_id": 1, "acquisition_date": day(0),
                                              "grade": "A", "status": "In Stock"}])
    tx = table(spark, "transactions", [{"transaction_id": 41, "product_id": 1, "store_id": 1, "transaction_date": day(0)}])
    carts = table(spark, "carts", [
        {"cart_id": 1, "store_id": 1, "phone": (5, Decimal("300.00")), "accessories": [(10, Decimal("20.00"), 3)],
         "submitted_at": dt.datetime(2026, 12, 1)},
        {"cart_id": 2, "store_id": None, "phone": (5, Decimal("1.00")), "accessories": [],
         "submitted_at": dt.datetime(2026, 12, 1)},
        {"cart_id": 3, "store_id": 1, "phone": (99, Decimal("1.00")), "accessories": [],
         "submitted_at": dt.datetime(2026, 12, 1)}])
    stock = table(spark, "accessory_inventory", [{"store_id": 1, "product_id": 10, "quantity": 2}])
    report = ledger.cart_report(carts, units, tx)
    got = {r["cart_id"]: (r["transaction_id"], r["lines_written"], r["error"]) for r in report.collect()}
    assert got == {1: (42, 2, None), 2: (None, 0, "missing phone or store"), 3: (None, 0, "unknown unit")}
    lines = ledger.cart_lines(report, "2026-12-31").collect()
    assert sorted((r["line_no"], r["unit_id"], r["product_id"]) for r in lines) == [(1, 5, 1), (2, None, 10)]
    assert ledger.decrement_stock(stock, report).collect()[0]["quantity"] == -1
    assert ledger.mark_units_sold(units, report).collect()[0]["status"] == "Sold"


def test_intake_rules(spark):
    products = table(spark, "products", [phone(3, "Aurel 12"), phone(2, "Aurel 12"), phone(4, "Veltra 9")])
    units = table(spark, "inventory_units", [{"unit_id": 10, "product_id": 2, "store_id": 1, "acquisition_date": day(0),
                                              "grade": "A", "status": "Sold"}])
    reqs = table(spark, "intake_requests", [
        {"request_id": 1, "model_name": "Aurel 12", "grade": "B", "store_id": 1, "acquisition_price": 100},
        {"request_id": 1, "model_name": "Aurel 12", "grade": "B", "store_id": 1, "acquisition_price": 100},
        {"request_id": 2, "model_name": "aurel 12", "grade": "B", "store_id": 1, "acquisition_price": 100},
        {"request_id": 3, "model_name": "Veltra 9", "grade": "", "store_id": 1, "acquisition_price": 100},
        {"request_id": 4, "model_name": "Veltra 9", "grade": "C", "store_id": 0, "acquisition_price": 100},
        {"request_id": 5, "model_name": "Veltra 9", "grade": "C", "store_id": 7, "acquisition_price": 90}])
    got = {r["request_id"]: (r["unit_id"], r["product_id"], r["error"])
           for r in ledger.intake_report(reqs, products, units).collect()}
    assert got == {1: (11, 2, None), 2: (None, None, "unknown model"), 3: (None, None, "missing field"),
                   4: (None, None, "missing field"), 5: (12, 4, None)}


def test_forecast_total_clips_after_sum(spark):
    df = spark.createDataFrame([(1, -2.0), (1, 3.5), (2, -2.0), (2, 1.0)], "product_id long, prediction double")
    assert {r[0]: r[1] for r in demand.forecast_total(df).collect()} == {1: 2, 2: 0}


def test_classification_report_example(spark):
    df = spark.createDataFrame([("P", "P"), ("P", "P"), ("A", "P"), ("A", "P")], "y string, p string")
    got = {r["label"]: r for r in evaluation.classification_report(df, "y", "p", classes=("A", "P")).collect()}
    assert (got["P"]["precision"], got["P"]["recall"], round(got["P"]["f1"], 6)) == (0.5, 1.0, round(2 / 3, 6))
    assert (got["A"]["precision"], got["A"]["recall"], got["A"]["f1"]) == (0.0, 0.0, 0.0)
    assert got["accuracy"]["f1"] == 0.5 and got["accuracy"]["support"] == 4


def test_hit_rate_leaves_out_unrecommended(spark):
    products = table(spark, "products", [phone(1, "Aurel 12"), phone(2, "Aurel 12"), phone(3, "Veltra 9"),
                                         accessory(10, "a"), accessory(11, "b")])
    baskets = spark.createDataFrame([(1, 1, [10]), (2, 2, [11]), (3, 3, [10])],
                                    "transaction_id long, first_phone_product_id long, accessory_ids array<long>")
    top = spark.createDataFrame([(1, 1, 10, 1.0)], "phone_product_id long, rank int, accessory_product_id long, score double")
    row = recommend.recommender_hit_rate(baskets, products, top).collect()[0]
    assert (row["baskets_evaluated"], row["hits"], row["hit_rate"]) == (2, 1, 50.0)


def test_text_dates_are_parsed_or_null(spark):
    rows = spark.createDataFrame([("2025-01-02", "x", "2025-02-30"), ("n/a", "y", None), ("2024-02-29", "2024-01-01", "")],
                                 "transaction_date string, note string, release_date string")
    got = [tuple(r) for r in dates.coerce_dates(rows).collect()]
    assert got == [(day(1), "x", None), (None, "y", None), (dt.date(2024, 2, 29), "2024-01-01", None)]


def test_encoding_has_a_slot_per_fitted_category(spark):
    def features(unit, grade, storage):
        return (unit, *[grade if c == "grade" else "NULL" for c in CATEGORICAL],
                *[storage if c == "storage_gb" else 0.0 for c in NUMERIC])
    schema = ", ".join(["unit_id long", *[f"cat_{c} string" for c in CATEGORICAL], *[f"num_{c} double" for c in NUMERIC]])
    fitted = spark.createDataFrame([features(1, "A", 64.0)], schema)
    rows = spark.createDataFrame([features(1, "A", 64.0), features(2, "B", 0.0)], schema)
    nulls = {f"{c}=NULL" for c in CATEGORICAL if c != "grade"}

    def encoded(**other):
        return {(r["unit_id"], r["feature"]): r["value"] for r in encode_long(rows, **other).collect()}
    want = {(u, n): 1.0 for u in (1, 2) for n in nulls} | {(1, "grade=A"): 1.0, (1, "storage_gb"): 64.0}
    assert encoded(fit_rows=fitted) == want
    assert encoded() == want | {(2, "grade=B"): 1.0}


def test_largest_impacts_by_size_then_name(spark):
    rows = spark.createDataFrame([(1, "b_x", -3.0), (1, "a", 3.0), (1, "zero", 0.0), (1, "c", 5.125), (1, "d", 1.0)],
                                 "unit_id long, feature string, value double")
    got = [(r["rank"], r["feature_name"], r["impact"]) for r in top_impacts(rows, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5.13), (2, "a", 3.0), (3, "b x", -3.0)]
