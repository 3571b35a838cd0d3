"""Allocation, sell-through, price rule, demand levels and the nightly close, worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from secondlife.models.demand_levels import demand_levels, steady_periods
from secondlife.models.price_rule import purchase_sums, solve_price_rule
from secondlife.operators import allocation, sell_through
from secondlife.plans import ledger
from secondlife.session import work_dir
from secondlife.sources import fs
from tests.rows import day, phone, table


def cart(n, unit, wanted=(), store=1, minute=0):
    return {"cart_id": n, "store_id": store, "phone": None if unit is None else (unit, None),
            "accessories": [(product, None, quantity) for product, quantity in wanted],
            "submitted_at": dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)}


def test_first_carts_get_the_stock(spark):
    carts = table(spark, "carts", [cart(1, 11, [(7, 3)], minute=2), cart(2, 12, [(7, 2), (7, 1), (7, -4), (None, 1)], minute=3),
                                   cart(3, 13, [(7, 1)], minute=3), cart(4, 11, [(7, 9)], minute=5), cart(5, 14, store=0),
                                   cart(6, None, [(7, 1)]), cart(7, 99)])
    units = table(spark, "inventory_units", [{"unit_id": u, "status": "In Stock"} for u in (11, 12, 13, 14)])
    stock = table(spark, "accessory_inventory", [{"store_id": 1, "product_id": 7, "quantity": q} for q in (4, 1)])
    phones = allocation.phone_shares(carts, units)
    served = phones.filter("allocated = 1").select("cart_id")
    found = allocation.allocate_stock(phones, allocation.accessory_shares(carts, served, stock)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "accessory", 7, 3, 3), (1, "phone", 11, 1, 1), (2, "accessory", 7, 3, 2), (2, "phone", 12, 1, 1), (3, "accessory", 7, 1, 0),
        (3, "phone", 13, 1, 1), (4, "accessory", 7, 9, 0), (4, "phone", 11, 1, 0), (5, "phone", 14, 1, 0), (6, "accessory", 7, 1, 0),
        (7, "phone", 99, 1, 0)]


def test_unsold_units_count_as_at_risk(spark):
    units = table(spark, "inventory_units", [
        {"unit_id": 1, "product_id": 1, "grade": "A", "acquisition_date": day(0), "status": "Sold"},
        {"unit_id": 2, "product_id": 1, "grade": "A", "acquisition_date": day(12), "status": "In Stock"},
        {"unit_id": 3, "product_id": 1, "grade": "A", "acquisition_date": day(0), "status": "Sold"},
        {"unit_id": 4, "product_id": 1, "grade": "A", "acquisition_date": day(0), "status": "Sold"},
        {"unit_id": 5, "product_id": 1, "grade": "A", "acquisition_date": day(9), "status": "Sold"}])
    lines = table(spark, "transactions", [{"unit_id": u, "transaction_date": day(d)} for u, d in ((1, 5), (1, 9), (3, 10), (5, 8))])
    found = sell_through.sell_through_curves(sell_through.days_until_sale(units, lines, day(20))).collect()
    assert [tuple(r)[2:5] for r in sorted(found)] == [(5, 3, 1), (10, 1, 1)]
    assert [r["unsold_share"] for r in sorted(found)] == pytest.approx([2 / 3, 0])


def _sums(spark, rows):
    """Purchases as (grade, age in days, successor is out, price over list price)."""
    units, products = [], []
    for n, (grade, age, late, worth) in enumerate(rows):
        products.append(phone(n, f"P{n}", msrp=9_000_000, release=day(0), successor=day(age - 1) if late else None))
        units.append({"unit_id": n, "product_id": n, "grade": grade, "acquisition_date": day(age), "acquisition_price": 9_000_000 * worth})
    return purchase_sums(table(spark, "inventory_units", units), table(spark, "products", products)).collect()


def test_price_rule_is_found_again(spark):
    grades = {"A": 0.846, "B": 0.702, "C": 0.585, "D": 0.36}
    rows = [(g, age, late, worth * 0.9998 ** age * (0.8 if late else 1))
            for g, worth in grades.items() for age, late in ((3, False), (400, False), (500, True), (900, True))]
    found = solve_price_rule(_sums(spark, rows))
    assert found == pytest.approx({f"grade_{g}": w for g, w in grades.items()} | {"daily_decay_rate": 0.0002, "successor_release_drop": 0.8}, rel=1e-5)


def test_open_parameters_are_null(spark):
    found = solve_price_rule(_sums(spark, [("A", 0, False, 0.8), ("B", 10, False, 0.7), ("C", 0, False, 0.5), ("C", 0, False, 0.5)]))
    assert found == {"grade_A": pytest.approx(0.8), "grade_B": None, "grade_C": pytest.approx(0.5), "grade_D": None,
                     "daily_decay_rate": None, "successor_release_drop": None}
    assert set(solve_price_rule([]).values()) == {None}


def test_periods_equal_trying_every_cut():
    luck = np.random.default_rng(3)
    for trial in range(60):
        n = int(luck.integers(1, 14))
        counts = luck.poisson(np.where(np.arange(n) < n // 2, 0.4, 4)) if trial % 2 else np.full(n, trial % 3)
        tried = []
        for cuts in range(n):
            for inner in combinations(range(1, n), cuts):
                edges = [0, *inner, n]
                if min(np.diff(edges)) >= 3:
                    units = [counts[a:b].sum() for a, b in zip(edges, edges[1:])]
                    value = sum((s * math.log(s / d) if s else 0) - math.log(n) for s, d in zip(units, np.diff(edges)))
                    tried.append((-round(value, 9), len(edges), edges[:-1]))
        assert steady_periods(counts, 3) == (min(tried)[2] if tried else [])


def test_a_model_that_stopped_selling(spark):
    daily = spark.createDataFrame([(1, day(n), 1) for n in range(100)] + [(2, day(180), 50)], "product_id long, ds date, y long")
    found = sorted(map(tuple, demand_levels(daily, day(199)).collect()))
    assert found == [(1, day(0), day(99), 100, 1.0), (1, day(100), day(199), 0, 0.0)]


def test_a_stopped_close_resumes_and_publishes_once(spark, small_tables_dir, monkeypatch):
    out = work_dir(spark, "test-close")
    with monkeypatch.context() as broken:
        def stop(*_):
            raise RuntimeError("stopped")
        broken.setattr(ledger.recommend, "discontinuation_alerts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ledger.close_business_day(spark, small_tables_dir, out_dir=out)
    assert ledger.closed_day(spark, out) is None
    first = sorted(ledger.close_business_day(spark, small_tables_dir, out_dir=out).collect())
    assert first == sorted(ledger.close_business_day(spark, small_tables_dir, out_dir=out).collect())
    assert first == sorted(ledger.close_business_day(spark, small_tables_dir).collect())
    assert all(r["closing_units"] == r["opening_units"] + r["taken_in"] - r["sold_units"] for r in first)
    tables = fs.names(spark, ledger.closed_day(spark, out))
    assert {f"{name}.parquet" for name in ("inventory_units", "transactions", "accessory_inventory", "rejected_intake_requests",
                                           "rejected_carts", "markdown_prices", "discontinuation_alerts")} <= set(tables)
    sold = spark.read.parquet(f"{ledger.closed_day(spark, out)}/inventory_units.parquet")
    assert sold.groupBy("unit_id").count().filter(F.col("count") > 1).count() == 0
