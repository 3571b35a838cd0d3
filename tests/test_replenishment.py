"""Stock transfers and forecast errors worked out by hand.  All rows are made up for the tests."""

import random

from secondlife.operators.demand import forecast_errors
from secondlife.operators.replenishment import stock_and_sales, transfers
from secondlife.sources.tables import ResaleTables
from secondlife.plans import forecast
from secondlife.sources.sinks import write_table
from secondlife.session import work_dir
from tests.rows import accessory, day, phone, table


def test_spare_units_go_to_lacking_stores_in_order(spark):
    balance = spark.createDataFrame([(1, 7, 3, 0), (2, 7, 5, 1), (5, 7, 0, 5), (6, 7, -2, 7), (1, 8, 9, 0), (2, 9, 0, 4), (1, 10, 2, 2)],
                                    "store_id long, product_id long, stock long, sold long")
    assert sorted(map(tuple, transfers(balance).collect())) == [(7, 1, 5, 3), (7, 2, 5, 2), (7, 2, 6, 2)]


def test_transfers_equal_moving_units_one_by_one(spark):
    luck = random.Random(1)
    rows = [(store, product, luck.randint(-3, 12), luck.randint(0, 12)) for product in range(20) for store in range(luck.randint(1, 30))]
    expected = {}
    for product in range(20):
        own = sorted(r for r in rows if r[1] == product)
        spare = [store for store, _, stock, sold in own for _ in range(stock - sold)]
        lack = [store for store, _, stock, sold in own for _ in range(sold - stock)]
        for giver, taker in zip(spare, lack):
            expected[product, giver, taker] = expected.get((product, giver, taker), 0) + 1
    found = transfers(spark.createDataFrame(rows, "store_id long, product_id long, stock long, sold long")).collect()
    assert {tuple(r)[:3]: r["quantity"] for r in found} == expected and len(found) == len(expected)


def test_only_recent_sales_of_physical_stores_count(spark):
    stock = table(spark, "accessory_inventory", [{"store_id": 1, "product_id": 1, "quantity": 4}, {"store_id": 1, "product_id": 1, "quantity": -1},
                                                 {"store_id": 3, "product_id": 1, "quantity": 9}])
    lines = [{"product_id": 1, "store_id": s, "transaction_date": day(d)} for s, d in ((1, 100), (1, 100), (1, 71), (1, 70), (1, 101), (2, 99), (3, 99))]
    stores = table(spark, "stores", [{"store_id": 1, "location_type": "Physical Store"}, {"store_id": 2, "location_type": "Physical Store"},
                                     {"store_id": 3, "location_type": "Online"}])
    found = stock_and_sales(stock, table(spark, "transactions", lines), table(spark, "products", [accessory(1, "case")]), stores, str(day(100)))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 3), (2, 1, 0, 1)]


def test_forecast_errors_by_hand(spark):
    daily = spark.createDataFrame([(1, 2, 1.0, 0.0, 2.0), (1, 0, 1.0, 0.5, 2.0), (2, 0, -1.0, -2.0, 0.0)],
                                  "product_id long, actual long, prediction double, lower_bound double, upper_bound double")
    assert sorted(map(tuple, forecast_errors(daily).collect())) == [(1, 2, 2.0, 1.0, 0.5), (2, 0, 0.0, 1.0, 1.0)]


def test_sales_after_the_cutoff_do_not_change_the_forecast(spark):
    products = [phone(1, "Old", release=day(0)), phone(2, "New", release=day(0))]
    early = [{"transaction_id": n, "product_id": 1, "store_id": 1, "transaction_date": day(n % 60)} for n in range(120)]
    late = [{"transaction_id": 500 + n, "product_id": 1 + n % 2, "store_id": 1, "transaction_date": day(62 + n % 5)} for n in range(60)]
    results = []
    for lines in (early, early + late):
        folder = work_dir(spark, "test-backtest")
        write_table(table(spark, "products", products), folder, "products")
        write_table(table(spark, "transactions", lines), folder, "transactions")
        assert ResaleTables(spark, folder).transactions.count() == len(lines)
        results.append(forecast.backtest_demand_forecast(spark, folder, as_of=str(day(69)), periods=10).collect())
    (without,), (after,) = results
    assert (without["product_id"], without["actual_units"], after["actual_units"]) == (1, 0, 30)
    assert without["forecast_units"] == after["forecast_units"] > 0 and after["mae"] != without["mae"]
