"""Profit sums and strict checkout worked out by hand.  All rows are made up for the tests."""

import datetime as dt

from secondlife.plans import ledger
from secondlife.session import work_dir
from secondlife.sources.sinks import write_tables
from tests.rows import accessory, day, money, phone, table

STORES = [{"store_id": 1, "store_name": "North", "location_type": "Physical Store"}, {"store_id": 2, "store_name": "South", "location_type": "Physical Store"}]
PRODUCTS = [phone(1, "Phone"), accessory(2, "Case", msrp=8)]
UNITS = [{"unit_id": n, "product_id": 1, "store_id": 1, "acquisition_date": day(0), "grade": "A", "acquisition_price": 100, "status": status}
         for n, status in ((10, "Sold"), (11, "Sold"), (12, "In Stock"), (13, "In Stock"))]


def folder_of(spark, **tables):
    folder = work_dir(spark, "test-tables")
    write_tables({name: table(spark, name, rows) for name, rows in tables.items()}, folder)
    return folder


def test_strict_checkout_sells_each_phone_once(spark):
    def cart(cart_id, unit_id, quantity=0):
        bought = [(2, money(12), quantity)] if quantity else []
        return {"cart_id": cart_id, "store_id": 1, "phone": (unit_id, money(150)), "accessories": bought}

    carts = [cart(3, 12, 9), cart(1, 99), cart(2, 12, 4), cart(4, 10), cart(5, 13), cart(5, 13)]
    folder = folder_of(spark, stores=STORES, products=PRODUCTS, inventory_units=UNITS, carts=carts,
                       transactions=[{"transaction_id": 70, "unit_id": 10, "product_id": 1, "store_id": 1, "transaction_date": day(1), "final_sale_price": 1}],
                       accessory_inventory=[{"store_id": 1, "product_id": 2, "quantity": 3}])
    out = work_dir(spark, "test-strict")
    strict = ledger.checkout_carts(spark, folder, out_dir=out, strict=True)
    assert sorted(map(tuple, strict.collect())) == [(1, None, 0, "unknown unit"), (2, 71, 2, None), (3, None, 0, "already sold"),
                                                    (4, None, 0, "already sold"), (5, 72, 1, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/oversold.parquet").collect()] == [(1, 2, 1)]
    usual = ledger.checkout_carts(spark, folder)
    assert {r["cart_id"]: r["transaction_id"] for r in usual.collect()} == {1: None, 2: 71, 3: 72, 4: 73, 5: 74}
