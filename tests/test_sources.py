"""Parameterised scans and the JSON export of the history."""

import json
import os

from pyspark.sql import functions as F
from secondlife.session import work_dir
from secondlife.sources.tables import read_query
from tests.rows import accessory, day, table


def test_read_query_with_list_parameter(spark, small_tables_dir):
    df = read_query(spark, small_tables_dir,
                    "SELECT unit_id, status FROM inventory_units WHERE unit_id IN (SELECT explode(:ids))",
                    ["inventory_units"], {"ids": [1, 2, 3, 999999]})
    assert sorted(r["unit_id"] for r in df.collect()) == [1, 2, 3]


def test_ingest_counts_reasons_and_rerun(spark):
    from secondlife.plans import quality
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = work_dir(spark, "t-ingest")
    first = {r["table_name"]: r for r in quality.ingest_resale_tables(spark, odd, out).collect()}
    assert set(first) == {"stores", "products", "inventory_units", "transactions", "accessory_inventory"}
    for r in first.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_quarantined"]
    quarantined = spark.read.parquet(f"{out}/quarantine/transactions.parquet")
    assert quarantined.filter("size(reasons) = 0").count() == 0
    again = {r["table_name"]: r for r in quality.ingest_resale_tables(spark, odd, out).collect()}
    assert again == first
    assert spark.read.parquet(f"{out}/transactions.parquet").count() == first["transactions"]["rows_written"]


def test_lines_without_unit_are_checked_in_many_tasks(spark):
    from secondlife.sources import ingest
    keys = {"products": table(spark, "products", [accessory(1, "Case")]),
            "stores": table(spark, "stores", [{"store_id": 1}]),
            "inventory_units": table(spark, "inventory_units", [{"unit_id": 7}])}
    lines = table(spark, "transactions", [{"transaction_id": n, "product_id": 1, "store_id": 1, "transaction_date": day(0),
                                           "unit_id": {0: 7, 1: 8}.get(n)} for n in range(200)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = ingest._reasons(lines, "transactions", keys).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 200
    assert [r["transaction_id"] for r in rows if "unit_id unknown in inventory_units" in r["reasons"]] == [1]
    assert len({r["task"] for r in rows if r["unit_id"] is None}) > 4


def test_unit_lookup_by_list_pushes_filter_to_scan(spark, small_tables_dir):
    import contextlib
    import io

    from secondlife.plans import quality
    df = quality.lookup_units_by_id(spark, small_tables_dir, [3, 1, 1, 999999])
    assert sorted(r["unit_id"] for r in df.collect()) == [1, 3]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "In(unit_id" in buf.getvalue()
