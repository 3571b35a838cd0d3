"""Whole-job checks on the small tables: restartable checkout, streams, models, forecasts."""

import datetime as dt
import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from secondlife.plans import ledger, models
from secondlife.session import work_dir
from secondlife.sources.tables import ResaleTables
from secondlife.streaming import daily_sales, ledger as stream_ledger


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _fails_after(calls, function):
    """``function``, which stops the job when called once more than ``calls`` times."""
    left = iter(range(calls))

    def call(*args):
        if next(left, None) is None:
            raise InterruptedError
        return function(*args)
    return call


def test_restarted_checkout_equals_uninterrupted(spark, small_tables_dir, monkeypatch):
    once = work_dir(spark, "t-once")
    whole = ledger.checkout_carts(spark, small_tables_dir, out_dir=once)
    steps = work_dir(spark, "t-steps")
    # Stopped once after the second day's lines are written but not committed, once before anything is.
    for markers in (2, 0):
        with monkeypatch.context() as patch:
            patch.setattr(ledger.fs, "touch", _fails_after(markers, ledger.fs.touch))
            with pytest.raises(InterruptedError):
                ledger.checkout_in_steps(spark, small_tables_dir, out_dir=steps)
    # Stopped once more between two of the final tables: none of them may be visible.
    with monkeypatch.context() as patch:
        patch.setattr(ledger, "write_table", _fails_after(1, ledger.write_table))
        with pytest.raises(InterruptedError):
            ledger.checkout_in_steps(spark, small_tables_dir, out_dir=steps)
    assert ledger.finished_checkout(spark, steps) is None
    report = ledger.checkout_in_steps(spark, small_tables_dir, out_dir=steps)
    final = ledger.finished_checkout(spark, steps)
    assert _same(report, whole)
    for name in ("transactions", "inventory_units", "accessory_inventory"):
        assert _same(spark.read.parquet(f"{final}/{name}.parquet"), spark.read.parquet(f"{once}/{name}.parquet"))
    again = ledger.checkout_in_steps(spark, small_tables_dir, out_dir=steps)
    assert _same(again, whole)


def test_checkout_conserves_stock(spark, small_tables_dir):
    t = ResaleTables(spark, small_tables_dir)
    out = work_dir(spark, "t-conserve")
    report = ledger.checkout_carts(spark, small_tables_dir, out_dir=out)
    after = spark.read.parquet(f"{out}/accessory_inventory.parquet")
    bought = (report.join(t.carts.dropDuplicates(["cart_id"]), "cart_id").filter("error IS NULL")
              .select("store_id", F.explode("accessories").alias("e"))
              .select("store_id", F.col("e.product_id").alias("product_id"), F.col("e.quantity").alias("q")))
    stocked_pairs = t.stock.select("store_id", "product_id").distinct()
    rows_per_pair = t.stock.groupBy("store_id", "product_id").count()
    expected_drop = (bought.join(stocked_pairs, ["store_id", "product_id"]).join(rows_per_pair, ["store_id", "product_id"])
                     .agg(F.sum(F.col("q") * F.col("count"))).first()[0] or 0)
    before = t.stock.agg(F.sum("quantity")).first()[0]
    assert before - after.agg(F.sum("quantity")).first()[0] == expected_drop


def _drop_files(spark, df, source, n, first, last):
    edges = df.approxQuantile("k", [i / n for i in range(1, n)], 0.0)
    bounds = [None] + edges + [None]
    for i in range(first, last):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("k") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("k") <= bounds[i + 1])
        df.filter(cond).drop("k").write.mode("overwrite").parquet(f"{source}/part{i}")


def test_daily_sales_stream_matches_batch_after_restart(spark, small_tables_dir):
    t = ResaleTables(spark, small_tables_dir)
    lines = t.transactions.withColumn("k", F.col("transaction_id"))
    source = work_dir(spark, "t-src")
    state = work_dir(spark, "t-state")
    # Each slice lands in its own sub-folder; the stream reads them with a glob.
    _drop_files(spark, lines, source, 4, 0, 2)
    daily_sales.run_daily_sales_stream(spark, f"{source}/*", state, files_per_batch=1)
    _drop_files(spark, lines, source, 4, 2, 4)
    daily_sales.run_daily_sales_stream(spark, f"{source}/*", state, files_per_batch=1)
    got = daily_sales.current_daily_sales(spark, state)
    want = (t.transactions.groupBy("product_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("final_sale_price").alias("revenue")))
    assert _same(got, want)


def test_intake_stream_matches_batch_rules(spark, small_tables_dir):
    t = ResaleTables(spark, small_tables_dir)
    reqs = t.intake_requests.withColumn("k", F.col("request_id"))
    source = work_dir(spark, "t-src")
    state = work_dir(spark, "t-state")
    _drop_files(spark, reqs, source, 3, 0, 1)
    stream_ledger.run_intake_stream(spark, f"{source}/*", small_tables_dir, state, files_per_batch=1)
    _drop_files(spark, reqs, source, 3, 1, 3)
    stream_ledger.run_intake_stream(spark, f"{source}/*", small_tables_dir, state, files_per_batch=1)
    got = stream_ledger.intake_stream_result(spark, state)
    batch = ledger.intake_units(spark, small_tables_dir)
    assert _same(got.select("request_id", "product_id", "error"), batch.select("request_id", "product_id", "error"))
    start = t.units.agg(F.max("unit_id")).first()[0]
    ids = got.filter("error IS NULL").select("unit_id")
    assert ids.distinct().count() == ids.count() and ids.agg(F.min("unit_id")).first()[0] > start
    assert stream_ledger.added_units(spark, state).count() == ids.count()


def test_buy_price_quantiles_cover_and_beat_median(spark, tables_dir):
    t = ResaleTables(spark, tables_dir)
    scored = models.fit_buy_price(spark, tables_dir).join(t.units.select("unit_id", "acquisition_price"), "unit_id")
    row = scored.agg(*[F.avg((F.col("acquisition_price") <= F.col(c)).cast("double")).alias(c)
                       for c in ("low", "median", "high")],
                     F.avg(F.abs(F.col("acquisition_price") - F.col("median"))).alias("mae"),
                     F.sum((F.col("low") > F.col("median")).cast("int") + (F.col("median") > F.col("high")).cast("int"))
                     .alias("crossed")).first()
    assert abs(row["low"] - 0.2) < 0.05 and abs(row["median"] - 0.5) < 0.05 and abs(row["high"] - 0.8) < 0.05
    assert row["crossed"] == 0
    train = (t.units.join(models.buy_rows(t).select("unit_id", "split"), "unit_id").filter("split = 'train'"))
    med = train.agg(F.median("acquisition_price")).first()[0]
    baseline = scored.agg(F.avg(F.abs(F.col("acquisition_price") - F.lit(med)))).first()[0]
    assert row["mae"] < baseline


def test_velocity_beats_training_median(spark, tables_dir):
    t = ResaleTables(spark, tables_dir)
    from secondlife.models.training import labelled_sales
    labelled = labelled_sales(t)
    scored = models.fit_velocity(spark, tables_dir).join(labelled.select("position", "days_in_stock"), "position")
    med = labelled.filter("split = 'train'").agg(F.median("days_in_stock")).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("days_in_stock") - F.col("predicted_days")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.col("days_in_stock") - F.lit(med)))).first()[0]
    assert mae < base


def test_reloaded_models_predict_the_same(spark, small_tables_dir):
    rows = models.persist_models(spark, small_tables_dir).collect()
    assert {r["model"] for r in rows} == {"buy_price", "sell_price", "velocity", "demand_forecast"}
    assert all(r["rows_scored"] > 0 and r["max_abs_difference"] == 0.0 for r in rows)


def test_explanations_add_up_to_prediction(spark, small_tables_dir):
    from secondlife.models import features as mf, treeshap
    from secondlife.models.quantile import fit_quantile_model
    t = ResaleTables(spark, small_tables_dir)
    rows = models.buy_rows(t)
    model = fit_quantile_model(rows.filter("split = 'train'"), "acquisition_price", "unit_id", max_iter=10)
    offsets = {int(r["leaf"]): r["o_q_median"] for r in model.offsets.collect()}
    trees = treeshap.load_trees(spark, model.centre, "gbt") + treeshap.load_trees(spark, model.offset_tree, "tree", offsets)
    units = mf.with_model_features(t.units, t.products, "acquisition_date")
    sums = treeshap.explain(model.encoding.transform(units), "unit_id", trees, model.names) \
        .groupBy("unit_id").agg(F.sum("contribution").alias("s"))
    pred = model.predict(units).select("unit_id", "q_median")
    worst = sums.join(pred, "unit_id").agg(F.max(F.abs(F.col("s") - F.col("q_median")) / F.abs(F.col("q_median")))).first()[0]
    assert worst < 1e-6


def test_forecast_recovers_planted_weekly_pattern(spark):
    from secondlife.models import forecast
    # A made-up dense series: 400 days, Saturdays sell three times the weekday level.
    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(400):
        d = start + dt.timedelta(days=i)
        rows.append((1, d, 9 if d.weekday() == 5 else 3, 40.0))
    daily = spark.createDataFrame(rows, "product_id long, ds date, y long, cap double")
    products = spark.createDataFrame([(1, start, None)], "product_id long, release_date date, successor_release_date date")
    params = forecast.fit_demand(daily, products)
    out = forecast.forecast_demand(params, 28).collect()
    sat = [r["prediction"] for r in out if r["date"].weekday() == 5]
    other = [r["prediction"] for r in out if r["date"].weekday() != 5]
    assert min(sat) > 1.5 * max(other)
    assert all(r["lower_bound"] <= r["prediction"] <= r["upper_bound"] for r in out)


def test_forecast_follows_counts_under_a_falling_cap(spark):
    from secondlife.models import forecast
    from secondlife.operators.demand import daily_sales
    # Made-up sale lines: 6 a day and 14 on Saturdays on average, with a successor after 300 days.
    start, luck = dt.date(2024, 1, 1), np.random.default_rng(5)
    days = [start + dt.timedelta(days=i) for i in range(400)]
    sales = [int(luck.poisson(14 if d.weekday() == 5 else 6)) for d in days]
    products = spark.createDataFrame([(1, "Phone A", "Used Phone", start, start + dt.timedelta(days=300))],
                                     "product_id long, model_name string, product_type string, release_date date, "
                                     "successor_release_date date")

    def forecast_after(n_days):
        lines = spark.createDataFrame(list(zip(days[:n_days], sales)), "transaction_date date, n int").select(
            F.lit(1).alias("product_id"), "transaction_date", F.explode(F.sequence(F.lit(1), "n")))
        params = forecast.fit_demand(daily_sales(lines, products), products)
        return {r["date"]: r for r in forecast.forecast_demand(params, 90).collect()}

    found = forecast_after(240)
    ahead = [(found[d], n) for d, n in zip(days[240:300], sales[240:300]) if d in found]
    saturdays = [r["prediction"] for r, _ in ahead if r["date"].weekday() == 5]
    others = [r["prediction"] for r, _ in ahead if r["date"].weekday() != 5]
    assert np.mean(saturdays) > 1.5 * np.mean(others)
    assert 0.65 <= np.mean([r["lower_bound"] <= n <= r["upper_bound"] for r, n in ahead]) <= 0.95
    late = sorted(forecast_after(400).values(), key=lambda r: r["date"])
    assert late[-1]["prediction"] < late[0]["prediction"]
    assert late[-1]["upper_bound"] - late[-1]["lower_bound"] < late[0]["upper_bound"] - late[0]["lower_bound"]


def test_checkout_stream_final_state_matches_batch(spark, small_tables_dir):
    t = ResaleTables(spark, small_tables_dir)
    carts = t.carts.withColumn("k", F.col("cart_id"))
    source = work_dir(spark, "t-src")
    state = work_dir(spark, "t-state")
    _drop_files(spark, carts, source, 3, 0, 1)
    stream_ledger.run_checkout_stream(spark, f"{source}/*", small_tables_dir, state, files_per_batch=1)
    _drop_files(spark, carts, source, 3, 1, 3)
    stream_ledger.run_checkout_stream(spark, f"{source}/*", small_tables_dir, state, files_per_batch=1)
    got = stream_ledger.checkout_stream_result(spark, state)
    out = work_dir(spark, "t-batch")
    batch = ledger.checkout_carts(spark, small_tables_dir, out_dir=out)
    assert _same(got.select("cart_id", "lines_written", "error"), batch.select("cart_id", "lines_written", "error"))
    start = t.transactions.agg(F.max("transaction_id")).first()[0]
    ids = got.filter("error IS NULL").select("transaction_id")
    assert ids.distinct().count() == ids.count() and ids.agg(F.min("transaction_id")).first()[0] > start
    tables = {name: spark.read.parquet(f"{state}/current/{name}.parquet")
              for name in ("transactions", "inventory_units", "accessory_inventory")}
    for name in ("inventory_units", "accessory_inventory"):
        assert _same(tables[name], spark.read.parquet(f"{out}/{name}.parquet"))
    drop_ids = ["transaction_id"]
    assert _same(tables["transactions"].drop(*drop_ids),
                 spark.read.parquet(f"{out}/transactions.parquet").drop(*drop_ids))


def test_streamed_appraisals_equal_batch_with_same_models(spark, small_tables_dir):
    from secondlife.models.training import TrainedModels, train_models
    from secondlife.streaming import appraisals
    t = ResaleTables(spark, small_tables_dir)
    path = work_dir(spark, "t-models")
    train_models(t).save(path)
    batch = models.appraise(t.appraisal_requests, t, TrainedModels.load(spark, path)).select(*appraisals.STREAM_COLUMNS)
    reqs = t.appraisal_requests.withColumn("k", F.col("request_id"))
    source = work_dir(spark, "t-src")
    state = work_dir(spark, "t-state")
    _drop_files(spark, reqs, source, 2, 0, 1)
    appraisals.run_appraisal_stream(spark, f"{source}/*", small_tables_dir, path, state, files_per_batch=1)
    _drop_files(spark, reqs, source, 2, 1, 2)
    appraisals.run_appraisal_stream(spark, f"{source}/*", small_tables_dir, path, state, files_per_batch=1)
    got = appraisals.appraisal_stream_result(spark, state)
    assert got.count() == t.appraisal_requests.select("request_id").distinct().count()
    assert _same(got, batch)
