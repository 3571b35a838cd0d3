"""Model jobs: fit and score the price and velocity models, appraise trade-ins,
price stock, label stores' inventory, and audit model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF
from secondlife.functions import dates, labels
from secondlife.functions.policy import round_money
from secondlife.models import features as mf, forecast
from secondlife.models.quantile import QuantileModel, fit_quantile_model
from secondlife.models.training import (TrainedModels, buy_rows, fit_sell_model, labelled_sales, sell_rows, train_models,
                                        velocity_training_rows, with_price_scale)
from secondlife.models.velocity import VelocityModel, fit_velocity_model, velocity_rows
from secondlife.operators import catalog, evaluation, features as fo, recommend
from secondlife.operators.demand import daily_sales
from secondlife.schemas import IN_STOCK, PHONE, PHYSICAL_STORE
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize, write_table
from secondlife.sources.tables import ResaleTables


def _cents(c):
    """A quoted price: never below zero, rounded half up to cents."""
    return round_money(F.greatest(F.lit(0.0), c))


def fit_buy_price(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit buy-price quantiles on the 80% split, save, and score the 20% test units."""
    t = ResaleTables(spark, tables_dir)
    rows = buy_rows(t)
    model = fit_quantile_model(rows.filter(F.col("split") == "train"), "acquisition_price", "unit_id")
    model.save(f"{out_dir or work_dir(spark, 'models')}/buy_price")
    scored = model.predict(rows.filter(F.col("split") == "test"))
    return scored.select("unit_id", _cents(F.col("q_low")).alias("low"), _cents(F.col("q_median")).alias("median"),
                         _cents(F.col("q_high")).alias("high"))


def fit_sell_price(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit sell-price quantiles on the earliest 80% of sales, save, score the rest."""
    t = ResaleTables(spark, tables_dir)
    labelled = labelled_sales(t)
    model = fit_sell_model(t, labelled.filter(F.col("split") == "train"))
    model.save(f"{out_dir or work_dir(spark, 'models')}/sell_price")
    scored = model.predict(sell_rows(t, labelled.filter(F.col("split") == "test")))
    return scored.select("position", "unit_id", _cents(F.col("q_low")).alias("low_liquidate_price"),
                         _cents(F.col("q_median")).alias("median_fair_market_price"),
                         _cents(F.col("q_high")).alias("high_start_price"))


def fit_velocity(spark: SparkSession, tables_dir: str, algorithm: str = "gbt",
                 out_dir: str | None = None) -> DataFrame:
    """Fit days-in-stock on the earliest 80% of sales, save, score the rest."""
    t = ResaleTables(spark, tables_dir)
    labelled = labelled_sales(t)
    model = fit_velocity_model(velocity_training_rows(t, labelled.filter(F.col("split") == "train"), labelled),
                               algorithm)
    model.save(f"{out_dir or work_dir(spark, 'models')}/velocity")
    scored = model.predict(velocity_training_rows(t, labelled.filter(F.col("split") == "test"), labelled))
    return scored.select("position", "unit_id", F.col("predicted_days").cast("double"))


def _velocity_for_units(t: ResaleTables, model: VelocityModel, units: DataFrame) -> DataFrame:
    sold = fo.sold_units(t.units, t.transactions, t.products)
    rows = velocity_rows(units, t.products, sold, key="unit_id")
    d = labels.predicted_days(F.col("predicted_days"))
    return model.predict(rows).select("unit_id", d.alias("predicted_days"),
                                      labels.velocity_label(d).alias("velocity_label"))


def _trained_velocity(spark: SparkSession, t: ResaleTables) -> VelocityModel:
    """Fit on the training split, save, and return the reloaded model."""
    labelled = labelled_sales(t)
    model = fit_velocity_model(velocity_training_rows(t, labelled.filter(F.col("split") == "train"), labelled))
    path = f"{work_dir(spark, 'models')}/velocity"
    model.save(path)
    return VelocityModel.load(spark, path)


def score_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days and label for every in-stock phone, from the saved velocity model."""
    t = ResaleTables(spark, tables_dir)
    model = _trained_velocity(spark, t)
    in_stock = t.units.filter(F.col("status") == IN_STOCK).join(t.products.select("product_id"), "product_id",
                                                                "left_semi")
    return _velocity_for_units(t, model, in_stock)


def _demand_at(transactions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Sale lines per product in [as_of - days, as_of - 1] (aggregated before any join)."""
    end = dates.as_date(as_of)
    return (transactions.filter((F.col("transaction_date") >= F.date_sub(end, days))
                                & (F.col("transaction_date") <= F.date_sub(end, 1)))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("market_demand_7d")))


def _sell_inputs_at(rows: DataFrame, t: ResaleTables, as_of, demand: DataFrame | None = None) -> DataFrame:
    dated = rows.withColumn("_as_of", dates.as_date(as_of))
    feats = with_price_scale(mf.with_model_features(dated, t.products, "_as_of"), "_as_of")
    demand = demand if demand is not None else _demand_at(t.transactions, as_of)
    return (feats.join(demand, "product_id", "left")
            .withColumn("num_market_demand_7d", F.coalesce(F.col("market_demand_7d").cast("double"), F.lit(0.0))))


def price_inventory_units(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Three selling prices for every unit from the saved sell-price model."""
    t = ResaleTables(spark, tables_dir)
    labelled = labelled_sales(t)
    model = fit_sell_model(t, labelled.filter(F.col("split") == "train"))
    path = f"{work_dir(spark, 'models')}/sell_price"
    model.save(path)
    model = QuantileModel.load(spark, path)
    units = t.units.join(t.products.select("product_id"), "product_id", "left_semi")
    scored = model.predict(_sell_inputs_at(units, t, as_of))
    return scored.select("unit_id", "status", F.col("acquisition_price").alias("cost"),
                         F.datediff(dates.as_date(as_of), F.col("acquisition_date")).alias("days_held"),
                         _cents(F.col("q_low")).alias("low_liquidate_price"),
                         _cents(F.col("q_median")).alias("median_fair_market_price"),
                         _cents(F.col("q_high")).alias("high_start_price"))


def appraisal_lookups(t: ResaleTables, as_of, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The request-independent inputs of an appraisal (sold units for the grade history,
    90-day sales per product and grade, 7-day demand per product); written once under
    ``out_dir`` when given, so a stream of request batches reuses them."""
    found = {"sold": fo.sold_units(t.units, t.transactions, t.products),
             "recent": fo.recent_sales_count(t.units, t.transactions, as_of, 90),
             "demand": _demand_at(t.transactions, as_of)}
    if out_dir is None:
        return found
    from secondlife.sources.sinks import materialize
    return {k: materialize(v, out_dir, k) for k, v in found.items()}


def price_quotes(rows: DataFrame, t: ResaleTables, models: TrainedModels, sold: DataFrame, demand: DataFrame, key: str) -> DataFrame:
    """Buy range, days to sell and sell range of phones (``key, product_id, grade``) offered on their ``acquisition_date``.

    ``sold`` has all sold units; only sales before that date count.  ``demand`` has
    ``market_demand_7d`` per product, or per product and ``acquisition_date``."""
    feats = mf.with_model_features(rows, t.products, "acquisition_date")
    prices = lambda kind: [_cents(F.col(q)).alias(f"{kind}_{n}") for q, n in (("q_low", "low"), ("q_median", "median"), ("q_high", "high"))]
    buy = models.buy.predict(feats).select(key, *prices("buy"))
    offered = rows.join(buy.select(key, F.col("buy_median").alias("acquisition_price")), key)
    days = labels.predicted_days(F.col("predicted_days"))
    vel = (models.velocity.predict(velocity_rows(offered, t.products, sold, key=key))
           .select(key, days.alias("predicted_days"), labels.velocity_label(days).alias("velocity_label")))
    sell_inputs = (with_price_scale(feats, "acquisition_date")
                   .join(demand, [c for c in demand.columns if c != "market_demand_7d"], "left")
                   .withColumn("num_market_demand_7d", F.coalesce(F.col("market_demand_7d").cast("double"), F.lit(0.0))))
    sell = models.sell.predict(sell_inputs).select(key, *prices("sell"))
    return buy.join(vel, key).join(sell, key)


def appraise(requests: DataFrame, t: ResaleTables, models: TrainedModels, as_of=DEFAULT_AS_OF,
             lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Quote every distinct trade-in request in one plan: buy range, velocity, recent sales,
    sell range, profit targets and alert."""
    asof = dates.as_date(as_of)
    lookups = lookups or appraisal_lookups(t, as_of)
    reqs = requests.dropDuplicates(["request_id"])
    phones = catalog.lowest_id_per_name(t.products, PHONE)
    blank = lambda c: F.col(c).isNull() | (F.col(c) == "")
    checked = (reqs.join(phones, "model_name", "left")
               .withColumn("error", F.when(blank("model_name") | blank("grade"), F.lit("missing field"))
                           .when(F.col("product_id").isNull(), F.lit("unknown model"))))
    ok = checked.filter(F.col("error").isNull()).select("request_id", "product_id", "grade", "desired_profit")
    quotes = price_quotes(ok.withColumn("acquisition_date", asof), t, models, lookups["sold"], lookups["demand"], "request_id")
    recent = lookups["recent"]
    profit = F.coalesce(F.col("desired_profit"), F.lit(0).cast("decimal(12,2)"))
    answered = (ok.join(quotes, "request_id").join(recent, ["product_id", "grade"], "left")
                .select("request_id", "buy_low", "buy_median", "buy_high", "predicted_days", "velocity_label",
                        F.coalesce("recent_sales", F.lit(0)).cast("bigint").alias("recent_sales_90d"),
                        "sell_low", "sell_median", "sell_high",
                        (F.col("sell_low") - profit).alias("target_low"),
                        (F.col("sell_median") - profit).alias("target_median"),
                        (F.col("sell_high") - profit).alias("target_high")))
    answered = answered.withColumn("market_alert", F.col("buy_median") > F.col("target_high"))
    return (checked.select("request_id", "error").join(answered, "request_id", "left")
            .select("request_id", "error", "buy_low", "buy_median", "buy_high", "predicted_days", "velocity_label",
                    "recent_sales_90d", "sell_low", "sell_median", "sell_high", "target_low", "target_median",
                    "target_high", "market_alert"))


def trained_and_saved(spark: SparkSession, t: ResaleTables, path: str | None = None) -> tuple[TrainedModels, str]:
    models = train_models(t)
    path = path or f"{work_dir(spark, 'models')}"
    models.save(path)
    return TrainedModels.load(spark, path), path


def appraise_trade_ins(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train and save the models, reload them, and quote every appraisal request."""
    t = ResaleTables(spark, tables_dir)
    models, _ = trained_and_saved(spark, t)
    return appraise(t.appraisal_requests, t, models, as_of)


def backtest_appraisals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Quote every phone bought in the last ``days`` days with models trained on the time before, beside what
    it then cost, sold for and how long it took.

    A quote uses only sales before the phone's own acquisition date and not its own cost.  Rows that
    repeat a unit id are one unit, the one acquired first."""
    t = ResaleTables(spark, tables_dir)
    end = dates.as_date(as_of)
    cutoff = spark.range(1).select(F.date_sub(end, days)).first()[0]
    models, _ = trained_and_saved(spark, t.up_to(cutoff))
    phones = t.products.filter(F.col("product_type") == PHONE).select("product_id")
    bought = (t.units.filter((F.col("acquisition_date") > F.lit(cutoff)) & (F.col("acquisition_date") <= end))
              .join(phones, "product_id", "left_semi").groupBy("unit_id")
              .agg(F.min(F.struct("acquisition_date", "product_id", "grade", "acquisition_price")).alias("first"))
              .select("unit_id", "first.*"))
    offers = bought.drop("acquisition_price")
    sold = fo.sold_units(t.units, t.transactions, t.products)
    demand = fo.market_demand(offers, t.transactions, date_col="acquisition_date")
    quotes = price_quotes(offers, t, models, sold, demand, "unit_id")
    lines = (t.transactions.filter(F.col("transaction_date") <= end).groupBy("unit_id")
             .agg(F.min(F.struct("transaction_date", "transaction_id", F.col("final_sale_price").isNull().alias("unpriced"),
                                 "final_sale_price")).alias("sale")))
    return (bought.join(quotes, "unit_id").join(lines, "unit_id", "left")
            .select("unit_id", "buy_low", "buy_median", "buy_high", "predicted_days", "sell_low", "sell_median", "sell_high",
                    (F.col("buy_median") > F.col("sell_high")).alias("market_alert"), F.col("acquisition_price").alias("actual_cost"),
                    F.datediff("sale.transaction_date", "acquisition_date").alias("actual_days"),
                    F.col("sale.final_sale_price").alias("actual_sale_price")))


def combined_store_inventory(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per physical store: in-stock phones and how many are aging (velocity model),
    in-stock accessory rows and how many are flagged for discontinuation."""
    t = ResaleTables(spark, tables_dir)
    model = _trained_velocity(spark, t)
    stores = t.stores.filter(F.col("location_type") == PHYSICAL_STORE).select("store_id", "store_name")
    in_stock = t.units.filter(F.col("status") == IN_STOCK).join(t.products.select("product_id"), "product_id",
                                                                "left_semi")
    scored = _velocity_for_units(t, model, in_stock).join(in_stock.select("unit_id", "store_id"), "unit_id")
    phones = scored.groupBy("store_id").agg(F.count(F.lit(1)).alias("phone_units"),
                                            F.count(F.when(F.col("velocity_label") == "Aging Inventory", 1))
                                            .alias("aging_phone_units"))
    edges = catalog.build_compatibility(t.products)
    alerts = recommend.discontinuation_alerts(t.products, t.transactions, edges, t.stock, as_of)
    acc = (t.stock.filter(F.col("quantity") > 0).join(t.products.select("product_id"), "product_id", "left_semi")
           .join(alerts.select("product_id", F.lit(1).alias("_flag")), "product_id", "left")
           .groupBy("store_id").agg(F.count(F.lit(1)).alias("accessory_types"),
                                    F.count("_flag").alias("flagged_accessory_types")))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (stores.join(phones, "store_id", "left").join(acc, "store_id", "left")
            .select("store_id", "store_name", z("phone_units"), z("accessory_types"), z("flagged_accessory_types"),
                    z("aging_phone_units")))


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit table: buy/sell/velocity MAE on their holdouts, velocity class report
    at the training-median threshold, and the recommender hit rate."""
    t = ResaleTables(spark, tables_dir)
    models, _ = trained_and_saved(spark, t)
    buy = buy_rows(t)
    buy_scored = models.buy.predict(buy.filter(F.col("split") == "test"))
    buy_mae = evaluation.mean_absolute_error(buy_scored, "acquisition_price", "q_median")
    labelled = labelled_sales(t)
    test = labelled.filter(F.col("split") == "test")
    sell_scored = models.sell.predict(sell_rows(t, test))
    sell_mae = evaluation.mean_absolute_error(sell_scored, "final_sale_price", "q_median")
    vel_scored = models.velocity.predict(velocity_training_rows(t, test, labelled))
    vel_mae = evaluation.mean_absolute_error(vel_scored, "days_in_stock", "predicted_days")
    medians = (fo.median_days_in_stock(labelled).withColumnRenamed("median_days", "all_median")
               .crossJoin(fo.median_days_in_stock(labelled.filter(F.col("split") == "train"))))
    classed = (vel_scored.select("days_in_stock", "predicted_days").crossJoin(F.broadcast(medians))
               .withColumn("predicted", F.when(F.col("predicted_days") > F.col("median_days"), "Aging Inventory")
                           .otherwise("Prime Inventory"))
               .withColumn("mover_category", labels.mover_category(F.col("days_in_stock"), F.col("all_median"))))
    report = evaluation.classification_report(classed, "mover_category", "predicted")
    edges = catalog.build_compatibility(t.products)
    pop = recommend.accessory_popularity(t.transactions, t.products)
    co = recommend.co_purchase_counts(t.transactions, t.products)
    top = recommend.top_accessories(recommend.score_accessories(edges, t.products, pop, co), 3)
    hit = recommend.recommender_hit_rate(recommend.mixed_baskets(t.transactions, t.products), t.products, top)

    def metric(df, model, name, col):
        return df.select(F.lit(model).alias("model"), F.lit(name).alias("metric"),
                         F.coalesce(F.col(col).cast("double"), F.lit(0.0)).alias("value"))

    parts = [metric(buy_mae, "buy_price", "mae", "mae"), metric(sell_mae, "sell_price", "mae", "mae"),
             metric(vel_mae, "velocity", "mae", "mae"), metric(hit, "recommender", "hit_rate", "hit_rate")]
    per_class = report.filter(F.col("label").isin("Aging Inventory", "Prime Inventory"))
    for m in ("precision", "recall", "f1"):
        parts.append(per_class.select(F.lit("velocity").alias("model"),
                                      F.concat(F.lit(f"{m}_"), F.col("label")).alias("metric"),
                                      F.coalesce(F.col(m), F.lit(0.0)).alias("value")))
    parts.append(report.filter(F.col("label") == "accuracy").select(
        F.lit("velocity").alias("model"), F.lit("accuracy").alias("metric"), F.coalesce("f1", F.lit(0.0)).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persist_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the price, velocity and forecast models with their feature names, reload them,
    and report per model the rows scored and the largest prediction difference."""
    t = ResaleTables(spark, tables_dir)
    fitted = train_models(t)
    path = work_dir(spark, "models")
    fitted.save(path)
    loaded = TrainedModels.load(spark, path)
    units = buy_rows(t).filter(F.col("split") == "test")
    labelled = labelled_sales(t)
    test = labelled.filter(F.col("split") == "test")
    checks = []
    for name, a, b, rows, key, col in (
            ("buy_price", fitted.buy, loaded.buy, units, "unit_id", "q_median"),
            ("sell_price", fitted.sell, loaded.sell, sell_rows(t, test), "position", "q_median"),
            ("velocity", fitted.velocity, loaded.velocity, velocity_training_rows(t, test, labelled), "position",
             "predicted_days")):
        pa = a.predict(rows).select(key, F.col(col).alias("a"))
        pb = b.predict(rows).select(key, F.col(col).alias("b"))
        checks.append(pa.join(pb, key).agg(F.count(F.lit(1)).alias("rows_scored"),
                                           F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_difference"))
                      .select(F.lit(name).alias("model"), F.lit(len(b.names)).alias("features"), "*"))
    demand = forecast.fit_demand(daily_sales(t.transactions, t.products), t.products)
    stored = materialize(demand, path, "demand_params")
    pairs = (forecast.forecast_demand(demand).select("product_id", "date", F.col("prediction").alias("a"))
             .join(forecast.forecast_demand(stored).select("product_id", "date", F.col("prediction").alias("b")),
                   ["product_id", "date"]))
    checks.append(pairs.agg(F.count(F.lit(1)).alias("rows_scored"), F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_difference"))
                  .select(F.lit("demand_forecast").alias("model"), F.lit(forecast.N_COEF).alias("features"), "*"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def explain_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TreeSHAP contributions of each unit's features to its median buy-price prediction
    (the boosted centre plus the median offset of its calibration leaf)."""
    from secondlife.models import treeshap

    t = ResaleTables(spark, tables_dir)
    rows = buy_rows(t)
    model = fit_quantile_model(rows.filter(F.col("split") == "train"), "acquisition_price", "unit_id")
    offsets = {r["leaf"]: r["o_q_median"] for r in model.offsets.collect()}
    trees = (treeshap.load_trees(spark, model.centre, "gbt")
             + treeshap.load_trees(spark, model.offset_tree, "tree",
                                   leaf_values={int(k): v for k, v in offsets.items()}))
    units = mf.with_model_features(t.units, t.products, "acquisition_date")
    encoded = model.encoding.transform(units)
    return treeshap.explain(encoded, "unit_id", trees, model.names)


def tune_velocity(spark: SparkSession, tables_dir: str, algorithm: str = "gbt", n_iter: int = 15,
                  seed: int = 42) -> DataFrame:
    """Random search of velocity settings over three time-ordered folds; refit and save
    the best; one row per candidate."""
    from secondlife.models.tuning import tune

    t = ResaleTables(spark, tables_dir)
    labelled = labelled_sales(t)
    train = velocity_training_rows(t, labelled.filter(F.col("split") == "train"), labelled)
    table, model = tune(train, algorithm, n_iter, seed)
    model.save(f"{work_dir(spark, 'models')}/velocity_tuned")
    return table


def train_all_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build labelled data, split it, fit buy-price, sell-price and velocity models, fit
    the demand forecasts, rebuild the recommender state and list the accessories to
    discontinue, saving everything under one folder; one row per saved artifact."""
    from secondlife.plans import forecast as demand, recommender

    t = ResaleTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "trained")
    models = train_models(t)
    models.save(out)
    params = demand.fit_demand(spark, tables_dir, out)
    state = recommender.refresh_recommender_state(spark, tables_dir, f"{out}/recommender")
    holdout = labelled_sales(t).filter(F.col("split") == "test")
    alerts = recommender.discontinuation_alerts(spark, tables_dir, out_dir=out)
    write_table(holdout, out, "sales_holdout")
    rows = [("buy_price", f"{out}/buy_price", len(models.buy.names)),
            ("sell_price", f"{out}/sell_price", len(models.sell.names)),
            ("velocity", f"{out}/velocity", len(models.velocity.names))]
    saved = spark.createDataFrame(rows, "artifact string, path string, size long")
    more = (params.agg(F.count(F.lit(1)).alias("size")).select(F.lit("demand_params").alias("artifact"),
                                                               F.lit(f"{out}/demand_params.parquet").alias("path"), "size")
            .unionByName(state.agg(F.count(F.lit(1)).alias("size")).select(
                F.lit("recommender_state").alias("artifact"), F.lit(f"{out}/recommender").alias("path"), "size"))
            .unionByName(alerts.agg(F.count(F.lit(1)).alias("size")).select(
                F.lit("discontinuation_alerts").alias("artifact"),
                F.lit(f"{out}/discontinuation_alerts.parquet").alias("path"), "size"))
            .unionByName(spark.read.parquet(f"{out}/sales_holdout.parquet").agg(F.count(F.lit(1)).alias("size"))
                         .select(F.lit("sales_holdout").alias("artifact"),
                                 F.lit(f"{out}/sales_holdout.parquet").alias("path"), "size")))
    return saved.unionByName(more)
