"""Catalogue operators: product lookups, compatibility edges, stock views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.functions import names, rules
from secondlife.operators.numbering import id_block, number_rows
from secondlife.schemas import ACCESSORY, PHONE, PHYSICAL_STORE

ONLINE_STORE_NAME = "Online Store"


def products_of_type(products: DataFrame, product_type: str) -> DataFrame:
    """Products whose type equals ``product_type`` exactly, all columns unchanged."""
    return products.filter(F.col("product_type") == F.lit(product_type))


def with_base_model(products: DataFrame, brands=names.DEFAULT_BRANDS) -> DataFrame:
    return products.select("product_id", "model_name",
                           names.base_model(F.col("model_name"), brands).alias("base_model"))


def compatibility_rules(products: DataFrame) -> DataFrame:
    """One row per accessory with its parsed rule (``has_rule`` false for bad text)."""
    return (products_of_type(products, ACCESSORY)
            .select("product_id", rules.parse_rule(F.col("compatibility")).alias("r"))
            .select("product_id", "r.has_rule", "r.rule_type", "r.form_factor", "r.connector", "r.min_tier"))


def build_compatibility(products: DataFrame) -> DataFrame:
    """Phone-accessory edges: universal rules, equal form factor, equal connector, or tier.

    Each condition is its own equi-join (tier through the small table of distinct
    tier values), so no pair-wise comparison of phones and accessories is made; the
    union is de-duplicated to one row per pair.
    """
    phones = (products_of_type(products, PHONE)
              .select(F.col("product_id").alias("phone_product_id"),
                      F.col("form_factor").alias("phone_form_factor"),
                      F.col("connector").alias("phone_connector"),
                      F.col("model_tier").alias("phone_tier")))
    ruled = (compatibility_rules(products).filter("has_rule")
             .select(F.col("product_id").alias("accessory_product_id"),
                     "rule_type", "form_factor", "connector", "min_tier"))

    universal = (ruled.filter(F.col("rule_type") == "universal").select("accessory_product_id")
                 .crossJoin(phones.select("phone_product_id")))
    by_form = ruled.join(phones, ruled.form_factor == phones.phone_form_factor)
    by_connector = ruled.join(phones, ruled.connector == phones.phone_connector)
    tiers = phones.select("phone_tier").where(F.col("phone_tier").isNotNull()).distinct()
    thresholds = ruled.select("min_tier").where(F.col("min_tier").isNotNull()).distinct()
    tier_pairs = thresholds.join(tiers, tiers.phone_tier >= thresholds.min_tier)
    by_tier = (ruled.join(tier_pairs, "min_tier")
               .join(phones.select("phone_product_id", "phone_tier"), "phone_tier"))

    cols = ["phone_product_id", "accessory_product_id"]
    return (universal.select(*cols)
            .unionByName(by_form.select(*cols))
            .unionByName(by_connector.select(*cols))
            .unionByName(by_tier.select(*cols))
            .distinct())


def lowest_id_per_name(products: DataFrame, product_type: str | None = None) -> DataFrame:
    """model_name -> lowest product_id carrying exactly that name."""
    src = products if product_type is None else products_of_type(products, product_type)
    return src.groupBy("model_name").agg(F.min("product_id").alias("product_id"))


def resolve_products(requests: DataFrame, products: DataFrame,
                     name_col: str = "model_name", key: str = "request_id") -> DataFrame:
    """Product of each request by exact name; lowest id wins; misses are reported."""
    reqs = requests.dropDuplicates([key]).select(key, F.col(name_col).alias("_name"))
    lookup = lowest_id_per_name(products).withColumnRenamed("model_name", "_name")
    joined = reqs.join(lookup, "_name", "left")
    missing = F.col("_name").isNull() | (F.col("_name") == "")
    return joined.select(
        key,
        F.when(~missing, F.col("product_id")).alias("product_id"),
        F.when(missing, F.lit("missing name"))
         .when(F.col("product_id").isNull(), F.lit("unknown model")).alias("error"))


def store_assortment(stores: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Every physical store x every accessory with the summed stock quantity (0 if none)."""
    physical = stores.filter(F.col("location_type") == PHYSICAL_STORE).select("store_id")
    accessories = products_of_type(products, ACCESSORY).select("product_id")
    qty = stock.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    return (physical.crossJoin(accessories)
            .join(qty, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity")))


def accessory_stock(stock: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock rows with a positive quantity, labelled with product and store names."""
    return (stock.filter(F.col("quantity") > 0)
            .join(products.select("product_id", "model_name"), "product_id")
            .join(stores.select("store_id", "store_name"), "store_id")
            .select("store_id", "store_name", "product_id", "model_name", "quantity"))


def store_accessories(stock: DataFrame, products: DataFrame, store_id: int | None = None) -> DataFrame:
    """In-stock accessories per store, list price as the selling price, by name."""
    rows = stock.filter(F.col("quantity") > 0)
    if store_id is not None:
        rows = rows.filter(F.col("store_id") == F.lit(store_id))
    return (rows.join(products.select("product_id", "model_name", "original_msrp"), "product_id")
            .select("store_id", "product_id", "model_name", F.col("original_msrp").alias("price"))
            .orderBy("store_id", "model_name", "product_id"))


def accessory_details(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Each accessory with its compatible phones' names, newest release first."""
    accessories = products_of_type(products, ACCESSORY).select("product_id", "model_name", "original_msrp")
    phones = products.select(F.col("product_id").alias("phone_product_id"),
                             F.col("model_name").alias("phone_name"), "release_date")
    # Sort key: known dates first, newest first, then phone id.
    per_edge = (edges.join(phones, "phone_product_id")
                .select(F.col("accessory_product_id").alias("product_id"),
                        F.struct(F.col("release_date").isNull().alias("k0"),
                                 (-F.unix_date("release_date")).alias("k1"),
                                 F.col("phone_product_id").alias("k2"),
                                 F.col("phone_name").alias("name")).alias("p")))
    lists = per_edge.groupBy("product_id").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    return (accessories.join(lists, "product_id", "left")
            .select("product_id", "model_name", "original_msrp",
                    F.coalesce(F.transform("ps", lambda p: p["name"]),
                               F.array().cast("array<string>")).alias("compatible_phones")))


def list_phone_models(products: DataFrame) -> DataFrame:
    """Phone names in ascending binary order with repeats kept, numbered from 1."""
    phones = products_of_type(products, PHONE).select("product_id", "model_name")
    numbered = number_rows(phones, [F.col("model_name"), F.col("product_id")],
                           [F.substring("model_name", 1, 16)])
    return numbered.select("position", "model_name").orderBy("position")


def list_stores(stores: DataFrame) -> DataFrame:
    """Stores not named exactly 'Online Store', by name then id."""
    return (stores.filter(F.col("store_name") != F.lit(ONLINE_STORE_NAME))
            .select("store_id", "store_name").orderBy("store_name", "store_id"))


def build_catalog(products: DataFrame, templates=(("Silicone Case", "49.00"),
                                                  ("Tempered Glass Screen Protector", "39.00")),
                  extras: DataFrame | None = None) -> DataFrame:
    """Phones, then one templated accessory per form factor and template, then extras,
    numbered from 1 (``new_id``)."""
    phones = products_of_type(products, PHONE)
    per_form = (phones.filter(F.col("form_factor").isNotNull())
                .groupBy("form_factor")
                .agg(F.max_by("model_name", "product_id").alias("last_name"),
                     F.min("product_id").alias("first_id")))
    spark = products.sparkSession
    tmpl = spark.createDataFrame([(i, n, p) for i, (n, p) in enumerate(templates)],
                                 "template_no int, template string, price string")
    new_acc = (per_form.crossJoin(tmpl)
               .select(F.lit(1).alias("part"),
                       F.col("first_id").alias("k1"), F.col("template_no").cast("bigint").alias("k2"),
                       F.lit(None).cast("bigint").alias("source_product_id"),
                       F.concat_ws(" ", "last_name", "template").alias("model_name"),
                       F.lit(ACCESSORY).alias("product_type"),
                       F.col("price").cast("decimal(12,2)").alias("original_msrp"),
                       F.lit(None).cast("string").alias("form_factor"),
                       rules.form_factor_rule_text(F.col("form_factor")).alias("compatibility")))
    phone_rows = phones.select(F.lit(0).alias("part"), F.col("product_id").alias("k1"),
                               F.lit(0).cast("bigint").alias("k2"),
                               F.col("product_id").alias("source_product_id"), "model_name",
                               "product_type", "original_msrp", "form_factor", "compatibility")
    rows = phone_rows.unionByName(new_acc)
    if extras is not None:
        ex = extras.select(F.lit(2).alias("part"), F.lit(0).cast("bigint").alias("k1"),
                           F.monotonically_increasing_id().alias("k2"),
                           F.lit(None).cast("bigint").alias("source_product_id"),
                           "model_name", "product_type",
                           F.col("original_msrp").cast("decimal(12,2)").alias("original_msrp"),
                           F.col("form_factor") if "form_factor" in extras.columns else F.lit(None).cast("string").alias("form_factor"),
                           F.col("compatibility") if "compatibility" in extras.columns else F.lit(None).cast("string").alias("compatibility"))
        rows = rows.unionByName(ex)
    numbered = number_rows(rows, [F.col("k1"), F.col("k2")], [F.col("part"), id_block(F.col("k1"), 1 << 16)], name="new_id")
    return numbered.select("new_id", "source_product_id", "model_name", "product_type",
                           "original_msrp", "form_factor", "compatibility")
