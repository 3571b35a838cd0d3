"""Validated ingest of the raw resale tables into clean typed tables plus quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import schemas
from secondlife.sources.sinks import materialize, write_table
from secondlife.sources.tables import table_path

BASE_TABLES = ["stores", "products", "inventory_units", "transactions", "accessory_inventory"]

# Allowed values of the categorical columns, matched exactly.
DOMAINS = {
    "product_type": (schemas.PHONE, schemas.ACCESSORY),
    "status": (schemas.SOLD, schemas.IN_STOCK),
    "location_type": (schemas.PHYSICAL_STORE, schemas.ONLINE),
}

# Reference checks: (column, referenced table, its key). NULLs are checked by the not-null rule.
REFERENCES = {
    "inventory_units": [("product_id", "products", "product_id"), ("store_id", "stores", "store_id")],
    "transactions": [("product_id", "products", "product_id"), ("store_id", "stores", "store_id"),
                     ("unit_id", "inventory_units", "unit_id")],
    "accessory_inventory": [("product_id", "products", "product_id"), ("store_id", "stores", "store_id")],
}


def read_declared(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table and enforce the declared schema: every declared column is cast
    to its type (values that do not convert become NULL and fail the not-null rule)."""
    raw = spark.read.parquet(table_path(raw_dir, name))
    have = set(raw.columns)
    return raw.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
                        .alias(f.name) for f in schemas.TABLES[name].fields])


def _reasons(df: DataFrame, name: str, keys: dict[str, DataFrame]) -> DataFrame:
    checks: list[Column] = []
    for c in schemas.NOT_NULL.get(name, []):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c} is null")))
    for c, allowed in DOMAINS.items():
        if c in df.columns:
            checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"{c} not allowed")))
    out = df
    for i, (c, ref, key) in enumerate(REFERENCES.get(name, [])):
        flag = f"_ref{i}"
        ref_keys = keys[ref].select(F.col(key).alias(c), F.lit(0).alias("_spread"), F.lit(True).alias(flag)).dropDuplicates([c])
        # A NULL matches no key; the second join column deals rows without a value over all tasks.
        spread = F.when(F.col(c).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000)).cast("int") + 1).otherwise(0)
        out = out.withColumn("_spread", spread).join(ref_keys, [c, "_spread"], "left").drop("_spread")
        checks.append(F.when(F.col(c).isNotNull() & F.col(flag).isNull(), F.lit(f"{c} unknown in {ref}")))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    flags = [f"_ref{i}" for i in range(len(REFERENCES.get(name, [])))]
    return out.withColumn("reasons", reasons).drop(*flags)


def ingest_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Validate each base table; write clean rows and quarantined rows with reasons
    (whole-table overwrite, so a rerun replaces earlier outputs); count per table."""
    raw = {n: read_declared(spark, raw_dir, n) for n in BASE_TABLES}
    counts = []
    for name in BASE_TABLES:
        checked = materialize(_reasons(raw[name], name, raw), f"{out_dir}/checked", name)
        clean = checked.filter(F.size("reasons") == 0).select(*schemas.TABLES[name].fieldNames())
        bad = checked.filter(F.size("reasons") > 0)
        clean_path = write_table(clean, out_dir, name)
        bad_path = write_table(bad, f"{out_dir}/quarantine", name)
        # Rows read are counted on the raw table, the others on the written files: a lost row shows.
        read = raw[name].agg(F.count(F.lit(1)).alias("r"))
        written = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("w"))
        quarantined = spark.read.parquet(bad_path).agg(F.count(F.lit(1)).alias("q"))
        counts.append(read.crossJoin(written).crossJoin(quarantined).select(
            F.lit(name).alias("table_name"), F.col("r").alias("rows_read"),
            F.col("w").alias("rows_written"), F.col("q").alias("rows_quarantined")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
