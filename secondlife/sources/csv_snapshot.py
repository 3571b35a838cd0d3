"""Catalogue, store and stock snapshots in their CSV layout.

The layout: a header row, empty fields as NULL, whole numbers written as floats
(``64.0``), ``product_id`` as the last product column, no base model, and rules in
single-quoted JSON.  Reading uses an explicit text schema and casts, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import schemas

# Column order of each snapshot file.
CSV_COLUMNS = {
    "products": ["model_name", "model_tier", "storage_gb", "original_msrp", "release_date", "successor_release_date",
                 "form_factor", "connector", "product_type", "compatibility", "product_id"],
    "stores": ["store_id", "store_name", "location_type", "city"],
    "accessory_inventory": ["store_id", "product_id", "quantity"],
    "accessory_compatibility": ["phone_product_id", "accessory_product_id"],
}


def _to_declared(col: str, dtype) -> F.Column:
    c = F.col(col)
    if dtype.typeName() in ("long", "integer"):
        # Whole numbers may be written like '64.0'; long ids only fit the integer type.
        return F.coalesce(c.try_cast(dtype), c.try_cast("decimal(38,4)").try_cast(dtype))
    return c.try_cast(dtype)


def read_csv_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    text_schema = ", ".join(f"`{c}` string" for c in CSV_COLUMNS[name])
    raw = spark.read.csv(path, header=True, schema=text_schema, nullValue="", emptyValue=None, multiLine=True,
                         escape='"')
    fields = schemas.TABLES[name].fields
    return raw.select(*[(_to_declared(f.name, f.dataType) if f.name in raw.columns
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])
