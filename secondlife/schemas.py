"""Declared schemas of the resale tables and request batches."""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("city", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("original_msrp", MONEY),
    T.StructField("model_tier", T.DoubleType()),
    T.StructField("storage_gb", T.IntegerType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("successor_release_date", T.DateType()),
    T.StructField("form_factor", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("compatibility", T.StringType()),
])

INVENTORY_UNITS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("acquisition_date", T.DateType()),
    T.StructField("grade", T.StringType()),
    T.StructField("age_at_acquisition_days", T.IntegerType()),
    T.StructField("acquisition_price", MONEY),
    T.StructField("status", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("unit_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("age_at_sale_days", T.IntegerType()),
    T.StructField("final_sale_price", MONEY),
    T.StructField("transaction_type", T.StringType()),
])

ACCESSORY_INVENTORY = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

ACCESSORY_COMPATIBILITY = T.StructType([
    T.StructField("phone_product_id", T.LongType()),
    T.StructField("accessory_product_id", T.LongType()),
])

APPRAISAL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("desired_profit", MONEY),
    T.StructField("requested_at", T.TimestampType()),
])

INTAKE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("acquisition_price", MONEY),
    T.StructField("requested_at", T.TimestampType()),
])

CART_PHONE = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("price", MONEY),
])

CART_ACCESSORY = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
])

CARTS = T.StructType([
    T.StructField("cart_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("phone", CART_PHONE),
    T.StructField("accessories", T.ArrayType(CART_ACCESSORY)),
    T.StructField("submitted_at", T.TimestampType()),
])

RECOMMENDATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("phone_model_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "stores": STORES,
    "products": PRODUCTS,
    "inventory_units": INVENTORY_UNITS,
    "transactions": TRANSACTIONS,
    "accessory_inventory": ACCESSORY_INVENTORY,
    "accessory_compatibility": ACCESSORY_COMPATIBILITY,
    "appraisal_requests": APPRAISAL_REQUESTS,
    "intake_requests": INTAKE_REQUESTS,
    "carts": CARTS,
    "recommendation_requests": RECOMMENDATION_REQUESTS,
}

# Columns each base table promises never to hold NULL.
NOT_NULL = {
    "stores": ["store_id", "store_name", "location_type", "city"],
    "products": ["product_id", "model_name", "product_type", "original_msrp"],
    "inventory_units": ["unit_id", "product_id", "store_id", "acquisition_date", "grade", "status"],
    "transactions": ["transaction_id", "product_id", "store_id", "transaction_date"],
    "accessory_inventory": ["store_id", "product_id", "quantity"],
}

PHONE = "Used Phone"
ACCESSORY = "Accessory"
SOLD = "Sold"
IN_STOCK = "In Stock"
PHYSICAL_STORE = "Physical Store"
ONLINE = "Online"
PRIME = "Prime Inventory"
AGING = "Aging Inventory"
