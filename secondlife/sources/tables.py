"""Typed scans of the resale tables.

Tables are Parquet folders or files named after the table under one base folder.
Reading with the declared schema lets Catalyst prune columns and push filters into
the scan without inferring anything at run time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full scan of a named table with its declared schema; a missing table or column raises."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(base_dir, name))
    # Cast to the declared types so a writer's drift (int vs bigint) cannot leak in.
    return df.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields])


def read_query(spark: SparkSession, base_dir: str, sql: str, tables: list[str],
               params: dict | None = None) -> DataFrame:
    """A parameterised SQL scan over the named tables (``:name`` markers, lists allowed)."""
    for name in tables:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})


class ResaleTables:
    """Lazy, typed handles on every table under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        #: Tables that jobs have worked out from these ones and written, by name.
        self.derived: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def up_to(self, day) -> ResaleTables:
        """The same tables without units acquired and sale lines dated after ``day``."""
        past = ResaleTables(self.spark, self.base_dir)
        past.units = self.units.filter(F.col("acquisition_date") <= F.lit(day).cast("date"))
        past.transactions = self.transactions.filter(F.col("transaction_date") <= F.lit(day).cast("date"))
        return past

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def units(self) -> DataFrame:
        return self.table("inventory_units")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @cached_property
    def stock(self) -> DataFrame:
        return self.table("accessory_inventory")

    @cached_property
    def appraisal_requests(self) -> DataFrame:
        return self.table("appraisal_requests")

    @cached_property
    def intake_requests(self) -> DataFrame:
        return self.table("intake_requests")

    @cached_property
    def carts(self) -> DataFrame:
        return self.table("carts")

    @cached_property
    def recommendation_requests(self) -> DataFrame:
        return self.table("recommendation_requests")
