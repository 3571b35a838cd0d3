"""Writers: whole-table replacement, materialisation and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, base_dir: str, name: str, mode: str = "overwrite") -> str:
    """Replace (or append to) a named Parquet table under ``base_dir``."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    df.write.mode(mode).parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], base_dir: str) -> dict[str, str]:
    return {name: write_table(df, base_dir, name) for name, df in tables.items()}


def materialize(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write a derived table and read it back, cutting the lineage behind it."""
    path = write_table(df, base_dir, name)
    return df.sparkSession.read.parquet(path)


def write_json_records(records: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line (column ``record``) and read the files back."""
    records.write.mode("overwrite").text(path)
    return records.sparkSession.read.text(path).withColumnRenamed("value", "record")
