"""Locating and reading the input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``{dir}/{name}.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, fail if any schema column is missing.

    Parquet carries its own schema, so only the footer is read to check the column
    names; the scan itself uses the explicit schema, so nothing is inferred from data.
    """
    path = table_path(data_dir, name)
    if schema is None:
        return spark.read.parquet(path)
    present = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)
