"""Read the stored tables of a tables folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name``: a Parquet file or folder named ``{name}.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (columns absent in a file read as NULL).

    A table without a declared schema gives every column that any of its files holds.
    """
    if name in schemas.OPEN_TABLES:
        return spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, name))
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, d).monthly_prices``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES or name in schemas.OPEN_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
