"""Loading the marketplace tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames; callers select the columns they need so that only those columns
are read (Parquet column pruning) and their filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = ("shoppers", "categories", "item_versions", "purchases")
API_TABLES = ("search_specs", "search_responses", "detail_responses")
ANALYSIS_TABLES = ("listings", "listing_exports", "indicator_values")
ALL_TABLES = SALES_TABLES + API_TABLES + ANALYSIS_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
