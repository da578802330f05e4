"""Input tables of one data folder, read lazily with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargewise.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where the table ``name`` of a data folder lives (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The usage, catalog and cache tables of a data folder.

    Each property is a lazy scan; Catalyst prunes columns and pushes filters
    into the Parquet reader for whatever the caller selects.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @cached_property
    def report_runs(self) -> DataFrame:
        return self.read("report_runs")

    @cached_property
    def database_catalog(self) -> DataFrame:
        return self.read("database_catalog")

    @cached_property
    def scope_list(self) -> DataFrame:
        return self.read("scope_list")

    @cached_property
    def table_catalog(self) -> DataFrame:
        return self.read("table_catalog")

    @cached_property
    def storage_history(self) -> DataFrame:
        return self.read("storage_history")

    @cached_property
    def warehouse_metering(self) -> DataFrame:
        return self.read("warehouse_metering")

    @cached_property
    def ratio_cache(self) -> DataFrame:
        return self.read("ratio_cache")

    @cached_property
    def ratio_files(self) -> DataFrame:
        return self.read("ratio_files")

    @cached_property
    def size_log(self) -> DataFrame:
        return self.read("size_log")

    @cached_property
    def credit_budgets(self) -> DataFrame:
        return self.read("credit_budgets")

    def replacing(self, **frames: DataFrame) -> "Tables":
        """The same inputs with some tables replaced, e.g. ``accounts`` restricted to one account."""
        changed = Tables(self.spark, self.data_dir)
        changed.__dict__.update({**self.__dict__, **frames})
        return changed
