"""Loading the planning tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantline.schemas import TABLES, conform


def read_table(spark: SparkSession, root: str, name: str, check_columns: bool = False) -> DataFrame:
    """Read ``root/name.parquet`` with the table's declared schema.

    By default the declared schema is handed to the reader, so the driver reads no file footer
    to plan the scan. With ``check_columns`` the stored schema is read first and the table is
    conformed to the declared one, failing early on a missing required column.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if check_columns:
        return conform(spark.read.parquet(path), name)
    return spark.read.schema(TABLES[name]).parquet(path)


class Tables:
    """Lazily loaded input tables of one planning data set stored as ``root/<name>.parquet``.

    Every attribute is a DataFrame over the Parquet file; nothing is read until an action runs,
    and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str, check_columns: bool = False,
                 loaded: Mapping[str, DataFrame] | None = None):
        """``loaded`` gives tables that come from elsewhere than ``root``, in their declared types."""
        self.spark = spark
        self.root = root
        self.check_columns = check_columns
        self._loaded: dict[str, DataFrame] = dict(loaded or {})
        #: The item master collapsed to one row per item, where a job has computed it ahead.
        self.attributes: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._loaded:
            self._loaded[name] = read_table(self.spark, self.root, name, self.check_columns)
        return self._loaded[name]

    @cached_property
    def item_master(self) -> DataFrame:
        return self.table("item_master")

    @cached_property
    def bom(self) -> DataFrame:
        return self.table("bom")

    @cached_property
    def item_facility(self) -> DataFrame:
        return self.table("item_facility")

    @cached_property
    def routing(self) -> DataFrame:
        return self.table("routing")

    @cached_property
    def work_orders(self) -> DataFrame:
        return self.table("work_orders")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def work_centers(self) -> DataFrame:
        return self.table("work_centers")

    @cached_property
    def bulk_codes(self) -> DataFrame:
        return self.table("bulk_codes")

    @cached_property
    def fg_plan(self) -> DataFrame:
        return self.table("fg_plan")

    @cached_property
    def schedule_bulk(self) -> DataFrame:
        return self.table("schedule_bulk")

    @cached_property
    def schedule_sku(self) -> DataFrame:
        return self.table("schedule_sku")

    @cached_property
    def unpacked_backlog(self) -> DataFrame:
        return self.table("unpacked_backlog")
