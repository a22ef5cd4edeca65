"""Readers for the raw tables, by name, from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shopwarehouse.functions.ids import short_ids
from shopwarehouse.sources.schemas import RAW_SCHEMAS


def source_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table ``<root>/<table>.parquet`` with its declared schema.

    Filters and column selections on the result reach the Parquet scan, so a
    model that needs two columns reads two columns.
    """
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {table!r}; expected one of {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{root.rstrip('/')}/{table}.parquet")


@dataclass
class ShopTables:
    """The five raw tables of one warehouse, read lazily and at most once each; on request with short ids."""

    spark: SparkSession
    root: str
    short: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            rows = source_scan(self.spark, self.root, name)
            self._cache[name] = short_ids(rows) if self.short else rows
        return self._cache[name]

    @property
    def shoppers(self) -> DataFrame:
        return self._get("shoppers")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def shop_orders(self) -> DataFrame:
        return self._get("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self._get("order_lines")

    @property
    def stock_moves(self) -> DataFrame:
        return self._get("stock_moves")
