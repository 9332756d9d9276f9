"""Access to the source tables of one data folder.

``BankTables`` reads each table lazily with its declared schema.  Parquet is
the default storage; the raw semicolon-delimited text format is supported too
(see ``fadewatch.sources.delimited``).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fadewatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    ext = "parquet" if fmt == "parquet" else "csv"
    return os.path.join(data_dir, f"{name}.{ext}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    schema = SCHEMAS.get(name)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    from fadewatch.sources.delimited import read_delimited

    return read_delimited(spark, path, schema)


class BankTables:
    """Lazily read source tables of a data folder (``{data_dir}/{name}.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    @cached_property
    def trans(self) -> DataFrame:
        return self["trans"]

    @cached_property
    def account(self) -> DataFrame:
        return self["account"]

    @cached_property
    def disp(self) -> DataFrame:
        return self["disp"]

    @cached_property
    def card(self) -> DataFrame:
        return self["card"]

    @cached_property
    def loan(self) -> DataFrame:
        return self["loan"]

    @cached_property
    def district(self) -> DataFrame:
        return self["district"]
