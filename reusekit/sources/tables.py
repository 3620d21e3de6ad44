"""Reading the planner's input tables with declared schemas.

`Tables` is the bundle every operator takes. It reads lazily: a table is only
scanned when a plan uses it, and Catalyst prunes its columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reusekit.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read one relation and check it against its declared schema.

    Only the Parquet footer is read for the check; the declared columns are then
    selected in declared order so downstream code never sees extra columns.
    """
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, schema, name or path)
    return df.select(*[f.name for f in schema.fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a relation from a database over JDBC, split into parallel range reads.

    Filters and column pruning of later operators reach the database as a WHERE
    clause and a select list.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return renamed.select(*[renamed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The input tables of one planning site, stored as `<base>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def stream_path(self, name: str) -> str:
        """Path of a table for a stream, which takes a lone file only as the match of a pattern."""
        return os.path.join(self.base, f"{{{name}.parquet}}")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), SCHEMAS[name], name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of the bundle where one table is replaced, e.g. by a live ledger."""
        merged = dict(self._cache)
        merged[name] = df
        return Tables(self.spark, self.base, merged)

    @property
    def item_master(self) -> DataFrame:
        return self.table("item_master")

    @property
    def item_variants(self) -> DataFrame:
        return self.table("item_variants")

    @property
    def item_attributes(self) -> DataFrame:
        return self.table("item_attributes")

    @property
    def plan_entries(self) -> DataFrame:
        return self.table("plan_entries")

    @property
    def stock_moves(self) -> DataFrame:
        return self.table("stock_moves")

    @property
    def bom_lines(self) -> DataFrame:
        return self.table("bom_lines")

    @property
    def work_orders(self) -> DataFrame:
        return self.table("work_orders")

    @property
    def shipment_orders(self) -> DataFrame:
        return self.table("shipment_orders")

    @property
    def processed_shipments(self) -> DataFrame:
        return self.table("processed_shipments")

    @property
    def review_decisions(self) -> DataFrame:
        return self.table("review_decisions")

    @property
    def drawings(self) -> DataFrame:
        return self.table("drawings")

    @property
    def nc_programs(self) -> DataFrame:
        return self.table("nc_programs")

    @property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @property
    def proposal_history(self) -> DataFrame:
        return self.table("proposal_history")

    @property
    def product_structure(self) -> DataFrame:
        return self.table("product_structure")

    @property
    def shape_programs(self) -> DataFrame:
        return self.table("shape_programs")
