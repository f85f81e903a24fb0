"""Reading, registering, counting and storing the source tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxwise.schemas import SOURCE_SCHEMAS
from boxwise.sources.store import CATALOG


# Names under which imported exports store a source table.
IMPORTED_NAMES = {"subscribers": "customers", "box_orders": "orders"}


def read_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A source table with its declared schema.

    ``source`` is a folder that holds ``<name>.parquet``, or ``catalog:`` and
    the name of a database that stores the table, perhaps from an import.
    """
    schema = SOURCE_SCHEMAS[name]
    if not source.startswith(CATALOG):
        return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{name}.parquet")
    database = source.removeprefix(CATALOG)
    imported = IMPORTED_NAMES.get(name)
    stored = imported if imported and spark.catalog.tableExists(f"{database}.{imported}") else name
    return spark.table(f"{database}.{stored}").select(*schema.fieldNames())


@dataclass(frozen=True)
class Sources:
    """The four source tables of a data folder or a database; each is looked up when it is asked for."""

    spark: SparkSession
    source: str

    @property
    def subscribers(self) -> DataFrame:
        return read_source(self.spark, self.source, "subscribers")

    @property
    def box_orders(self) -> DataFrame:
        return read_source(self.spark, self.source, "box_orders")

    @property
    def order_feed(self) -> DataFrame:
        return read_source(self.spark, self.source, "order_feed")

    @property
    def brand_countries(self) -> DataFrame:
        return read_source(self.spark, self.source, "brand_countries")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: read_source(self.spark, self.source, name) for name in SOURCE_SCHEMAS}


def load_sources(spark: SparkSession, source: str) -> Sources:
    return Sources(spark, source)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV files with a header; declared ``schema`` when given, else inferred types."""
    reader = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    return reader.schema(schema).csv(path) if schema is not None else \
        reader.option("inferSchema", True).csv(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Make DataFrames visible to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run caller-supplied SQL over the registered views and catalog tables."""
    return spark.sql(text)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (every stored row)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): row counts of the four source tables.
TABLE_ROW_COUNTS_SQL = """
SELECT 'subscribers' AS table_name, count(*) AS row_count FROM subscribers
UNION ALL SELECT 'box_orders', count(*) FROM box_orders
UNION ALL SELECT 'order_feed', count(*) FROM order_feed
UNION ALL SELECT 'brand_countries', count(*) FROM brand_countries
"""
