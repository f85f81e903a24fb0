"""Catalog tables, CSV export and build-once tables.

* ``save_tables`` stores DataFrames as catalog tables of a database, replacing
  earlier versions, and reports the row counts read back.
* ``export_orders_csv`` writes a folder of CSV files with a header, booleans
  as ``True``/``False``, NULL as an empty field and timestamps as ISO 8601 UTC
  with microseconds.
* ``load_or_build`` builds a table only when no complete copy exists.  Each
  build writes a new attempt folder and a table is complete once Spark's job
  commit marks it, so a stop while writing is never mistaken for a finished
  table, and nothing is ever deleted.

Writers that replace a target only replace folders written earlier by this
same application; any other existing target is refused.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from boxwise.schemas import BOX_ORDERS, ORDER_COLUMNS
from boxwise.sources.store import complete_attempt, path_exists, write_attempt

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Text survives a round trip: quotes are doubled, outer white space stays, a record ends
# at a line feed outside quotes, and only an unquoted empty field is NULL.
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "timeZone": "UTC",
            "timestampFormat": ISO_MICROS + "XXX",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
UNQUOTED_EMPTY = "\u0000"

_OWNED: set[tuple[str, str]] = set()


def _claim(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only if it is new or this application wrote it."""
    key = (spark.sparkContext.applicationId, path.rstrip("/"))
    if key not in _OWNED and path_exists(spark, path):
        raise FileExistsError(f"{path} exists and was not written by this application; "
                              "choose a new target folder")
    _OWNED.add(key)


def write_csv(df: DataFrame, target: str) -> None:
    """Write any DataFrame as CSV files with a header, replacing ``target``.

    Booleans become ``True``/``False``, NULL an empty field and timestamps
    ISO 8601 UTC with microseconds; other columns use Spark's CSV text.
    """
    spark = df.sparkSession
    _claim(spark, target)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(field.name))
    # Spark's CSV writer trims text by default; stored values must survive unchanged.
    df.select(*cols).write.mode("overwrite").options(**CSV_TEXT).option("nullValue", "").csv(target)


def export_orders_csv(orders: DataFrame, target: str) -> None:
    """Write order rows (repeats included) as CSV files with a header, in column order."""
    write_csv(orders.select(*ORDER_COLUMNS), target)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header and the declared types; text may hold line breaks."""
    return (spark.read.schema(schema).options(**CSV_TEXT).option("multiLine", True)
            .option("nullValue", UNQUOTED_EMPTY).csv(path))


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an order CSV folder back with the declared order schema."""
    return spark.read.schema(BOX_ORDERS).options(**CSV_TEXT).csv(path)


def profile_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of stored tables; each column is read by itself."""
    profiles = [
        spark.table(f"{database}.{name}").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"))
        .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count")
        for name in names for c in spark.table(f"{database}.{name}").columns]
    return reduce(DataFrame.unionByName, profiles)


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                location: str) -> DataFrame:
    """Store each DataFrame as ``database.<name>`` (Parquet under ``location``).

    Returns ``table_name`` and ``row_count`` read back from the stored tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{name}"
        _claim(spark, path)
        df.write.mode("overwrite").option("path", path).format("parquet") \
            .saveAsTable(f"{database}.{name}")
    counts = None
    for name in tables:
        one = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Names of the stored (non-temporary) tables of ``database``."""
    return (spark.sql(f"SHOW TABLES IN {database}")
            .where(~F.col("isTemporary")).select(F.col("tableName").alias("name")))


def load_or_build(spark: SparkSession, root: str,
                  builders: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Reuse each complete target under ``root``, building only missing ones.

    Returns ``table_name`` and ``row_count`` of the stored tables; each is
    also registered as a temporary view of the same name.
    """
    rows = []
    for name, build in builders.items():
        folder = f"{root.rstrip('/')}/{name}"
        path = complete_attempt(spark, folder)
        if path is None:
            write_attempt(build(), folder)
            path = complete_attempt(spark, folder)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        rows.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("table_name"), "row_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB).
SAVE_TABLES_SQL = """
SELECT 'subscribers' AS table_name, count(*) AS row_count FROM subscribers
UNION ALL SELECT 'box_orders', count(*) FROM box_orders
UNION ALL SELECT 'order_feed', count(*) FROM order_feed
UNION ALL SELECT 'brand_countries', count(*) FROM brand_countries
"""

LIST_TABLES_SQL = """
SELECT name FROM (VALUES ('box_orders'), ('brand_countries'), ('order_feed'),
                         ('subscribers')) t(name)
"""

EXPORT_ORDERS_CSV_SQL = """
SELECT order_id, customer_id, week, n_meals, box_price_nok, delivered_on_time, received_at
FROM box_orders
"""

LOAD_OR_BUILD_TABLES_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
cs AS (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1),
o AS (SELECT DISTINCT * FROM box_orders),
top AS (SELECT *, max(received_at) OVER (PARTITION BY order_id) AS latest FROM o),
co AS (SELECT order_id FROM top WHERE received_at = latest GROUP BY order_id
       HAVING count(*) = 1)
SELECT 'clean_subscribers' AS table_name, (SELECT count(*) FROM cs) AS row_count
UNION ALL SELECT 'clean_box_orders', (SELECT count(*) FROM co)
"""
