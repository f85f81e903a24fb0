"""Parsing landed order-file lines into typed order rows.

Each line arrives with every field as text.  Lines repeated exactly (same
``feed_file`` and ``line_no``) are taken once.  Fields are trimmed of outer
white space and an empty field means NULL.  A line is valid when
``order_id`` is present and every non-empty field parses:

* order_id, customer_id, n_meals: decimal digits that fit the column type;
* week: decimal digits with value 0..51;
* box_price_nok: digits with an optional ``.`` and fraction digits;
* delivered_on_time: ``true`` or ``false`` in any case.

Invalid lines carry the first failing field as their reason, checked in
column order: ``missing_order_id`` or ``bad_<column>``.  All checks are
built-in expressions (regular expressions and ``try_cast``), so parsing is a
narrow projection after one de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxwise.functions.text import empty_to_null, trim_space
from boxwise.schemas import ORDER_COLUMNS, ORDER_FEED

FIELDS = ["order_id", "customer_id", "week", "n_meals", "box_price_nok", "delivered_on_time"]
MAX_WEEK = 51


def read_order_feed(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read landed feed files with the declared all-text schema (no inference).

    CSV files are read with their header and every field kept as text; a
    Parquet landing folder is read with the same schema.
    """
    reader = spark.read.schema(ORDER_FEED)
    if fmt == "csv":
        return (reader.option("header", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    return reader.parquet(path)


def _digits(text: Column, type_name: str) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast(type_name))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed values plus ``reason`` (NULL for a valid line) for each line as given."""
    t = {c: empty_to_null(trim_space(F.col(c))) for c in FIELDS}
    week = _digits(t["week"], "int")
    parsed = {
        "order_id": _digits(t["order_id"], "bigint"),
        "customer_id": _digits(t["customer_id"], "bigint"),
        "week": F.when(week <= MAX_WEEK, week),
        "n_meals": _digits(t["n_meals"], "int"),
        "box_price_nok": F.when(t["box_price_nok"].rlike(r"^[0-9]+(\.[0-9]+)?$"),
                                t["box_price_nok"].try_cast("double")),
        "delivered_on_time": F.when(F.lower(t["delivered_on_time"]).isin("true", "false"),
                                    F.lower(t["delivered_on_time"]) == F.lit("true")),
    }
    reason = F.when(t["order_id"].isNull(), F.lit("missing_order_id"))
    for c in FIELDS:
        reason = reason.when(t[c].isNotNull() & parsed[c].isNull(), F.lit(f"bad_{c}"))
    return lines.select("feed_file", "line_no", "received_at",
                        *[parsed[c].alias(c) for c in FIELDS], reason.alias("reason"))


def parse_order_feed(feed: DataFrame) -> DataFrame:
    """Distinct lines of the feed, parsed (see ``parse_lines``)."""
    return parse_lines(feed.dropDuplicates(["feed_file", "line_no"]))


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Typed order rows of the valid lines, with their file position."""
    return parsed.where(F.col("reason").isNull()).select(
        "feed_file", "line_no", "received_at", *[c for c in ORDER_COLUMNS if c != "received_at"])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The failing lines with their reason, for correction at the source."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "received_at", "reason")


PARSED_FEED_SQL = r"""
WITH d AS (SELECT DISTINCT ON (feed_file, line_no) * FROM order_feed),
t AS (SELECT feed_file, line_no, received_at,
             nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS t_order_id,
             nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS t_customer_id,
             nullif(regexp_replace(week, '^\s+|\s+$', '', 'g'), '') AS t_week,
             nullif(regexp_replace(n_meals, '^\s+|\s+$', '', 'g'), '') AS t_n_meals,
             nullif(regexp_replace(box_price_nok, '^\s+|\s+$', '', 'g'), '') AS t_price,
             nullif(regexp_replace(delivered_on_time, '^\s+|\s+$', '', 'g'), '') AS t_flag
      FROM d),
p AS (SELECT *,
        CASE WHEN regexp_full_match(t_order_id, '[0-9]+') THEN TRY_CAST(t_order_id AS BIGINT) END
            AS order_id,
        CASE WHEN regexp_full_match(t_customer_id, '[0-9]+')
             THEN TRY_CAST(t_customer_id AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(t_week, '[0-9]+') AND TRY_CAST(t_week AS INT) <= 51
             THEN TRY_CAST(t_week AS INT) END AS week,
        CASE WHEN regexp_full_match(t_n_meals, '[0-9]+') THEN TRY_CAST(t_n_meals AS INT) END
            AS n_meals,
        CASE WHEN regexp_full_match(t_price, '[0-9]+([.][0-9]+)?')
             THEN TRY_CAST(t_price AS DOUBLE) END AS box_price_nok,
        CASE WHEN lower(t_flag) IN ('true', 'false') THEN lower(t_flag) = 'true' END
            AS delivered_on_time
      FROM t),
r AS (SELECT *, CASE
        WHEN t_order_id IS NULL THEN 'missing_order_id'
        WHEN order_id IS NULL THEN 'bad_order_id'
        WHEN t_customer_id IS NOT NULL AND customer_id IS NULL THEN 'bad_customer_id'
        WHEN t_week IS NOT NULL AND week IS NULL THEN 'bad_week'
        WHEN t_n_meals IS NOT NULL AND n_meals IS NULL THEN 'bad_n_meals'
        WHEN t_price IS NOT NULL AND box_price_nok IS NULL THEN 'bad_box_price_nok'
        WHEN t_flag IS NOT NULL AND delivered_on_time IS NULL THEN 'bad_delivered_on_time'
      END AS reason FROM p)
"""

# Reference SQL (DuckDB).
INGEST_ORDER_FEED_SQL = PARSED_FEED_SQL + """
SELECT feed_file, line_no, received_at, order_id, customer_id, week, n_meals,
       box_price_nok, delivered_on_time
FROM r WHERE reason IS NULL
"""

ORDER_FEED_REJECTS_SQL = PARSED_FEED_SQL + """
SELECT feed_file, line_no, received_at, reason FROM r WHERE reason IS NOT NULL
"""
