"""Brand spelling, country of each subscriber and revenue per country.

A brand matches a ``brand_countries`` row when both are equal after trimming
outer white space, Unicode NFC and ignoring case.  The brand table is a small
dimension; the planner broadcasts it on its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boxwise.functions.text import brand_key, canonical_region, empty_to_null, nfc, trim_space
from boxwise.operators.overview import orders_per_customer
from boxwise.schemas import SUBSCRIBER_COLUMNS


def _brand_dim(brand_countries: DataFrame) -> DataFrame:
    return brand_countries.select(brand_key(F.col("brand")).alias("_bkey"),
                                  F.col("brand").alias("_canon"), "country")


def with_country(subscribers: DataFrame, brand_countries: DataFrame) -> DataFrame:
    """customer_id, brand as stored and its country (NULL when unmatched), rows kept."""
    keyed = subscribers.select("customer_id", "brand", brand_key(F.col("brand")).alias("_bkey"))
    return (keyed.join(_brand_dim(brand_countries), "_bkey", "left")
            .select("customer_id", "brand", "country"))


def normalize_subscriber_text(subscribers: DataFrame, brand_countries: DataFrame) -> DataFrame:
    """Every subscriber row with canonical brand and region spellings.

    brand: trimmed and NFC; the brand table's spelling when it matches ignoring
    case.  region: town before the first comma, trimmed, NFC, title case.
    Empty results are NULL.
    """
    clean = nfc(trim_space(F.col("brand")))
    keyed = subscribers.select(
        *[c for c in SUBSCRIBER_COLUMNS if c not in ("brand", "region")],
        clean.alias("_brand"), canonical_region(F.col("region")).alias("region"))
    joined = keyed.join(_brand_dim(brand_countries),
                        F.lower(F.col("_brand")) == F.col("_bkey"), "left")
    brand = empty_to_null(F.coalesce(F.col("_canon"), F.col("_brand")))
    return joined.select(*[brand.alias(c) if c == "brand" else F.col(c)
                           for c in SUBSCRIBER_COLUMNS])


def revenue_by_country(orders: DataFrame, lookup: DataFrame,
                       brand_countries: DataFrame) -> DataFrame:
    """Orders and revenue per country of the subscriber's brand (NULL: unmatched).

    Orders are reduced per customer, then per stored brand value, before the
    brand is canonicalised, so the text work runs on a handful of rows.
    """
    per_brand = (orders_per_customer(orders)
                 .join(lookup.select("customer_id", "brand"), "customer_id")
                 .groupBy("brand")
                 .agg(F.sum("orders").alias("orders"), F.sum("revenue_nok").alias("revenue_nok")))
    mapped = per_brand.withColumn("_bkey", brand_key(F.col("brand"))) \
        .join(_brand_dim(brand_countries), "_bkey", "left")
    return mapped.groupBy("country").agg(F.sum("orders").alias("orders"),
                                         F.sum("revenue_nok").alias("revenue_nok"))


DIM_SQL = """
dim AS (SELECT lower(nfc_normalize(trim(brand))) AS bkey, brand AS canon, country
        FROM brand_countries)
"""

# Reference SQL (DuckDB).
WITH_COUNTRY_SQL = "WITH " + DIM_SQL + """
SELECT s.customer_id, s.brand, d.country FROM subscribers s
LEFT JOIN dim d ON lower(nfc_normalize(trim(s.brand))) = d.bkey
"""

REVENUE_BY_COUNTRY_SQL = """
WITH d0 AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d0.* FROM d0 JOIN (SELECT customer_id FROM d0 GROUP BY customer_id
                                     HAVING count(*) = 1) k USING (customer_id)),
""" + DIM_SQL + """
SELECT d.country, count(*) AS orders, sum(o.box_price_nok) AS revenue_nok
FROM box_orders o JOIN lookup l USING (customer_id)
LEFT JOIN dim d ON lower(nfc_normalize(trim(l.brand))) = d.bkey
GROUP BY d.country
"""

NORMALIZE_SUBSCRIBER_TEXT_SQL = "WITH " + DIM_SQL + """,
t AS (SELECT *, nfc_normalize(trim(brand)) AS b,
             nfc_normalize(trim(split_part(region, ',', 1))) AS town FROM subscribers)
SELECT customer_id,
       nullif(coalesce(d.canon, t.b), '') AS brand,
       nullif(array_to_string(list_transform(string_split(town, ' '),
           lambda w: array_to_string(list_transform(string_split(w, '-'),
               lambda p: upper(p[1]) || lower(p[2:])), '-')), ' '), '') AS region,
       plan_meals, signup_week, in_experiment, got_discount
FROM t LEFT JOIN dim d ON lower(t.b) = d.bkey
"""
