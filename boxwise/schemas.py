"""Declared schemas of the source tables (no inference on load)."""

from pyspark.sql import types as T

SUBSCRIBERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("plan_meals", T.IntegerType()),
    T.StructField("signup_week", T.IntegerType()),
    T.StructField("in_experiment", T.BooleanType()),
    T.StructField("got_discount", T.BooleanType()),
])

BOX_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("n_meals", T.IntegerType()),
    T.StructField("box_price_nok", T.DoubleType()),
    T.StructField("delivered_on_time", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

# Raw lines of landed order files: every field is still text.
ORDER_FEED = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("week", T.StringType()),
    T.StructField("n_meals", T.StringType()),
    T.StructField("box_price_nok", T.StringType()),
    T.StructField("delivered_on_time", T.StringType()),
])

BRAND_COUNTRIES = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("country", T.StringType()),
])

SOURCE_SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "box_orders": BOX_ORDERS,
    "order_feed": ORDER_FEED,
    "brand_countries": BRAND_COUNTRIES,
}

ORDER_COLUMNS = [f.name for f in BOX_ORDERS.fields]
SUBSCRIBER_COLUMNS = [f.name for f in SUBSCRIBERS.fields]

# The five point-in-time churn features, in model order.
FEATURES = ["weeks_since_last_order", "orders_last_8w", "late_last_8w",
            "tenure_weeks", "avg_meals"]
