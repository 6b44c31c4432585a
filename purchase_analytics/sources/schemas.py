"""Declared schemas of the inputs and of the daily purchase history."""

from pyspark.sql import types as T

PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("prod_item_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("release_date", T.DateType()),
])

PRODUCT_ITEM_SCHEMA = T.StructType([
    T.StructField("prod_item_id", T.LongType()),
    T.StructField("purchase_value", T.DecimalType(18, 2)),
])

PURCHASE_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("purchase_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("buyer_id", T.StringType()),
    T.StructField("producer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("purchase_value", T.StringType()),
])

ITEM_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("purchase_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("prod_item_id", T.LongType()),
])

EXTRA_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("purchase_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("subsidiaria", T.StringType()),
])

# Names under which a feed may carry a column, in the order in which they count. A feed without
# any time column has its events at the end of their landing day.
TIME_NAMES = ("event_ts", "transaction_ts", "updated_at", "ingestion_ts")
FEED_TIME = {"purchase_feed": "event_ts", "item_feed": "updated_at", "extra_info_feed": "ingestion_ts"}
KNOWN_NAMES = {**{time: TIME_NAMES for time in FEED_TIME.values()}, "subsidiaria": ("subsidiary", "subsidiaria")}

# Feed columns that may be missing; they read as NULL.
OPTIONAL_COLUMNS = ("prod_item_id", "subsidiaria")
# Feed columns without which no event can be placed.
REQUIRED_COLUMNS = ("purchase_id", "transaction_date")

# The daily purchase history: one row per purchase and snapshot date.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), False),
    T.StructField("buyer_id", T.StringType()),
    T.StructField("producer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_paid", T.BooleanType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("gmv", T.DecimalType(18, 2)),
    T.StructField("src_purchase_ts", T.TimestampType()),
    T.StructField("src_items_ts", T.TimestampType()),
    T.StructField("src_extra_ts", T.TimestampType()),
])

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Business fields carried forward from prior state when the day's event lacks them.
BUSINESS_COLUMNS = ["buyer_id", "producer_id", "order_date", "release_date", "status",
                    "is_paid", "subsidiary", "gmv"]
SOURCE_TS_COLUMNS = ["src_purchase_ts", "src_items_ts", "src_extra_ts"]

FACT_GMV_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("subsidiaria", T.StringType()),
    T.StructField("valor_gmv", T.DoubleType()),
])



def _late(feed: T.StructType) -> T.StructType:
    """The rows of a feed that came in late files, with the day on which their file arrived."""
    return T.StructType([*feed.fields, T.StructField("arrived_on", T.DateType())])


TABLE_SCHEMAS = {
    "purchase": PURCHASE_SCHEMA,
    "product_item": PRODUCT_ITEM_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
    "item_feed": ITEM_FEED_SCHEMA,
    "extra_info_feed": EXTRA_FEED_SCHEMA,
    "consolidated_purchase_daily": SNAPSHOT_SCHEMA,
    "fact_historic_gmv": FACT_GMV_SCHEMA,
    "late_purchase_feed": _late(PURCHASE_FEED_SCHEMA),
    "late_item_feed": _late(ITEM_FEED_SCHEMA),
    "late_extra_info_feed": _late(EXTRA_FEED_SCHEMA),
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as file readers return it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
