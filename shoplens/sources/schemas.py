"""Declared schemas of the six shop tables.

Every reader passes these schemas explicitly, so a file with an unexpected
layout fails at read time instead of silently changing a result, and Spark
never has to infer types by sampling files.
"""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("created_timestamp", T.TimestampNTZType()),
])

CATALOG_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("list_price", T.DecimalType(12, 2)),
    T.StructField("availability", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_timestamp", T.TimestampNTZType()),
])

LINE_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

WEB_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("received_time", T.TimestampNTZType()),
])

ITEM_FIELD_HISTORY = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("changed_timestamp", T.TimestampNTZType()),
    T.StructField("changed_by_user_id", T.LongType()),
])

SCHEMAS = {
    "users": USERS,
    "catalog_items": CATALOG_ITEMS,
    "purchases": PURCHASES,
    "line_items": LINE_ITEMS,
    "web_events": WEB_EVENTS,
    "item_field_history": ITEM_FIELD_HISTORY,
}

# The identifying first column of each table.
TABLE_KEYS = {
    "users": "id",
    "catalog_items": "id",
    "purchases": "id",
    "line_items": "id",
    "web_events": "id",
    "item_field_history": "record_id",
}
