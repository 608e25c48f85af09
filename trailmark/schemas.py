"""Schemas and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields a client sends for one event, in their stored order.
RAW_COLUMNS = (
    "event_id",
    "user_id",
    "timestamp",
    "event_type",
    "page_path",
    "device",
    "duration_seconds",
)

RAW = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS[:-1]]
    + [T.StructField("duration_seconds", T.DoubleType(), True)]
)

# The raw fields as text, used when a source may carry numbers in text fields
# or quoted numbers in the duration field (the JSON lake).
RAW_AS_TEXT = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

# Columns of the landed Parquet lake: the raw fields plus the batch they came in.
LAKE_COLUMNS = RAW_COLUMNS + ("dt", "object_key", "received_at")

LAKE = T.StructType(
    [
        *RAW.fields,
        T.StructField("dt", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_timestamp", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("page_path", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("duration_seconds", T.DoubleType(), True),
    ]
)
STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)

# Model defaults: the user id given to traffic without one, the dwell time in
# seconds that a view must exceed to count as highly engaged, and the device
# types the data tests accept.
ANONYMOUS = "ANONYMOUS"
HIGH_ENGAGEMENT_SECONDS = 30
ACCEPTED_DEVICES = ("desktop", "mobile", "tablet")

# Event types of the purchase funnel.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CLICK_SIGNUP = "click_signup"
CHECKOUT_SUCCESS = "checkout_success"

# Table and view names of the models.
STAGING_TABLE = "stg_clickstream_events"
PAGEVIEWS_TABLE = "fct_pageviews"
DIM_USERS_TABLE = "dim_users"
DIM_PAGES_TABLE = "dim_pages"
INTERACTIONS_TABLE = "fct_user_interactions"
MART_VIEW = "mart_daily_engagement"
