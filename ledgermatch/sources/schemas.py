"""Declared schemas of the raw feeds, the lookups and the audit replies.

Text leaves (timestamp, value, amount) stay strings on read: some deliveries
are malformed, and reading them as typed values would silently turn a bad
row into NULLs instead of a quarantined row with a reason.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PROPERTIES = StructType(
    [
        StructField("url", StringType()),
        StructField("source", StringType()),
        StructField("product_id", StringType()),
        StructField("value", StringType()),
        StructField("currency", StringType()),
        StructField("discount_code", StringType()),
        StructField("referrer", StringType()),
    ]
)

CLIENT_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("event_name", StringType()),
        StructField("properties", PROPERTIES),
        StructField("received_at", TimestampType()),
        StructField("batch_file", StringType()),
    ]
)

META = StructType(
    [
        StructField("ext_id", StringType()),
        StructField("gateway", StringType()),
        StructField("attempt", IntegerType()),
    ]
)

SERVER_LOGS = StructType(
    [
        StructField("tx_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("status", StringType()),
        StructField("amount", StringType()),
        StructField("meta", META),
        StructField("received_at", TimestampType()),
        StructField("batch_file", StringType()),
    ]
)

EVENT_TYPES = StructType(
    [
        StructField("event_name", StringType()),
        StructField("description", StringType()),
        StructField("funnel_stage", StringType()),
        StructField("funnel_order", IntegerType()),
    ]
)

TRAFFIC_SOURCES = StructType(
    [
        StructField("traffic_source", StringType()),
        StructField("channel_type", StringType()),
        StructField("is_paid", BooleanType()),
    ]
)

AUDIT_RESPONSES = StructType(
    [
        StructField("run_id", StringType()),
        StructField("position", IntegerType()),
        StructField("text", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

RAW = {
    "client_events": CLIENT_EVENTS,
    "server_logs": SERVER_LOGS,
    "event_types": EVENT_TYPES,
    "traffic_sources": TRAFFIC_SOURCES,
    "audit_responses": AUDIT_RESPONSES,
}
