"""The two lookup tables: event name to funnel stage, traffic source to channel.

Both are tiny, so Spark broadcasts them in joins; the choice is left to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.sources import schemas


def typed_event_types(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("event_name").cast("string"),
        F.col("description").cast("string"),
        F.col("funnel_stage").cast("string"),
        F.col("funnel_order").cast("int"),
    )


def typed_traffic_sources(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("traffic_source").cast("string"),
        F.col("channel_type").cast("string"),
        F.col("is_paid").cast("boolean"),
    )


def load_seeds(spark: SparkSession, event_types_path: str, traffic_sources_path: str, fmt: str = "parquet"):
    """Load both lookups with typed columns from parquet or headered CSV files."""
    if fmt == "csv":
        et = spark.read.option("header", True).schema(schemas.EVENT_TYPES).csv(event_types_path)
        ts = spark.read.option("header", True).schema(schemas.TRAFFIC_SOURCES).csv(traffic_sources_path)
    else:
        et = spark.read.schema(schemas.EVENT_TYPES).parquet(event_types_path)
        ts = spark.read.schema(schemas.TRAFFIC_SOURCES).parquet(traffic_sources_path)
    return typed_event_types(et), typed_traffic_sources(ts)
