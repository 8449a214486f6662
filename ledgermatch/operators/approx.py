"""Sketch-based approximate measures.

Distinct counts use Theta sketches (theta_sketch_agg) and quantiles use
Greenwald-Khanna summaries (percentile_approx).  Both are mergeable partial
aggregates: each task keeps a bounded sketch per group, so memory does not
grow with the number of rows and a hot user or product cannot blow up a task.

A Theta sketch with 2^16 nominal entries is exact until a group holds 65,536
distinct values and has a relative standard error of 1/256 (0.39%) beyond,
so the 2% bound sits five standard errors out.  HyperLogLog++ was measured
off by one on groups of a few dozen users, which breaks a 2% bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the Theta sketch's nominal entries.
THETA_LG_ENTRIES = 16
# percentile_approx accuracy: rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c, lg_entries: int = THETA_LG_ENTRIES):
    """Estimated distinct non-null values of a column, as a double."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_entries)).cast("double")


def approx_daily_active_users(stg_events: DataFrame, stg_txns: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per UTC date: approximate distinct client users and paying users."""
    c = stg_events.groupBy(F.to_date("event_timestamp").alias("activity_date")).agg(
        approx_distinct("user_id", lg_entries).alias("client_users")
    )
    s = stg_txns.groupBy(F.to_date("tx_timestamp").alias("activity_date")).agg(
        approx_distinct("user_id", lg_entries).alias("payers")
    )
    return c.join(s, "activity_date", "full").select(
        "activity_date",
        F.coalesce("client_users", F.lit(0)).cast("double").alias("client_users"),
        F.coalesce("payers", F.lit(0)).cast("double").alias("payers"),
    )


def approx_lag_quantiles(recon: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day over matched facts: exact pair count and approximate lag percentiles."""
    q = F.percentile_approx("lag_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = (
        recon.where(F.col("event_id").isNotNull())
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    )
    return agg.select(
        "report_date",
        "pairs",
        F.col("_q")[0].cast("long").alias("p50_lag"),
        F.col("_q")[1].cast("long").alias("p90_lag"),
        F.col("_q")[2].cast("long").alias("p99_lag"),
    )


def approx_product_reach(stg_events: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per product: approximate distinct users reached, and users with a purchase intent."""
    intent = F.col("event_name") == "purchase_intent"
    return (
        stg_events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            approx_distinct("user_id", lg_entries).alias("users_reached"),
            F.coalesce(approx_distinct(F.when(intent, F.col("user_id")), lg_entries), F.lit(0.0)).alias("intent_users"),
        )
    )
