"""What brought users to the shop, and the visits they made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.money import MONEY_TYPE, cents, sum_money
from ledgermatch.functions.parsing import wall_micros
from ledgermatch.operators.marts import ADD_TO_CART, PAGE_VIEW, PURCHASE_INTENT
from ledgermatch.operators.reconcile import classify

#: Length of the pieces a user's time line is cut into.
SLOT_MICROS = 3_600_000_000
GAP_MINUTES = 30


def last_touch_attribution(payments: DataFrame, events: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Every completed payment with the traffic source that last brought its payer before it.

    Payments and touches share one time line per user, along which the latest
    touch is carried forward; there is no join of payments with events.  The
    time line is cut into hours, so a busy user is spread over many tasks, and
    an hour without a touch so far takes the last one of the hours before.
    """
    paid = payments.where(F.col("status") == "completed").select(
        "user_id", wall_micros(F.col("tx_timestamp")).alias("at"), "tx_id", "amount", F.lit(None).cast("timestamp_ntz").alias("touch_at"), F.lit(None).cast("string").alias("traffic_source")
    )
    touches = events.where(F.col("traffic_source").isNotNull()).select(
        "user_id", wall_micros(F.col("event_timestamp")).alias("at"), F.col("event_timestamp").alias("touch_at"), "traffic_source"
    )
    rows = paid.unionByName(touches, allowMissingColumns=True).withColumn("slot", F.floor(F.col("at") / SLOT_MICROS))
    rows = rows.withColumn("touch", F.when(F.col("traffic_source").isNotNull(), F.struct("touch_at", "traffic_source")))
    # of touches at one moment the smallest source comes last, and payments come after them
    order = [F.col("at"), F.col("tx_id").isNotNull(), F.col("traffic_source").desc()]
    in_slot = Window.partitionBy("user_id", "slot").orderBy(*order)
    seen = rows.withColumn("last_touch", F.last("touch", ignorenulls=True).over(in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = seen.withColumn("is_end", F.lead("at").over(in_slot).isNull()).where("is_end").select("user_id", "slot", "last_touch")
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("user_id", "slot", F.last("last_touch", ignorenulls=True).over(earlier).alias("carried"))
    touched = seen.where(F.col("tx_id").isNotNull()).join(carried, ["user_id", "slot"]).withColumn("touch", F.coalesce("last_touch", "carried"))
    channels = traffic_sources.select("traffic_source", "channel_type", "is_paid")
    return touched.select("tx_id", "user_id", "amount", "touch.touch_at", "touch.traffic_source").join(channels, "traffic_source", "left").select(
        "tx_id", "user_id", "amount", "touch_at", "traffic_source", "channel_type", "is_paid"
    )


def fct_sessions(enriched: DataFrame, payments: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: a user's events without a pause of more than `gap_minutes`.

    Events within one slot as long as the gap always share a session.  So they
    are summed up by user and slot first, map-side, and only slots are ordered:
    a user has no more of them than the period has gaps, however busy they are.
    """
    gap = gap_minutes * 60_000_000
    sales = payments.where(classify(F.col("ext_id"), F.col("status")) == "confirmed_revenue")
    sales = sales.groupBy(F.col("ext_id").alias("event_id")).agg(sum_money("amount").alias("settled"))
    at, name = wall_micros(F.col("event_timestamp")), F.col("event_name")
    slots = (
        enriched.select("event_id", "user_id", name, "event_timestamp", "traffic_source", "is_paid", F.floor(at / max(gap, 1)).alias("slot"))
        .join(sales, "event_id", "left")
        .groupBy("user_id", "slot", "traffic_source")
        .agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(name == PAGE_VIEW).alias("page_views"),
            F.count_if(name == ADD_TO_CART).alias("add_to_cart_count"),
            F.count_if(name == PURCHASE_INTENT).alias("purchase_intent_count"),
            F.coalesce(F.bool_or("is_paid"), F.lit(False)).alias("paid"),
            F.sum(F.when(name == PURCHASE_INTENT, F.col("settled"))).cast(MONEY_TYPE).alias("settled"),
        )
    )
    line = Window.partitionBy("user_id").orderBy("slot")
    slots = slots.withColumn("before", F.max("last_at").over(line.rangeBetween(Window.unboundedPreceding, -1)))
    slots = slots.withColumn("begin", F.min("first_at").over(line.rangeBetween(0, 0)))
    starts = F.col("before").isNull() | (wall_micros(F.col("begin")) - wall_micros(F.col("before")) > gap)
    slots = slots.withColumn("session_start", F.max(F.when(starts, F.col("begin"))).over(line.rangeBetween(Window.unboundedPreceding, 0)))
    entry = F.min(F.when(F.col("traffic_source").isNotNull(), F.struct("first_at", "traffic_source")))
    return slots.groupBy("user_id", "session_start").agg(
        F.max("last_at").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("events", "page_views", "add_to_cart_count", "purchase_intent_count")],
        entry["traffic_source"].alias("entry_source"),
        F.bool_or("paid").alias("any_paid_session"),
        cents(F.coalesce(F.sum("settled"), F.lit(0))).alias("settled_revenue"),
    )
