"""The feeds as they stood at any time: versions of a row, and figures as first reported.

A key's state at a time is that of its newest valid delivery so far, so its
whole history follows from one pass over the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.money import cents, money, sum_money
from ledgermatch.functions.parsing import utc_wall_time
from ledgermatch.operators.reconcile import classify
from ledgermatch.operators.staging import client_order, server_order

PAYMENT_STATE = ["tx_timestamp", "user_id", "status", "amount", "ext_id"]
#: The part of an event's state that a payment's figures depend on.
INTENT_STATE = ["event_name", "intent_value"]
CLOSE_HOURS = 6


def versions(flat: DataFrame, key: str, order: list[str], state: list[str]) -> DataFrame:
    """key, valid_from, valid_to and the state columns: one row per period without a change.

    `flat` is a flattened feed.  Invalid deliveries and those that change
    nothing start no row; valid_to is NULL for the current state.
    """
    line = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    valid = flat.where(F.col("reject_reason").isNull())
    # of deliveries at one moment only the newest is ever current
    last = valid.withColumn("next_at", F.lead("received_at").over(line)).where(F.col("next_at").isNull() | (F.col("next_at") > F.col("received_at")))
    before = last.withColumn("is_first", F.lag(F.lit(False), 1, True).over(line)).withColumn("old", F.lag(F.struct(*state)).over(line))
    changed = before.where(F.col("is_first") | ~F.col("old").eqNullSafe(F.struct(*state)))
    return changed.select(key, F.col("received_at").alias("valid_from"), F.lead("received_at").over(line).alias("valid_to"), *state)


def payment_history(server_flat: DataFrame) -> DataFrame:
    """Every state of every payment with the time it was valid."""
    return versions(server_flat, "tx_id", server_order(), PAYMENT_STATE)


def _held(as_of: str, start: str, end: str):
    """Whether a version is the current one by all that was received before `as_of` (NULL: by everything)."""
    final = F.col(as_of).isNull() & F.col(end).isNull()
    return final | ((F.col(start) < F.col(as_of)) & (F.col(end).isNull() | (F.col(end) >= F.col(as_of))))


def revenue_restatements(server_flat: DataFrame, client_flat: DataFrame, close_hours: int = CLOSE_HOURS) -> DataFrame:
    """Each day's revenue by status as reported `close_hours` after its end, next to the final figures.

    A version of a payment counts in one day's report only, that of its own
    date, if it was current when that day closed; and in the final figures if
    it still is.  Its intent is looked up among the event's versions as of the
    same moment.  So one pass serves all days, whatever their number.
    """
    payments = payment_history(server_flat).withColumn("report_date", F.to_date("tx_timestamp"))
    # received_at is an instant; wall times in UTC make the close independent of the session's zone
    payments = payments.withColumn("valid_from", utc_wall_time(F.col("valid_from"))).withColumn("valid_to", utc_wall_time(F.col("valid_to")))
    midnight = F.date_add("report_date", 1).cast("timestamp_ntz")
    closed = F.timestamp_add("HOUR", F.lit(close_hours), midnight)
    reported = payments.withColumn("as_of", F.explode(F.array(closed, F.lit(None).cast("timestamp_ntz")))).where(_held("as_of", "valid_from", "valid_to"))
    events = versions(client_flat, "event_id", client_order(), INTENT_STATE).where(F.col("event_name") == "purchase_intent").select(
        "event_id", utc_wall_time(F.col("valid_from")).alias("intent_from"), utc_wall_time(F.col("valid_to")).alias("intent_to"), "intent_value"
    )
    # unlinked payments get a key of their own, so that they don't meet in one task
    link = F.coalesce("ext_id", F.concat(F.lit("\u0000unlinked:"), F.col("tx_id")))
    facts = reported.withColumn("link", link).join(
        events, (F.col("link") == F.col("event_id")) & F.col("ext_id").isNotNull() & _held("as_of", "intent_from", "intent_to"), "left"
    ).select("report_date", classify(F.col("ext_id"), F.col("status")).alias("reconciliation_status"), "amount", "intent_value", F.col("as_of").isNull().alias("is_final"))

    final = F.col("is_final")
    figures = facts.groupingSets([["report_date", "reconciliation_status"], ["report_date"]], "report_date", "reconciliation_status").agg(
        F.grouping("reconciliation_status").alias("is_total"),
        F.count_if(~final).alias("reported_tx_count"),
        F.count_if(final).alias("final_tx_count"),
        cents(sum_money("amount", ~final)).alias("reported_server_revenue"),
        cents(sum_money("amount", final)).alias("final_server_revenue"),
        cents(sum_money("intent_value", ~final)).alias("reported_client_declared_revenue"),
        cents(sum_money("intent_value", final)).alias("final_client_declared_revenue"),
    )
    return figures.withColumn("reconciliation_status", F.when(F.col("is_total") == 1, "TOTAL").otherwise(F.col("reconciliation_status"))).drop("is_total").withColumn(
        "restated_revenue", cents(money("final_server_revenue") - money("reported_server_revenue"))
    )
