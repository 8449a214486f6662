"""Finding the purchase intent behind payments that lost their client link.

A payment without ext_id may still belong to an intent of the same user and
amount shortly before it.  Such pairs are accepted by smallest time
difference, and each side is used once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.money import money, whole_cents
from ledgermatch.functions.parsing import wall_micros
from ledgermatch.operators.reconcile import classify, purchase_intents

MAX_LAG_MINUTES = 60


def unlinked_sales(payments: DataFrame) -> DataFrame:
    """Completed payments without a client link."""
    return payments.where(classify(F.col("ext_id"), F.col("status")) == "unattributed_server_tx")


def free_intents(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Purchase intents that no completed payment links to."""
    taken = payments.where(classify(F.col("ext_id"), F.col("status")) == "confirmed_revenue").select(F.col("ext_id").alias("event_id"))
    return purchase_intents(events, "user_id").join(taken, "event_id", "left_anti")


def recover_lost_links(payments: DataFrame, events: DataFrame, max_lag_minutes: int = MAX_LAG_MINUTES) -> DataFrame:
    """One row per unlinked sale, with the free intent it most likely settles, else NULL.

    A pair fits when user and cents are equal and the payment comes 0 to
    `max_lag_minutes` after the intent.  Accepting pairs by smallest time
    difference (then tx_id, then event_id) is the same as closing brackets:
    along the time line of one user and amount, every payment takes the latest
    intent that is still open.  So no pairs are formed.  The number of open
    intents so far gives each row a level; a payment's intent is the row before
    it on its level, if it is near enough.

    Time lines are cut into slots at least as long as the greatest lag, so a
    busy user is spread over many tasks: each slot starts from the balance of
    the earlier ones, and intents are also shown to the next slot.
    """
    slot_micros = max(max_lag_minutes, 60) * 60_000_000
    sales = unlinked_sales(payments).select(
        "user_id", whole_cents(money("amount")).alias("cents"), F.lit(1).alias("is_sale"), wall_micros(F.col("tx_timestamp")).alias("at"),
        "tx_id", F.to_date("tx_timestamp").alias("report_date"), F.col("amount").alias("server_amount"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("timestamp_ntz").alias("client_timestamp"),
    )
    intents = free_intents(payments, events).where(F.col("intent_value").isNotNull()).select(
        "user_id", whole_cents(money("intent_value")).alias("cents"), F.lit(0).alias("is_sale"), wall_micros(F.col("client_timestamp")).alias("at"),
        "event_id", "client_timestamp",
    )
    line = ["user_id", "cents"]
    step = 1 - 2 * F.col("is_sale")
    # at one moment, intents come before payments, and the smallest ids are paired first
    order = [F.col("at"), F.col("is_sale"), F.col("event_id").desc(), F.col("tx_id")]
    rows = sales.unionByName(intents, allowMissingColumns=True).withColumn("slot", F.floor(F.col("at") / slot_micros))

    earlier = Window.partitionBy(*line).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    opened = rows.groupBy(*line, "slot").agg(F.sum(step).alias("change"))
    opened = opened.select(*line, "slot", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("open_before"))
    balance = F.col("open_before") + F.sum(step).over(Window.partitionBy(*line, "slot").orderBy(*order))
    levels = rows.join(opened, [*line, "slot"]).withColumn("level", balance + F.col("is_sale"))

    shown = F.when(F.col("is_sale") == 1, F.array("slot")).otherwise(F.array("slot", F.col("slot") + 1))
    beside = Window.partitionBy(*line, "level", "slot").orderBy(*order)
    before = F.lag(F.struct("event_id", "client_timestamp", "at")).over(beside)
    paired = levels.withColumn("slot", F.explode(shown)).withColumn("intent", before).where(F.col("is_sale") == 1)
    near = F.col("intent.event_id").isNotNull() & (F.col("at") - F.col("intent.at") <= max_lag_minutes * 60_000_000)
    return paired.select(
        "tx_id", "user_id", "report_date", "server_amount",
        F.when(near, F.col("intent.event_id")).alias("event_id"),
        F.when(near, F.col("intent.client_timestamp")).alias("client_timestamp"),
    )
