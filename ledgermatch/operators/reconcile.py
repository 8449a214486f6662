"""Linking payments to the purchase intent behind them, and classifying the gaps.

The link is ledger-driven: every staged payment yields exactly one fact, and
an intent with no payment yields none.  A payment's intent is the staged
event whose event_id equals its ext_id and whose event_name is exactly
'purchase_intent'; user ids are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.money import MONEY_TYPE, cents, money
from ledgermatch.functions.parsing import minute_number

FACT_COLUMNS = [
    "tx_id",
    "tx_timestamp",
    "user_id",
    "status",
    "server_amount",
    "ext_id",
    "event_id",
    "client_timestamp",
    "intent_value",
    "product_id",
    "reconciliation_status",
    "amount_delta",
    "server_after_client",
    "lag_minutes",
    "report_date",
]

STATUSES = ["confirmed_revenue", "intent_but_failed", "unattributed_server_tx", "failed_unattributed"]


def purchase_intents(events: DataFrame, *more: str) -> DataFrame:
    """The only events a payment may match; filtered before the join."""
    return events.where(F.col("event_name") == "purchase_intent").select(
        "event_id",
        *more,
        F.col("event_timestamp").alias("client_timestamp"),
        "intent_value",
        "product_id",
    )


def link_transactions(txns: DataFrame, intents: DataFrame) -> DataFrame:
    """Left join of payments to intents on ext_id = event_id.

    Payments without an ext_id cannot match, but in a shuffled join every
    NULL key would hash to the same partition, and unlinked payments are a
    large share of the ledger.  They join on a per-payment stand-in key
    instead, which spreads them like any other key, and the extra condition
    `ext_id IS NOT NULL` guarantees they stay unmatched.  One join, one pass
    over each staged feed.
    """
    pay = txns.select(
        "tx_id",
        "tx_timestamp",
        "user_id",
        "status",
        F.col("amount").alias("server_amount"),
        "ext_id",
        F.coalesce(F.col("ext_id"), F.concat(F.lit("\u0000unlinked:"), F.col("tx_id"))).alias("_link_key"),
    )
    cond = (pay["_link_key"] == intents["event_id"]) & pay["ext_id"].isNotNull()
    return pay.join(intents, cond, "left").drop("_link_key")


def classify(ext_id: Column, status: Column) -> Column:
    """The four-way reconciliation status; NULL for any other payment status.

    It depends on ext_id being present, not on the join having matched, so a
    dangling link on a completed payment still counts as confirmed.
    """
    has_link = ext_id.isNotNull()
    return (
        F.when(has_link & (status == "completed"), "confirmed_revenue")
        .when(has_link & (status == "failed"), "intent_but_failed")
        .when(~has_link & (status == "completed"), "unattributed_server_tx")
        .when(~has_link & (status == "failed"), "failed_unattributed")
    )


def amount_delta(server_amount: Column, intent_value: Column) -> Column:
    """server_amount - coalesce(intent_value, 0), exact, half up to cents."""
    return cents(money(server_amount) - F.coalesce(money(intent_value), F.lit(0).cast(MONEY_TYPE)))


def causal_order(tx_ts: Column, client_ts: Column) -> Column:
    """True when the payment is stamped at or after its intent; NULL when unmatched."""
    return tx_ts >= client_ts


def settlement_lag(client_ts: Column, tx_ts: Column) -> Column:
    """Signed count of minute boundaries crossed from intent to payment."""
    return minute_number(tx_ts) - minute_number(client_ts)


def fct_reconciliation(stg_server_logs: DataFrame, stg_client_events: DataFrame) -> DataFrame:
    """One fact row per staged payment, linked, classified and measured."""
    linked = link_transactions(stg_server_logs, purchase_intents(stg_client_events))
    return linked.select(
        "tx_id",
        "tx_timestamp",
        "user_id",
        "status",
        "server_amount",
        "ext_id",
        "event_id",
        "client_timestamp",
        "intent_value",
        "product_id",
        classify(F.col("ext_id"), F.col("status")).alias("reconciliation_status"),
        amount_delta(F.col("server_amount"), F.col("intent_value")).alias("amount_delta"),
        causal_order(F.col("tx_timestamp"), F.col("client_timestamp")).alias("server_after_client"),
        settlement_lag(F.col("client_timestamp"), F.col("tx_timestamp")).alias("lag_minutes"),
        F.to_date("tx_timestamp").alias("report_date"),
    )
