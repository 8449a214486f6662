"""The intermediate models and the six marts.

Every mart aggregates each side to its output grain first and only then
joins, so joins see one row per key and the hot monitoring account cannot
skew them.  Aggregations run partial (map-side) before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.money import MONEY_TYPE, cents, ratio_half_up, sum_money

PAGE_VIEW, ADD_TO_CART, PURCHASE_INTENT = "page_view", "add_to_cart", "purchase_intent"


def _is(name: str):
    return F.col("event_name") == name


#: Definitions of the two intermediate models; published as views, so they are always current.
INT_EVENTS_ENRICHED = """
select event_id, event_timestamp, user_id, e.event_name, url, e.traffic_source, product_id, intent_value,
    funnel_stage, funnel_order, channel_type, is_paid
from {stg_client_events} e
left join {event_types} t on e.event_name = t.event_name
left join {traffic_sources} s on e.traffic_source = s.traffic_source
"""
INT_USER_TRANSACTION_SUMMARY = f"""
select user_id, count(*) as total_txns, count_if(status = 'completed') as completed_txns, count_if(status = 'failed') as failed_txns,
    cast(round(sum(case when status = 'completed' then cast(amount as {MONEY_TYPE}) end), 2) as double) as total_revenue,
    cast(round(avg(cast(amount as {MONEY_TYPE})), 2) as double) as avg_tx_amount,
    min(tx_timestamp) as first_tx_at, max(tx_timestamp) as last_tx_at
from {{stg_server_logs}} group by user_id
"""


def int_events_enriched(events: DataFrame, event_types: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Staged events with funnel stage/order and channel/paid flag attached.

    Exact, case-sensitive matches; unknown or NULL keys give NULL attributes.
    Both lookups are small, so Spark broadcasts them by their size.
    """
    return events.sparkSession.sql(INT_EVENTS_ENRICHED, stg_client_events=events, event_types=event_types, traffic_sources=traffic_sources)


def int_user_transaction_summary(txns: DataFrame) -> DataFrame:
    """Per payer: counts by status, completed revenue, mean amount, first and last time."""
    return txns.sparkSession.sql(INT_USER_TRANSACTION_SUMMARY, stg_server_logs=txns)


def daily_revenue_by_status(recon: DataFrame) -> DataFrame:
    """Per day and status: exact measures before rounding (also used for totals)."""
    return recon.groupBy("report_date", "reconciliation_status").agg(
        F.count(F.lit(1)).alias("tx_count"),
        sum_money("server_amount").alias("_server"),
        sum_money("intent_value").alias("_client"),
    )


def fct_revenue_summary(recon: DataFrame) -> DataFrame:
    """Daily revenue by status plus one TOTAL row per day, no grand total.

    One scan with grouping sets; a subtotal row is told apart from a genuine
    NULL status by grouping(), never by the NULL itself.
    """
    agg = recon.groupingSets(
        [["report_date", "reconciliation_status"], ["report_date"]], "report_date", "reconciliation_status"
    ).agg(
        F.count(F.lit(1)).alias("tx_count"),
        sum_money("server_amount").alias("_server"),
        sum_money("intent_value").alias("_client"),
        F.grouping("reconciliation_status").alias("_is_total"),
    )
    return agg.select(
        "report_date",
        F.when(F.col("_is_total") == 1, F.lit("TOTAL"))
        .otherwise(F.col("reconciliation_status"))
        .alias("reconciliation_status"),
        "tx_count",
        cents("_server").alias("server_revenue"),
        cents("_client").alias("client_declared_revenue"),
        cents(F.col("_server") - F.col("_client")).alias("revenue_delta"),
    )


def client_daily_activity(enriched: DataFrame) -> DataFrame:
    """Per user-day: funnel counts, distinct products, intent value, modal source and channel.

    One aggregation.  The distinct products of a user-day are collected as
    sets, which stay small because they are bounded by the catalog, not by
    the number of events; separate distinct aggregates would make Spark copy
    every event once per distinct column.

    A user has few events a day, so there is little to sum up before the
    shuffle: the events themselves, cut to what is needed, take less room than
    partial sets and counts of values.
    """
    intent = _is(PURCHASE_INTENT)
    cart = _is(ADD_TO_CART)
    events = enriched.select(
        "user_id",
        F.to_date("event_timestamp").alias("activity_date"),
        "event_name",
        F.when(cart | intent, F.col("product_id")).alias("product_id"),
        F.when(intent, F.col("intent_value")).alias("intent_value"),
        "traffic_source",
        "channel_type",
        "is_paid",
    )
    return events.repartition("user_id", "activity_date").groupBy("user_id", "activity_date").agg(
        F.count_if(_is(PAGE_VIEW)).alias("page_views"),
        F.count_if(cart).alias("add_to_cart_count"),
        F.size(F.collect_set(F.when(cart, F.col("product_id")))).cast("long").alias("unique_products_carted"),
        F.count_if(intent).alias("purchase_intent_count"),
        F.size(F.collect_set(F.when(intent, F.col("product_id")))).cast("long").alias("unique_products_intented"),
        sum_money("intent_value", intent).alias("_intent_value"),
        F.mode("traffic_source", True).alias("primary_traffic_source"),
        F.mode("channel_type", True).alias("primary_channel_type"),
        F.bool_or("is_paid").alias("any_paid_session"),
    )


def server_daily_activity(txns: DataFrame) -> DataFrame:
    """Per user-day: payment counts and completed-only revenue."""
    completed = F.col("status") == "completed"
    return txns.groupBy("user_id", F.to_date("tx_timestamp").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(completed).alias("completed_txns"),
        F.count_if(F.col("status") == "failed").alias("failed_txns"),
        sum_money("amount", completed).alias("_server_revenue"),
    )


def fct_user_journey(enriched: DataFrame, txns: DataFrame) -> DataFrame:
    """Per user and day: client funnel next to the ledger outcome, with stage flags."""
    c = client_daily_activity(enriched)
    s = server_daily_activity(txns)
    j = combine_on_keys(c, s, ["user_id", "activity_date"])
    z = F.lit(0).cast("long")
    out = j.select(
        "user_id",
        "activity_date",
        F.coalesce("page_views", z).alias("page_views"),
        F.coalesce("add_to_cart_count", z).alias("add_to_cart_count"),
        F.coalesce("unique_products_carted", z).alias("unique_products_carted"),
        F.coalesce("purchase_intent_count", z).alias("purchase_intent_count"),
        F.coalesce("unique_products_intented", z).alias("unique_products_intented"),
        F.coalesce(cents("_intent_value"), F.lit(0.0)).alias("total_intent_value"),
        "primary_traffic_source",
        "primary_channel_type",
        F.coalesce("any_paid_session", F.lit(False)).alias("any_paid_session"),
        F.coalesce("total_txns", z).alias("total_txns"),
        F.coalesce("completed_txns", z).alias("completed_txns"),
        F.coalesce("failed_txns", z).alias("failed_txns"),
        F.coalesce(cents("_server_revenue"), F.lit(0.0)).alias("server_revenue"),
    )
    return out.select(
        "*",
        (F.col("page_views") > 0).alias("had_page_view"),
        (F.col("add_to_cart_count") > 0).alias("had_add_to_cart"),
        (F.col("purchase_intent_count") > 0).alias("had_purchase_intent"),
        (F.col("completed_txns") > 0).alias("had_conversion"),
    )


def user_event_summary(enriched: DataFrame) -> DataFrame:
    """Per user: first and last event, counts by type and the modal traffic source."""
    return enriched.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is(PAGE_VIEW)).alias("page_views"),
        F.count_if(_is(ADD_TO_CART)).alias("add_to_cart_count"),
        F.count_if(_is(PURCHASE_INTENT)).alias("purchase_intent_count"),
        F.mode("traffic_source", True).alias("primary_traffic_source"),
    )


def dim_users(enriched: DataFrame, txns: DataFrame) -> DataFrame:
    """Every user seen by either system, zero-filled, with presence flags."""
    c = user_event_summary(enriched).withColumn("_c", F.lit(True))
    s = int_user_transaction_summary(txns).withColumn("_s", F.lit(True))
    j = combine_on_keys(c, s, ["user_id"])
    z = F.lit(0).cast("long")
    return j.select(
        "user_id",
        "first_event_at",
        "last_event_at",
        F.coalesce("total_events", z).alias("total_events"),
        F.coalesce("page_views", z).alias("page_views"),
        F.coalesce("add_to_cart_count", z).alias("add_to_cart_count"),
        F.coalesce("purchase_intent_count", z).alias("purchase_intent_count"),
        "primary_traffic_source",
        F.coalesce("total_txns", z).alias("total_txns"),
        F.coalesce("completed_txns", z).alias("completed_txns"),
        F.coalesce("failed_txns", z).alias("failed_txns"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("avg_tx_amount", F.lit(0.0)).alias("avg_tx_amount"),
        "first_tx_at",
        "last_tx_at",
        F.col("_c").isNotNull().alias("has_client_activity"),
        F.col("_s").isNotNull().alias("has_server_activity"),
    )


def dim_products(enriched: DataFrame) -> DataFrame:
    """Every product on any event: carts, intents, distinct users, value and rate.

    Distinct users come from one row per (product, user), which also spreads
    a hot product's events over many tasks before they meet in one group.
    """
    cart, intent = _is(ADD_TO_CART), _is(PURCHASE_INTENT)
    per_user = (
        enriched.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "user_id")
        .agg(
            F.count_if(cart).alias("_carts"),
            F.count_if(intent).alias("_intents"),
            sum_money("intent_value", intent, zero=False).alias("_value"),
            F.count(F.when(intent, F.col("intent_value"))).alias("_values"),
        )
    )
    agg = per_user.groupBy("product_id").agg(
        F.sum("_carts").cast("long").alias("total_add_to_cart"),
        F.count_if(F.col("_carts") > 0).alias("unique_users_carted"),
        F.sum("_intents").cast("long").alias("total_purchase_intents"),
        F.count_if(F.col("_intents") > 0).alias("unique_users_intented"),
        F.sum("_value").alias("_value"),
        F.sum("_values").alias("_values"),
    )
    return agg.select(
        "product_id",
        "total_add_to_cart",
        "unique_users_carted",
        "total_purchase_intents",
        "unique_users_intented",
        F.coalesce(cents("_value"), F.lit(0.0)).alias("total_intent_value"),
        F.coalesce(cents(F.col("_value") / F.col("_values")), F.lit(0.0)).alias("avg_intent_value"),
        ratio_half_up("total_purchase_intents", "total_add_to_cart", 3).alias("cart_to_intent_rate"),
    )


def dim_dates(txns: DataFrame) -> DataFrame:
    """Gap-free calendar over the ledger's first to last day (UTC)."""
    bounds = txns.agg(F.min(F.to_date("tx_timestamp")).alias("lo"), F.max(F.to_date("tx_timestamp")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    dow = (F.dayofweek("date_day") - 1).cast("int")
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day_of_month"),
        dow.alias("day_of_week_num"),
        F.date_format("date_day", "EEEE").alias("day_of_week_name"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def key_universe(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Distinct union of the key columns across frames."""
    out = frames[0].select(*keys)
    for f in frames[1:]:
        out = out.unionByName(f.select(*keys))
    return out.distinct()


def combine_on_keys(left: DataFrame, right: DataFrame, keys: list[str], defaults: dict | None = None) -> DataFrame:
    """All keys seen on either side with both summaries attached, measures zero-filled.

    A full outer join on non-null keys is the same as joining both sides to
    their key union, without materializing the union.
    """
    j = left.join(right, keys, "full")
    if not defaults:
        return j
    return j.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in j.columns])
