"""Report datasets and the documented audit investigations.

Top-k queries sort by a unique key last, so ties at the cut never make the
result depend on partitioning; Spark plans `orderBy(...).limit(k)` as a
distributed top-k (TakeOrderedAndProject) that keeps k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.money import MONEY_TYPE, cents, money, sum_money
from ledgermatch.operators import staging

DATE_TEXT = "yyyy-MM-dd"


def _date_text(c: str) -> F.Column:
    return F.date_format(c, DATE_TEXT)


def revenue_summary_feed(summary: DataFrame) -> DataFrame:
    """The summary as the audit and report read it: text dates, cents, fixed order.

    Status order is byte order (so 'TOTAL' precedes the lower-case statuses)
    with a NULL status last.
    """
    return summary.select(
        _date_text("report_date").alias("report_date"),
        "reconciliation_status",
        "tx_count",
        cents(money("server_revenue")).alias("server_revenue"),
        cents(money("client_declared_revenue")).alias("client_declared_revenue"),
        cents(money("revenue_delta")).alias("revenue_delta"),
    ).orderBy(F.col("report_date").asc_nulls_last(), F.col("reconciliation_status").asc_nulls_last())


def top_anomalies(recon: DataFrame, k: int = 25) -> DataFrame:
    """Largest payments that are not confirmed revenue (NULL statuses drop out)."""
    s = F.col("reconciliation_status")
    return (
        recon.where(s.isNotNull() & (s != "confirmed_revenue"))
        .orderBy(F.col("server_amount").desc_nulls_last(), F.col("tx_id").asc_nulls_last())
        .limit(k)
        .select(
            "tx_id",
            "ext_id",
            "status",
            cents(money("server_amount")).alias("server_amount"),
            cents(F.coalesce(money("intent_value"), F.lit(0).cast(MONEY_TYPE))).alias("intent_value"),
            cents(money("amount_delta")).alias("amount_delta"),
            "reconciliation_status",
            _date_text("report_date").alias("report_date"),
        )
    )


def status_totals(summary: DataFrame) -> DataFrame:
    """Whole-period totals per status from the daily summary, TOTAL rows left out."""
    s = F.col("reconciliation_status")
    return (
        summary.where(s.isNull() | (s != "TOTAL"))
        .groupBy("reconciliation_status")
        .agg(
            F.sum("tx_count").cast("long").alias("tx_count"),
            cents(sum_money("server_revenue")).alias("server_revenue"),
            cents(sum_money("client_declared_revenue")).alias("client_declared_revenue"),
        )
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Loaded events per event name as delivered, most frequent first."""
    return (
        events.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("event_name").asc_nulls_last())
    )


def tx_status_counts(txns: DataFrame) -> DataFrame:
    """Loaded payments per status as delivered, in byte order."""
    return (
        txns.groupBy("status").agg(F.count(F.lit(1)).alias("payments")).orderBy(F.col("status").asc_nulls_last())
    )


def failed_intents(recon: DataFrame, k: int = 10) -> DataFrame:
    """Largest payments that failed after the client recorded an intent."""
    return (
        recon.where(F.col("reconciliation_status") == "intent_but_failed")
        .orderBy(F.col("server_amount").desc_nulls_last(), F.col("tx_id").asc_nulls_last())
        .limit(k)
        .select(
            "tx_id",
            "ext_id",
            "user_id",
            "status",
            cents(money("server_amount")).alias("server_amount"),
            cents(money("intent_value")).alias("intent_value"),
            "reconciliation_status",
            _date_text("report_date").alias("report_date"),
        )
    )


DEFAULT_INSPECT_IDS = ("tx_1000", "tx_1001", "tx_1002", "tx_1003", "tx_1004", "tx_1005")


def inspect_transactions(recon: DataFrame, tx_ids=DEFAULT_INSPECT_IDS) -> DataFrame:
    """Link, status and amount for chosen payments, ordered by id as text."""
    ids = sorted(set(tx_ids))
    return (
        recon.where(F.col("tx_id").isin(ids))
        .select(
            "tx_id",
            "ext_id",
            "status",
            cents(money("server_amount")).alias("server_amount"),
            "reconciliation_status",
        )
        .orderBy("tx_id")
    )


def causality_violation_count(recon: DataFrame) -> DataFrame:
    """One row: payments stamped strictly before their matched intent."""
    return recon.agg(F.count_if(~F.col("server_after_client")).alias("causality_violations"))


def conversions_without_intent(journey: DataFrame, k: int = 10) -> DataFrame:
    """User-days with a completed payment but no intent that day, by revenue."""
    return (
        journey.where(F.col("had_conversion") & ~F.col("had_purchase_intent"))
        .orderBy(F.col("server_revenue").desc_nulls_last(), "user_id", "activity_date")
        .limit(k)
        .select(
            "user_id",
            "activity_date",
            "had_page_view",
            "had_add_to_cart",
            "had_purchase_intent",
            "had_conversion",
            cents(money("server_revenue")).alias("server_revenue"),
        )
    )


def _gap_measures(with_confirmed: bool = False):
    status = F.col("reconciliation_status")
    over = sum_money("intent_value", status == "intent_but_failed")
    under = sum_money("server_amount", status == "unattributed_server_tx")
    cols = [over.alias("_over"), under.alias("_under")]
    if with_confirmed:
        cols.append(sum_money("server_amount", status == "confirmed_revenue").alias("_confirmed"))
    return cols


def net_impact(recon: DataFrame) -> DataFrame:
    """Whole-period client overcount, server undercount and net surplus."""
    return recon.agg(*_gap_measures()).select(
        cents("_over").alias("client_overcount"),
        cents("_under").alias("server_undercount"),
        cents(F.col("_under") - F.col("_over")).alias("net_server_surplus"),
    )


def ghost_revenue_by_user(recon: DataFrame, users=None) -> DataFrame:
    """Per user: confirmed revenue, client-declared value and ghost revenue."""
    status = F.col("reconciliation_status")
    src = recon if users is None else recon.where(F.col("user_id").isin(list(users)))
    return src.groupBy("user_id").agg(
        cents(sum_money("server_amount", status == "confirmed_revenue")).alias("server_confirmed"),
        cents(sum_money("intent_value")).alias("client_declared"),
        cents(sum_money("server_amount", status == "unattributed_server_tx")).alias("ghost_revenue"),
    )


def gap_by(recon: DataFrame, dims: list[str], with_confirmed: bool = False) -> DataFrame:
    """Net impact per group: overcount, undercount (and confirmed) and net surplus."""
    agg = recon.groupBy(*dims).agg(*_gap_measures(with_confirmed))
    cols = [*dims, cents("_over").alias("client_overcount"), cents("_under").alias("server_undercount")]
    if with_confirmed:
        cols.append(cents("_confirmed").alias("confirmed"))
    cols.append(cents(F.col("_under") - F.col("_over")).alias("net_server_surplus"))
    return agg.select(*cols)


def gap_by_dimension(recon: DataFrame, dims: list[str]) -> DataFrame:
    """Net impact per user, day, product or any other fact columns."""
    return gap_by(recon, dims)


def gap_by_product(recon: DataFrame) -> DataFrame:
    return gap_by(recon, ["product_id"], with_confirmed=True)


def gap_by_user_day(recon: DataFrame) -> DataFrame:
    return gap_by(recon, ["user_id", "report_date"])


def audit_context(summary_feed: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The two datasets a one-shot audit prompt carries, as ordered JSON records.

    Both inputs are small by construction (one row per day and status, and a
    top-k), so numbering them with a global window is cheap.
    """
    from pyspark.sql import Window

    s = summary_feed.select(
        F.lit("revenue_summary").alias("section"),
        F.row_number()
        .over(Window.orderBy(F.col("report_date").asc_nulls_last(), F.col("reconciliation_status").asc_nulls_last()))
        .alias("ordinal"),
        F.to_json(F.struct(*summary_feed.columns), {"ignoreNullFields": "false"}).alias("record"),
    )
    a = anomalies.select(
        F.lit("top_anomalies").alias("section"),
        F.row_number().over(Window.orderBy(F.col("server_amount").desc(), F.col("tx_id"))).alias("ordinal"),
        F.to_json(F.struct(*anomalies.columns), {"ignoreNullFields": "false"}).alias("record"),
    )
    return s.unionByName(a)


def kept_with_meta(raw_server_logs: DataFrame) -> DataFrame:
    """Staged payments with gateway and attempt of the very ledger row that was kept."""
    meta = F.struct(F.col("meta.gateway").alias("gateway"), F.col("meta.attempt").alias("attempt")).alias("meta")
    rows = staging.flatten_server_logs(staging.cluster_by_key(raw_server_logs, "tx_id"), meta)
    kept = staging.latest_per_key(rows.withColumn("valid", F.col("reject_reason").isNull()), "tx_id", ["valid", *staging.server_order(), "meta"])
    return kept.where("valid").select("tx_id", *staging.SERVER_TIEBREAK, "meta.gateway", "meta.attempt")


def revenue_by_gateway(payments: DataFrame) -> DataFrame:
    """Per gateway: payments, settled and failed amounts, and settled revenue without a client link."""
    completed = F.col("status") == "completed"
    return payments.groupBy("gateway").agg(
        F.count(F.lit(1)).alias("payments"),
        cents(sum_money("amount", completed)).alias("settled_revenue"),
        cents(sum_money("amount", F.col("status") == "failed")).alias("failed_amount"),
        cents(sum_money("amount", completed & F.col("ext_id").isNull())).alias("unlinked_revenue"),
    )


def retry_outcomes(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Per intent with several payments: how they began and ended, what a retry recovered and what was charged twice.

    An intent has few payments, so their list is small; intents with one are
    dropped before the join.
    """
    one = F.struct("tx_timestamp", F.col("attempt").isNull().alias("last"), "attempt", "tx_id", "status", "amount")
    tries = payments.where(F.col("ext_id").isNotNull()).groupBy(F.col("ext_id").alias("event_id")).agg(F.sort_array(F.collect_list(one)).alias("tries")).where(F.size("tries") > 1)
    intents = events.where(F.col("event_name") == "purchase_intent").select("event_id")
    done = F.filter("tries", lambda t: t.status == "completed")
    first = F.get(done, F.lit(0))
    twice = F.aggregate(F.slice(done, 2, F.greatest(F.size(done), F.lit(1))), F.lit(0).cast(MONEY_TYPE), lambda total, t: (total + t.amount.cast(MONEY_TYPE)).cast(MONEY_TYPE))
    return tries.join(intents, "event_id", "left_semi").select(
        "event_id",
        F.size("tries").cast("long").alias("payments"),
        F.col("tries")[0].status.alias("first_status"),
        F.element_at("tries", -1).status.alias("final_status"),
        F.when(first.attempt > 1, cents(money(first.amount))).otherwise(0.0).alias("recovered_amount"),
        cents(twice).alias("double_charged_amount"),
    )


def audit_reliability(verified: DataFrame) -> DataFrame:
    """Per category and stated confidence: how findings held up, and estimated next to final impact of the confirmed ones."""
    status, confirmed = F.col("status"), F.col("status") == "confirmed"
    return verified.groupBy("category", "confidence").agg(
        F.count(F.lit(1)).alias("findings"),
        *[F.count_if(status == s).alias(s) for s in ("confirmed", "retracted", "revised", "unverified")],
        F.count_if(confirmed & ~F.col("evidence_ok")).alias("confirmed_without_evidence"),
        cents(sum_money("estimated_impact_usd", confirmed)).alias("estimated_impact_usd"),
        cents(sum_money("final_impact_usd", confirmed)).alias("final_impact_usd"),
    )
