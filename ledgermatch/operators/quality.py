"""Data-quality checks.  Each check returns its violations; zero rows is a pass.

The suite runner computes every not-null and accepted-values count of a
table in a single aggregation pass over it, and each uniqueness check as one
grouped count, then stacks the per-check results into one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.money import MONEY_TYPE, money

EVENT_NAMES = ["page_view", "add_to_cart", "purchase_intent"]
PAYMENT_STATUSES = ["completed", "failed"]
RECONCILIATION_STATUSES = ["confirmed_revenue", "intent_but_failed", "unattributed_server_tx", "failed_unattributed"]

CLIENT_REQUIRED = ["event_id", "timestamp", "user_id", "event_name"]
SERVER_REQUIRED = ["tx_id", "timestamp", "user_id", "status", "amount"]


# generic checks ----------------------------------------------------------------
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Values outside the list, with counts; NULL is not a violation."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# checks on the facts ---------------------------------------------------------------
def dangling_links(recon: DataFrame) -> DataFrame:
    """Payments whose link resolves to no purchase intent."""
    return recon.where(F.col("ext_id").isNotNull() & F.col("event_id").isNull()).select(
        "tx_id", "ext_id", "status", "server_amount"
    )


def amount_drift(recon: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Confirmed payments whose |amount_delta| is strictly above `tolerance`, compared in decimals."""
    tol = F.lit(str(tolerance)).cast(MONEY_TYPE)
    return recon.where(
        (F.col("reconciliation_status") == "confirmed_revenue") & (F.abs(money("amount_delta")) > tol)
    ).select("tx_id", "ext_id", "server_amount", "intent_value", "amount_delta")


def causality_violations(recon: DataFrame) -> DataFrame:
    """Payments stamped strictly before the intent they settle."""
    return recon.where(~F.col("server_after_client")).select(
        "tx_id", "ext_id", "client_timestamp", "tx_timestamp", "lag_minutes"
    )


# checks on the raw feeds -------------------------------------------------------------
def _content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("received_at", "batch_file")]


def duplicate_keys(raw: DataFrame, feed: str, key: str) -> DataFrame:
    """Keys delivered more than once: copies, and distinct row contents among them.

    Rows are first collapsed per (key, content) with a partial aggregate, so
    only one row per distinct version crosses the shuffle.
    """
    content = _content_columns(raw)
    versions = raw.where(F.col(key).isNotNull()).groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select(F.lit(feed).alias("feed"), F.col(key).alias("record_id"), "copies", "versions")
    )


def null_required_fields(raw: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Per required field: rows where it is NULL (an empty string is not NULL)."""
    agg = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot([], columns, "column_name", "null_rows")
    return stacked.select(
        F.lit(feed).alias("feed"),
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def unknown_values(stg_events: DataFrame, stg_txns: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Staged values outside their accepted lists, with how many rows hold each."""
    name = check_accepted_values(stg_events, "event_name", EVENT_NAMES).select(
        F.lit("stg_client_events").alias("table_name"), F.lit("event_name").alias("column_name"), "value", "rows"
    )
    status = check_accepted_values(stg_txns, "status", PAYMENT_STATUSES).select(
        F.lit("stg_server_logs").alias("table_name"), F.lit("status").alias("column_name"), "value", "rows"
    )
    keys = traffic_sources.select(F.col("traffic_source").alias("value")).where(F.col("value").isNotNull()).distinct()
    src = (
        stg_events.where(F.col("traffic_source").isNotNull())
        .groupBy(F.col("traffic_source").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(keys, "value", "left_anti")
        .select(F.lit("stg_client_events").alias("table_name"), F.lit("traffic_source").alias("column_name"), "value", "rows")
    )
    return name.unionByName(status).unionByName(src)


# the suite -------------------------------------------------------------------------------
# (table, unique columns, not-null columns, accepted-values columns with their lists)
STANDARD_SUITE = [
    ("stg_client_events", ["event_id"], ["event_id", "event_timestamp", "user_id", "event_name"], {"event_name": EVENT_NAMES}),
    ("stg_server_logs", ["tx_id"], ["tx_id", "tx_timestamp", "user_id", "status", "amount"], {"status": PAYMENT_STATUSES}),
    ("event_types", ["event_name"], ["event_name", "funnel_order"], {"event_name": EVENT_NAMES}),
    ("traffic_sources", ["traffic_source"], ["traffic_source", "channel_type"], {}),
    ("dim_users", ["user_id"], ["user_id"], {}),
    ("dim_products", ["product_id"], ["product_id"], {}),
    ("dim_dates", ["date_day"], ["date_day"], {}),
    ("fct_user_journey", [], ["user_id", "activity_date"], {}),
    ("fct_reconciliation", ["tx_id"], ["tx_id", "reconciliation_status"], {"reconciliation_status": RECONCILIATION_STATUSES}),
    ("fct_revenue_summary", [], ["report_date", "reconciliation_status"], {}),
]
FACT_CHECKS = {"dangling_links": dangling_links, "amount_drift": amount_drift, "causality_violations": causality_violations}


def _result(check_type: str, table: str, column: str | None, failures) -> DataFrame:
    return failures.select(
        F.lit(check_type).alias("check_type"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], suite=STANDARD_SUITE) -> DataFrame:
    """One row per check: check_type, table_name, column_name, failures, status."""
    parts: list[DataFrame] = []
    for table, unique_cols, not_null_cols, accepted in suite:
        df = tables[table]
        aggs, labels = [], []
        for c in not_null_cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{len(aggs)}"))
            labels.append(("not_null", c))
        for c, values in accepted.items():
            aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values)).alias(f"n{len(aggs)}"))
            labels.append(("accepted_values", c))
        if aggs:
            names = [f"n{i}" for i in range(len(aggs))]
            stacked = df.agg(*aggs).unpivot([], names, "_k", "failures")
            kind = F.element_at(F.create_map(*[x for n, (k, _) in zip(names, labels) for x in (F.lit(n), F.lit(k))]), F.col("_k"))
            col = F.element_at(F.create_map(*[x for n, (_, c) in zip(names, labels) for x in (F.lit(n), F.lit(c))]), F.col("_k"))
            parts.append(
                stacked.select(
                    kind.alias("check_type"),
                    F.lit(table).alias("table_name"),
                    col.alias("column_name"),
                    F.col("failures").cast("long").alias("failures"),
                )
            )
        for c in unique_cols:
            dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(_result("unique", table, c, dup))
    recon = tables["fct_reconciliation"]
    for name, fn in FACT_CHECKS.items():
        parts.append(_result(name, "fct_reconciliation", None, fn(recon).agg(F.count(F.lit(1)).alias("failures"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def check_suite_result(report: DataFrame) -> DataFrame:
    """How many checks of a report ran, passed and failed, and whether the data passes overall."""
    failed = F.count_if(F.col("status") == "fail")
    return report.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        failed.alias("failed"),
        F.when(failed == 0, "pass").otherwise("fail").alias("overall"),
    )


# load checks ------------------------------------------------------------------------
def load_stats(flat: DataFrame, keyed: DataFrame, feed: str, key: str) -> DataFrame:
    """Raw rows read, distinct keys, rows rejected, rows loaded and duplicates removed."""
    src = flat.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct(key).alias("distinct_source_keys"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
    )
    loaded = keyed.agg(F.count(F.lit(1)).alias("loaded_rows"))
    return src.crossJoin(loaded).select(
        F.lit(feed).alias("feed"),
        "source_rows",
        "distinct_source_keys",
        "rejected_rows",
        "loaded_rows",
        (F.col("source_rows") - F.col("rejected_rows") - F.col("loaded_rows")).alias("duplicates_removed"),
    )


def missing_keys(raw: DataFrame, keyed: DataFrame, feed: str, key: str) -> DataFrame:
    """Source keys with no loaded row (every copy failed validation), with their copies."""
    counted = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    return counted.join(keyed.select(key), key, "left_anti").select(
        F.lit(feed).alias("feed"), F.col(key).alias("record_id"), "copies"
    )


def check_load_counts(client_flat: DataFrame, client_keyed: DataFrame, server_flat: DataFrame, server_keyed: DataFrame) -> DataFrame:
    """Loaded rows against distinct valid source keys, overall and for purchase intents."""
    valid_c = client_flat.where(F.col("reject_reason").isNull())
    valid_s = server_flat.where(F.col("reject_reason").isNull())
    intent = F.col("event_name") == "purchase_intent"
    c_exp = valid_c.agg(
        F.count_distinct("event_id").alias("all"),
        F.count_distinct(F.when(intent, F.col("event_id"))).alias("intent"),
    )
    c_got = client_keyed.agg(F.count(F.lit(1)).alias("all_l"), F.count_if(intent).alias("intent_l"))
    s_exp = valid_s.agg(F.count_distinct("tx_id").alias("s"))
    s_got = server_keyed.agg(F.count(F.lit(1)).alias("s_l"))
    wide = c_exp.crossJoin(c_got).crossJoin(s_exp).crossJoin(s_got)
    rows = wide.select(
        F.explode(
            F.array(
                F.struct(F.lit("client_events").alias("scope"), F.col("all").alias("expected"), F.col("all_l").alias("loaded")),
                F.struct(F.lit("client_events:purchase_intent").alias("scope"), F.col("intent").alias("expected"), F.col("intent_l").alias("loaded")),
                F.struct(F.lit("server_logs").alias("scope"), F.col("s").alias("expected"), F.col("s_l").alias("loaded")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "scope",
        F.col("expected").cast("long").alias("expected"),
        F.col("loaded").cast("long").alias("loaded"),
        (F.col("expected") == F.col("loaded")).alias("passed"),
    )
