"""Profiling and investigation queries over the raw feeds, staged tables and facts.

Window functions here only ever run over small pre-aggregated inputs (one
row per day) or within bounded partitions (payment-id ranges); nothing
sorts a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.money import MONEY_TYPE, cents, money, ratio_half_up, sum_money, whole_cents
from ledgermatch.functions.parsing import minute_number, utc_wall_time

PROPERTIES = ["url", "source", "product_id", "value", "currency", "discount_code", "referrer"]
DROPPED_PROPERTIES = ["currency", "discount_code", "referrer"]


def property_inventory(raw_events: DataFrame) -> DataFrame:
    """Which payload fields occur per event type and how often; marks those the load drops."""
    agg = raw_events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("event_rows"),
        *[F.count_if(F.col(f"properties.{p}").isNotNull()).alias(p) for p in PROPERTIES],
    )
    stacked = agg.unpivot(["event_name", "event_rows"], PROPERTIES, "property", "rows")
    return stacked.where(F.col("rows") > 0).select(
        "event_name",
        "property",
        F.col("rows").cast("long").alias("rows"),
        "event_rows",
        ratio_half_up("rows", "event_rows", 4).alias("share"),
        F.col("property").isin(DROPPED_PROPERTIES).alias("dropped"),
    )


def duplicate_profile(raw_events: DataFrame) -> DataFrame:
    """Per event type: how duplication inflates the raw feed.

    Collapses rows to (event_name, event_id, content) first, so a key's
    identical copies shrink map-side before any shuffle.
    """
    content = [c for c in raw_events.columns if c not in ("received_at", "batch_file")]
    versions = raw_events.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("event_name", "event_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    agg = per_key.groupBy("event_name").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("copies") > 1).alias("duplicated_keys"),
        F.count_if((F.col("copies") > 1) & (F.col("versions") == 1)).alias("identical_keys"),
    )
    return agg.select(
        "event_name",
        "rows",
        "distinct_keys",
        "duplicated_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"),
        "identical_keys",
        (F.col("duplicated_keys") - F.col("identical_keys")).alias("conflicting_keys"),
        ratio_half_up(F.col("rows") - F.col("distinct_keys"), F.col("distinct_keys"), 4).alias("inflation"),
    )


# Payment ids per range when finding runs; each range is sorted in one task.
ID_RANGE = 1 << 20


def attribution_blocks(txns: DataFrame, id_range: int = ID_RANGE) -> DataFrame:
    """Runs of linked and unlinked payments in numeric payment-id order.

    Runs are first found inside fixed id ranges (one window partition per
    range), collapsed to one row per local run, and then stitched across
    range borders using a per-range summary, which has one row per range.
    """
    n = F.regexp_extract("tx_id", r"^tx_(\d+)$", 1)
    p = txns.where(F.col("tx_id").rlike(r"^tx_\d+$")).select(
        "tx_id",
        n.cast("decimal(38,0)").alias("n"),
        F.col("ext_id").isNotNull().alias("linked"),
        "amount",
    )
    p = p.withColumn("bucket", F.floor(F.col("n") / id_range).cast("long"))
    w = Window.partitionBy("bucket").orderBy("n")
    starts = p.withColumn("_prev", F.lag("linked").over(w)).withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("linked")), 1).otherwise(0)
    )
    local = starts.withColumn("run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = local.groupBy("bucket", "run").agg(
        F.first("linked").alias("linked"),
        F.min_by("tx_id", "n").alias("first_tx_id"),
        F.min("n").alias("first_n"),
        F.max_by("tx_id", "n").alias("last_tx_id"),
        F.count(F.lit(1)).alias("tx_count"),
        sum_money("amount").alias("_amount"),
    )
    per_bucket = runs.groupBy("bucket").agg(
        F.max("run").alias("runs"),
        F.min_by("linked", "run").alias("first_linked"),
        F.max_by("linked", "run").alias("last_linked"),
    )
    wb = Window.orderBy("bucket")
    stitched = (
        per_bucket.withColumn("_prev_last", F.lag("last_linked").over(wb))
        .withColumn("cont", F.coalesce(F.col("_prev_last") == F.col("first_linked"), F.lit(False)).cast("long"))
        .withColumn("_new_runs", F.col("runs") - F.col("cont"))
        .withColumn("base", F.coalesce(F.sum("_new_runs").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("bucket", "cont", "base")
    )
    g = runs.join(stitched, "bucket").withColumn("global_run", F.col("base") + F.col("run") - F.col("cont"))
    out = g.groupBy("global_run").agg(
        F.first("linked").alias("linked"),
        F.min_by("first_tx_id", "first_n").alias("first_tx_id"),
        F.max_by("last_tx_id", "first_n").alias("last_tx_id"),
        F.sum("tx_count").cast("long").alias("tx_count"),
        F.sum("_amount").alias("_amount"),
    )
    return out.select("linked", "first_tx_id", "last_tx_id", "tx_count", cents("_amount").alias("amount"))


def link_coverage(stg_events: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Per event type: events referenced by no, one, or several payments."""
    refs = stg_txns.where(F.col("ext_id").isNotNull()).groupBy(F.col("ext_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("_refs")
    )
    j = stg_events.select("event_id", "event_name").join(refs, "event_id", "left")
    r = F.coalesce(F.col("_refs"), F.lit(0))
    return j.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(r == 0).alias("unreferenced"),
        F.count_if(r == 1).alias("referenced_once"),
        F.count_if(r >= 2).alias("referenced_more"),
    )


def link_quality(recon: DataFrame) -> DataFrame:
    """Over matched pairs per status: pairs, exact amount matches, lag extremes, causal pairs."""
    return (
        recon.where(F.col("event_id").isNotNull())
        .groupBy("reconciliation_status")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(money("amount_delta") == 0).alias("exact_amount_matches"),
            F.min("lag_minutes").alias("min_lag_minutes"),
            F.max("lag_minutes").alias("max_lag_minutes"),
            F.count_if(F.col("server_after_client")).alias("causal_pairs"),
        )
    )


def _comparison_measures():
    status = F.col("reconciliation_status")
    return [
        sum_money("intent_value", F.col("event_id").isNotNull()).alias("_intent"),
        sum_money("server_amount", status == "confirmed_revenue").alias("_attributed"),
        sum_money("server_amount", status == "unattributed_server_tx").alias("_unattributed"),
    ]


def daily_revenue_comparison(recon: DataFrame) -> DataFrame:
    """Per day plus one overall row (report_date NULL): intent, attributed, unattributed, gap."""
    agg = recon.rollup("report_date").agg(*_comparison_measures(), F.grouping("report_date").alias("_all"))
    return agg.select(
        F.when(F.col("_all") == 0, F.col("report_date")).alias("report_date"),
        cents("_intent").alias("client_intent"),
        cents("_attributed").alias("attributed"),
        cents("_unattributed").alias("unattributed"),
        cents(F.col("_intent") - F.col("_attributed")).alias("gap"),
    )


def daily_concentration(recon: DataFrame) -> DataFrame:
    """Each day's share of all intent value and its rank by gap (1, 2, 2, 4).

    The windows run over the per-day aggregate, one row per day.
    """
    daily = recon.groupBy("report_date").agg(*_comparison_measures())
    daily = daily.select(
        "report_date",
        cents("_intent").alias("client_intent"),
        cents(F.col("_intent") - F.col("_attributed")).alias("gap"),
        whole_cents("_intent").alias("_intent_cents"),
    )
    everything = Window.partitionBy()
    return daily.select(
        "report_date",
        "client_intent",
        "gap",
        ratio_half_up("_intent_cents", F.sum("_intent_cents").over(everything), 4).alias("intent_share"),
        F.rank().over(Window.orderBy(F.col("gap").desc())).cast("int").alias("gap_rank"),
    )


def explain_discrepancy(recon: DataFrame, target: float = 200.00, k: int = 5) -> DataFrame:
    """Failed intents whose value is closest to a reported discrepancy."""
    dist = F.abs(money("intent_value") - F.lit(str(target)).cast(MONEY_TYPE))
    return (
        recon.where((F.col("reconciliation_status") == "intent_but_failed") & F.col("intent_value").isNotNull())
        .select("tx_id", "ext_id", "user_id", "report_date", "intent_value", dist.alias("_dist"))
        .orderBy("_dist", "tx_id")
        .limit(k)
        .select(
            "tx_id",
            "ext_id",
            "user_id",
            "report_date",
            cents(money("intent_value")).alias("intent_value"),
            cents("_dist").alias("distance"),
        )
    )


def power_users(recon: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most confirmed payments, and their confirmed revenue."""
    confirmed = recon.where(F.col("reconciliation_status") == "confirmed_revenue")
    agg = confirmed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("confirmed_txns"), sum_money("server_amount").alias("_rev")
    )
    return (
        agg.orderBy(F.col("confirmed_txns").desc(), F.col("_rev").desc(), F.col("user_id").asc_nulls_last())
        .limit(k)
        .select("user_id", "confirmed_txns", cents("_rev").alias("confirmed_revenue"))
    )


BRIDGE_LINES = ["client_intents", "confirmed_revenue", "intent_but_failed", "unattributed_server_tx", "failed_unattributed", "settled_revenue"]


def revenue_bridge(stg_events: DataFrame, recon: DataFrame) -> DataFrame:
    """From client intent value to settled revenue: six lines of count and amount."""
    intents = stg_events.where(F.col("event_name") == "purchase_intent").agg(
        F.count(F.lit(1)).alias("client_intents_n"), sum_money("intent_value").alias("client_intents_a")
    )
    s = F.col("reconciliation_status")
    facts = recon.agg(
        *[
            x
            for name in BRIDGE_LINES[1:5]
            for x in (F.count_if(s == name).alias(f"{name}_n"), sum_money("server_amount", s == name).alias(f"{name}_a"))
        ],
        F.count_if(F.col("status") == "completed").alias("settled_revenue_n"),
        sum_money("server_amount", F.col("status") == "completed").alias("settled_revenue_a"),
    )
    wide = intents.crossJoin(facts)
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("line"), F.col(f"{n}_n").alias("n"), F.col(f"{n}_a").alias("a"))
                    for n in BRIDGE_LINES
                ]
            )
        ).alias("r")
    )
    return rows.select(
        F.col("r.line").alias("line"), F.col("r.n").cast("long").alias("tx_count"), cents("r.a").alias("amount")
    )


def funnel_dropoff(journey: DataFrame) -> DataFrame:
    """User-days reaching each stage and stage-to-stage rates, per channel and overall."""
    agg = journey.rollup("primary_channel_type").agg(
        F.grouping("primary_channel_type").alias("_total"),
        F.count(F.lit(1)).alias("user_days"),
        F.count_if("had_page_view").alias("with_page_view"),
        F.count_if("had_add_to_cart").alias("with_add_to_cart"),
        F.count_if("had_purchase_intent").alias("with_purchase_intent"),
        F.count_if("had_conversion").alias("with_conversion"),
    )
    return agg.select(
        (F.col("_total") == 1).alias("is_total"),
        F.when(F.col("_total") == 0, F.col("primary_channel_type")).alias("primary_channel_type"),
        "user_days",
        "with_page_view",
        "with_add_to_cart",
        "with_purchase_intent",
        "with_conversion",
        ratio_half_up("with_add_to_cart", "with_page_view", 4).alias("view_to_cart"),
        ratio_half_up("with_purchase_intent", "with_add_to_cart", 4).alias("cart_to_intent"),
        ratio_half_up("with_conversion", "with_purchase_intent", 4).alias("intent_to_conversion"),
        (F.col("user_days") - F.col("with_page_view")).alias("days_without_page_view"),
    )


def _plain_number_text(c: F.Column) -> F.Column:
    """A number as plain decimal text: no exponent, no trailing zeros."""
    text = c.cast("string")
    d = F.coalesce(text.try_cast("decimal(38,18)").cast("string"), text.try_cast("decimal(38,4)").cast("string"), text)
    return F.regexp_replace(F.regexp_replace(d, r"(\.\d*?)0+$", "$1"), r"\.$", "")


_NUMBER_TYPES = ("double", "float", "decimal", "integer", "long", "short", "byte")
_TIME_TYPES = ("timestamp_ntz", "timestamp", "date")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, typed min and max as text.

    Each row is turned into one cell per column (a narrow explode), and one
    aggregation per table groups the cells by column name.  A single
    distinct aggregate plans as two hash aggregations, where one exact
    distinct count per column would copy every row once per column.
    """
    parts = []
    for table, df in tables.items():
        cells = []
        for f in df.schema.fields:
            c, kind = F.col(f"`{f.name}`"), f.dataType.typeName()
            num = c.cast("double") if kind in _NUMBER_TYPES else F.lit(None).cast("double")
            ts = c.cast("timestamp_ntz") if kind in _TIME_TYPES else F.lit(None).cast("timestamp_ntz")
            txt = c.cast("string") if kind not in _NUMBER_TYPES + _TIME_TYPES else F.lit(None).cast("string")
            cells.append(
                F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("k"), num.alias("n"), ts.alias("t"), txt.alias("s"))
            )
        long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
        agg = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("k").isNull()).alias("nulls"),
            F.count_distinct("k").alias("distinct_values"),
            F.min("n").alias("min_n"),
            F.max("n").alias("max_n"),
            F.min("t").alias("min_t"),
            F.max("t").alias("max_t"),
            F.min("s").alias("min_s"),
            F.max("s").alias("max_s"),
        )
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                "column_name",
                "rows",
                "nulls",
                "distinct_values",
                F.coalesce(_plain_number_text(F.col("min_n")), F.col("min_t").cast("string"), F.col("min_s")).alias("min_value"),
                F.coalesce(_plain_number_text(F.col("max_n")), F.col("max_t").cast("string"), F.col("max_s")).alias("max_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_by_weekday(dates: DataFrame, summary: DataFrame) -> DataFrame:
    """TOTAL revenue by weekday, averaged over the calendar days of the ledger period."""
    totals = summary.where(F.col("reconciliation_status") == "TOTAL").select(
        F.col("report_date").alias("date_day"), "tx_count", "server_revenue", "client_declared_revenue"
    )
    j = dates.join(totals, "date_day", "left")
    agg = j.groupBy("day_of_week_num", "day_of_week_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("tx_count"), F.lit(0)).cast("long").alias("tx_count"),
        sum_money("server_revenue").alias("_server"),
        sum_money("client_declared_revenue").alias("_client"),
    )
    return agg.select(
        "day_of_week_num",
        "day_of_week_name",
        "is_weekend",
        "days",
        "tx_count",
        cents("_server").alias("server_revenue"),
        cents("_client").alias("client_declared_revenue"),
        cents(F.col("_server") / F.col("days")).alias("avg_daily_server_revenue"),
    )


def revenue_by_channel(recon: DataFrame, users: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Confirmed, failed-intent and unattributed revenue by the payer's primary channel.

    Facts are first reduced to one row per payer, so the join to the user
    dimension sees one row per key on both sides; a monitoring account with
    a third of all payments cannot overload one join task.
    """

    s = F.col("reconciliation_status")
    per_user = recon.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        sum_money("server_amount", s == "confirmed_revenue").alias("_c"),
        sum_money("intent_value", s == "intent_but_failed").alias("_f"),
        sum_money("server_amount", s == "unattributed_server_tx").alias("_u"),
    )
    chan = users.select("user_id", F.col("primary_traffic_source").alias("traffic_source")).join(
        traffic_sources.select("traffic_source", "channel_type"), "traffic_source", "left"
    )
    j = per_user.join(chan.select("user_id", "channel_type"), "user_id", "left")
    agg = j.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("payers"),
        F.sum("_n").cast("long").alias("tx_count"),
        F.sum("_c").alias("_c"),
        F.sum("_f").alias("_f"),
        F.sum("_u").alias("_u"),
    )
    return agg.select(
        "channel_type",
        "payers",
        "tx_count",
        cents("_c").alias("confirmed_revenue"),
        cents("_f").alias("failed_intent_value"),
        cents("_u").alias("unattributed_revenue"),
    )


def attribution_rate_by_hour(txns: DataFrame) -> DataFrame:
    """Share of payments carrying a client link per UTC hour."""
    linked = F.col("ext_id").isNotNull()
    completed = F.col("status") == "completed"
    agg = txns.groupBy(F.timestamp_add("HOUR", F.hour("tx_timestamp").cast("long"), F.to_date("tx_timestamp").cast("timestamp_ntz")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(linked).alias("linked"),
        sum_money("amount", completed).alias("_c"),
        sum_money("amount", completed & ~linked).alias("_u"),
    )
    return agg.select(
        "hour_start",
        "payments",
        "linked",
        ratio_half_up("linked", "payments", 4).alias("linked_share"),
        cents("_c").alias("completed_amount"),
        cents("_u").alias("unlinked_completed_amount"),
    )


def quarantine_by_file(client_flat: DataFrame, server_flat: DataFrame) -> DataFrame:
    """Rejected rows per delivery file and rule, with the file's size and the rejected share.

    A producer that breaks shows as one file (or a run of files) with a high
    share of one rule, where scattered dirt shows as small shares everywhere.
    """
    parts = []
    for feed, flat in (("client_events", client_flat), ("server_logs", server_flat)):
        per_file = flat.groupBy("batch_file").agg(F.count(F.lit(1)).alias("file_rows"))
        rejects = (
            flat.where(F.col("reject_reason").isNotNull())
            .groupBy("batch_file", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
        )
        parts.append(
            rejects.join(per_file, "batch_file").select(
                F.lit(feed).alias("feed"),
                "batch_file",
                "reason",
                "rejected_rows",
                "file_rows",
                ratio_half_up("rejected_rows", "file_rows", 4).alias("rejected_share"),
            )
        )
    return parts[0].unionByName(parts[1])


LATE_AFTER_MINUTES = 60


def late_delivery_profile(client_flat: DataFrame, server_flat: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per feed and UTC day of delivery: valid rows, rows that landed late, the worst delay,
    and how many report days the late rows belong to (days a rebuild must revisit)."""
    parts = []
    for feed, flat, ts in (("client_events", client_flat, "event_timestamp"), ("server_logs", server_flat, "tx_timestamp")):
        received = utc_wall_time(F.col("received_at"))
        # a day-time interval between two wall times, in microseconds through the epoch
        delay_us = F.unix_micros("received_at") - minute_number(F.col(ts)) * 60_000_000 - (F.date_format(ts, "ss.SSSSSS").cast("decimal(8,6)") * 1_000_000).cast("long")
        late = delay_us > late_after_minutes * 60_000_000
        agg = (
            flat.where(F.col("reject_reason").isNull())
            .groupBy(F.to_date(received).alias("received_date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.floor(F.max(delay_us) / 60_000_000).cast("long").alias("max_delay_minutes"),
                F.count_distinct(F.when(late, F.to_date(F.col(ts)))).alias("late_event_days"),
            )
        )
        parts.append(agg.select(F.lit(feed).alias("feed"), "received_date", "rows", "late_rows", "max_delay_minutes", "late_event_days"))
    return parts[0].unionByName(parts[1])
