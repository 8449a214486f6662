"""Named queries over a folder of raw tables.

Each function takes a SparkSession and the folder holding client_events,
server_logs, event_types, traffic_sources and audit_responses as parquet, and
returns the DataFrame the query defines.  Reports and investigations are lazy
plans; those that combine several marts first write the keyed feeds to the
session's shared folder.  Marts, checks and jobs write into a fresh warehouse
there and return what they published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import approx, findings, history, journeys, profiling, quality, recovery, reports, staging
from ledgermatch.plans import jobs
from ledgermatch.plans.model import Model
from ledgermatch.session import shared_dir
from ledgermatch.sources.tables import RawTables, read_table
from ledgermatch.sources.warehouse import Warehouse

DEFAULT_AS_OF = "2024-03-16T00:00:00Z"
DEFAULT_SINCE = "2024-03-20T00:00:00Z"
DEFAULT_ERASED = ["u1"]  # the monitoring account


def model(spark: SparkSession, root: str) -> Model:
    return Model(RawTables.load(spark, root))


def shared_model(spark: SparkSession, root: str) -> Model:
    """A model whose keyed feeds are checkpointed once, for queries over several marts."""
    return Model(RawTables.load(spark, root), checkpoint_keyed=True)


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new warehouse folder under the shared folder, one per job run."""
    return Warehouse(spark, f"{shared_dir(spark)}/ledgermatch/{purpose}-{uuid.uuid4().hex[:12]}")


def _utc(text: str):
    return F.to_timestamp(F.lit(text))


# loading -----------------------------------------------------------------------
def ingest_client_events(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    return jobs.ingest(spark, fresh_warehouse(spark, "ingest"), raw, feeds=("client_events",))["client_events"]


def ingest_server_logs(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    return jobs.ingest(spark, fresh_warehouse(spark, "ingest"), raw, feeds=("server_logs",))["server_logs"]


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine that loading both feeds writes, while their valid rows are loaded."""
    return jobs.ingest(spark, fresh_warehouse(spark, "ingest"), RawTables.load(spark, root))[jobs.QUARANTINE]


def events_as_of_delivery(spark: SparkSession, root: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    delivered = RawTables.load(spark, root).client_events.where(F.col("received_at") <= _utc(cutoff))
    return staging.keyed_client_events(staging.flatten_client_events(staging.cluster_by_key(delivered, "event_id")))


def property_inventory(spark: SparkSession, root: str) -> DataFrame:
    return profiling.property_inventory(read_table(spark, root, "client_events"))


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return quality.load_stats(m.client_flat, m.keyed_client_events, "client_events", "event_id").unionByName(
        quality.load_stats(m.server_flat, m.keyed_server_logs, "server_logs", "tx_id")
    )


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return quality.missing_keys(m.raw.client_events, m.keyed_client_events, "client_events", "event_id").unionByName(
        quality.missing_keys(m.raw.server_logs, m.keyed_server_logs, "server_logs", "tx_id")
    )


def check_load_counts(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return quality.check_load_counts(m.client_flat, m.keyed_client_events, m.server_flat, m.keyed_server_logs)


# staging and marts ---------------------------------------------------------------
def stg_client_events(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).stg_client_events


def stg_server_logs(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).stg_server_logs


def int_events_enriched(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).int_events_enriched


def int_user_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).int_user_transaction_summary


def _rebuilt(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """A mart as a job publishes it: rebuilt in full, written, and read back."""
    return jobs.publish_mart(fresh_warehouse(spark, mart), model(spark, root), mart)


def fct_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, "fct_reconciliation")


def fct_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, "fct_revenue_summary")


def fct_user_journey(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, "fct_user_journey")


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, "dim_users")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, "dim_products")


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, root, "dim_dates")


# links, journeys and history --------------------------------------------------------
def recover_lost_links(spark: SparkSession, root: str, max_lag_minutes: int = recovery.MAX_LAG_MINUTES) -> DataFrame:
    m = model(spark, root)
    return recovery.recover_lost_links(m.stg_server_logs, m.stg_client_events, max_lag_minutes)


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return journeys.last_touch_attribution(m.stg_server_logs, m.stg_client_events, m.traffic_sources)


def fct_sessions(spark: SparkSession, root: str, gap_minutes: int = journeys.GAP_MINUTES) -> DataFrame:
    m = model(spark, root)
    return journeys.fct_sessions(m.int_events_enriched, m.stg_server_logs, gap_minutes)


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    return history.payment_history(model(spark, root).server_flat)


def revenue_restatements(spark: SparkSession, root: str, close_hours: int = history.CLOSE_HOURS) -> DataFrame:
    m = model(spark, root)
    return history.revenue_restatements(m.server_flat, m.client_flat, close_hours)


# reports -----------------------------------------------------------------------------
def revenue_summary_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_summary_feed(model(spark, root).fct_revenue_summary)


def top_anomalies(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    return reports.top_anomalies(model(spark, root).fct_reconciliation, k)


def status_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_totals(model(spark, root).fct_revenue_summary)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.event_type_counts(model(spark, root).keyed_client_events)


def tx_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.tx_status_counts(model(spark, root).keyed_server_logs)


def failed_intents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.failed_intents(model(spark, root).fct_reconciliation, k)


def inspect_transactions(spark: SparkSession, root: str, tx_ids=reports.DEFAULT_INSPECT_IDS) -> DataFrame:
    return reports.inspect_transactions(model(spark, root).fct_reconciliation, tx_ids)


def causality_violation_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.causality_violation_count(model(spark, root).fct_reconciliation)


def conversions_without_intent(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.conversions_without_intent(model(spark, root).fct_user_journey, k)


def net_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.net_impact(model(spark, root).fct_reconciliation)


def ghost_revenue_by_user(spark: SparkSession, root: str, users=None) -> DataFrame:
    return reports.ghost_revenue_by_user(model(spark, root).fct_reconciliation, users)


def gap_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.gap_by_product(model(spark, root).fct_reconciliation)


def gap_by_user_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.gap_by_user_day(model(spark, root).fct_reconciliation)


def revenue_by_gateway(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_gateway(reports.kept_with_meta(read_table(spark, root, "server_logs")))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reports.retry_outcomes(reports.kept_with_meta(read_table(spark, root, "server_logs")), model(spark, root).stg_client_events)


# quality -------------------------------------------------------------------------------
def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    return quality.duplicate_keys(raw.client_events, "client_events", "event_id").unionByName(
        quality.duplicate_keys(raw.server_logs, "server_logs", "tx_id")
    )


def null_required_fields(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    return quality.null_required_fields(raw.client_events, "client_events", quality.CLIENT_REQUIRED).unionByName(
        quality.null_required_fields(raw.server_logs, "server_logs", quality.SERVER_REQUIRED)
    )


def unknown_values(spark: SparkSession, root: str) -> DataFrame:
    m = shared_model(spark, root)
    return quality.unknown_values(m.stg_client_events, m.stg_server_logs, m.traffic_sources)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_links(model(spark, root).fct_reconciliation)


def amount_drift(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    return quality.amount_drift(model(spark, root).fct_reconciliation, tolerance)


def causality_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.causality_violations(model(spark, root).fct_reconciliation)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The check results, written beside the tables they are about."""
    return _checked(spark, root).read("quality_report")


def check_suite_result(spark: SparkSession, root: str) -> DataFrame:
    """How many checks ran, passed and failed, and whether the data passes overall."""
    return _checked(spark, root).read("check_suite_result")


def _checked(spark: SparkSession, root: str) -> Warehouse:
    wh = fresh_warehouse(spark, "checks")
    jobs.build_marts(spark, wh, RawTables.load(spark, root))
    jobs.run_checks(wh)
    return wh


# profiling -------------------------------------------------------------------------------
def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return profiling.profile_columns({"stg_client_events": m.stg_client_events, "stg_server_logs": m.stg_server_logs})


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_profile(read_table(spark, root, "client_events"))


def attribution_blocks(spark: SparkSession, root: str) -> DataFrame:
    return profiling.attribution_blocks(model(spark, root).stg_server_logs)


def link_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return profiling.link_coverage(m.stg_client_events, m.stg_server_logs)


def link_quality(spark: SparkSession, root: str) -> DataFrame:
    return profiling.link_quality(model(spark, root).fct_reconciliation)


def daily_revenue_comparison(spark: SparkSession, root: str) -> DataFrame:
    return profiling.daily_revenue_comparison(model(spark, root).fct_reconciliation)


def explain_discrepancy(spark: SparkSession, root: str, target: float = 200.00, k: int = 5) -> DataFrame:
    return profiling.explain_discrepancy(model(spark, root).fct_reconciliation, target, k)


def power_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return profiling.power_users(model(spark, root).fct_reconciliation, k)


def daily_concentration(spark: SparkSession, root: str) -> DataFrame:
    return profiling.daily_concentration(model(spark, root).fct_reconciliation)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    m = shared_model(spark, root)
    return profiling.revenue_bridge(m.stg_client_events, m.fct_reconciliation)


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return profiling.funnel_dropoff(model(spark, root).fct_user_journey)


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    m = shared_model(spark, root)
    return profiling.revenue_by_weekday(m.dim_dates, m.fct_revenue_summary)


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    m = shared_model(spark, root)
    return profiling.revenue_by_channel(m.fct_reconciliation, m.dim_users, m.traffic_sources)


def attribution_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return profiling.attribution_rate_by_hour(model(spark, root).stg_server_logs)


def quarantine_by_file(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return profiling.quarantine_by_file(m.client_flat, m.server_flat)


def late_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return profiling.late_delivery_profile(m.client_flat, m.server_flat)


# approximate -------------------------------------------------------------------------------
def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return approx.approx_daily_active_users(m.stg_client_events, m.stg_server_logs)


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_lag_quantiles(model(spark, root).fct_reconciliation)


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_product_reach(model(spark, root).stg_client_events)


# findings ------------------------------------------------------------------------------------
def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_responses")


def extract_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    return findings.extract_json_payloads(_responses(spark, root))


def parse_findings(spark: SparkSession, root: str, max_findings: int = findings.MAX_FINDINGS) -> DataFrame:
    return findings.parse_findings(findings.extract_json_payloads(_responses(spark, root)), max_findings)


def _audit(spark: SparkSession, root: str, max_rows: int = findings.MAX_EVIDENCE_ROWS) -> Warehouse:
    """Build and publish the marts, then run the audit job against them."""
    wh = fresh_warehouse(spark, "audit")
    jobs.build_marts(spark, wh, RawTables.load(spark, root))
    jobs.audit_loop(spark, wh, _responses(spark, root), max_rows=max_rows)
    return wh


def collect_evidence(spark: SparkSession, root: str, max_rows: int = findings.MAX_EVIDENCE_ROWS) -> DataFrame:
    return _audit(spark, root, max_rows).read("audit_evidence")


def apply_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root).read("verified_findings")


def confirmed_findings(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root).read("confirmed_findings")


def audit_reliability(spark: SparkSession, root: str) -> DataFrame:
    return reports.audit_reliability(_audit(spark, root).read("verified_findings"))


def verdict_tally(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root).read("verdict_tally")


def audit_loop(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root).read("verified_findings")


# jobs ------------------------------------------------------------------------------------------
def build_marts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.build_marts(spark, fresh_warehouse(spark, "build"), RawTables.load(spark, root))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.daily_refresh(spark, fresh_warehouse(spark, "refresh"), RawTables.load(spark, root))


def incremental_refresh(spark: SparkSession, root: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Publish the state as of `since`, then fold in everything received after it."""
    raw = RawTables.load(spark, root)
    wh = fresh_warehouse(spark, "incremental")
    cutoff = F.to_timestamp(F.lit(since))
    jobs.daily_refresh(spark, wh, raw.delivered_until(cutoff))
    return jobs.incremental_refresh(spark, wh, raw.delivered_after(cutoff))


def erase_users(spark: SparkSession, root: str, user_ids: list[str] = DEFAULT_ERASED) -> DataFrame:
    """Load both feeds with all they deliver, then erase the users; rows per relation before and after."""
    wh = fresh_warehouse(spark, "erase")
    jobs.load_deliveries(spark, wh, RawTables.load(spark, root))
    return jobs.erase_users(spark, wh, user_ids)


def report_datasets(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    wh = fresh_warehouse(spark, "report")
    jobs.build_marts(spark, wh, raw)
    return jobs.report_datasets(spark, wh, raw)


def single_turn_audit_feed(spark: SparkSession, root: str) -> DataFrame:
    """What a one-shot audit sends: the summary feed and the 25 largest non-confirmed payments.

    One row per record: section, its order within the section, and the record as JSON.
    """
    m = model(spark, root)
    return reports.audit_context(reports.revenue_summary_feed(m.fct_revenue_summary), reports.top_anomalies(m.fct_reconciliation, 25))
