"""Jobs that write: ingest, build the marts, refresh, erase, report and audit.

Every job writes into a versioned warehouse folder and commits once, after
its last table is written, so readers keep seeing the previous tables until
the whole job has succeeded, and a failed run changes nothing visible.
Tables written early in a job are read back for later steps, which cuts
their lineage in the shared folder instead of recomputing them.

Only the keyed feeds and the marts are stored; staged and intermediate models
are views over them.  Stored tables are sliced, mostly by day, and updates
write only the slices that they change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import findings as fnd
from ledgermatch.operators import marts, quality, reconcile, reports, staging
from ledgermatch.plans.model import Model
from ledgermatch.sources import schemas
from ledgermatch.sources.lookups import typed_event_types, typed_traffic_sources
from ledgermatch.sources.tables import RawTables
from ledgermatch.sources.warehouse import NO_SLICE, Build, Warehouse, begin, materialize, slices_of

FEEDS = {
    # feed: (flatten, keyed, key, ranking order)
    "client_events": (staging.flatten_client_events, staging.keyed_client_events, "event_id", staging.client_order()),
    "server_logs": (staging.flatten_server_logs, staging.keyed_server_logs, "tx_id", staging.server_order()),
}
KEYED = {"client_events": "raw_client_events", "server_logs": "raw_server_logs"}
DELIVERIES = {"client_events": "delivered_client_events", "server_logs": "delivered_server_logs"}
QUARANTINE = "quarantine"
#: Up to so many users or products are looked up on their own when marts are updated.
FEW_MEMBERS = 10_000
RECEIVED_DAY = "unix_seconds(received_at) div 86400"

#: Within a day, deliveries are also sliced by user, so that erasing a few users rewrites a part of them.
RECEIVED_DAY_AND_USER = f"concat({RECEIVED_DAY}, '_', pmod(xxhash64(user_id), 4))"

#: What each stored table is sliced by; other tables are written whole.
SLICED_BY = {
    "raw_client_events": "to_date(event_timestamp)",
    "raw_server_logs": "to_date(tx_timestamp)",
    "delivered_client_events": RECEIVED_DAY_AND_USER,
    "delivered_server_logs": RECEIVED_DAY_AND_USER,
    QUARANTINE: RECEIVED_DAY,
    "fct_reconciliation": "report_date",
    "fct_revenue_summary": "report_date",
    "fct_user_journey": "activity_date",
    "dim_users": "pmod(xxhash64(user_id), 16)",
    "dim_products": "pmod(xxhash64(product_id), 16)",
}

#: The published views: their SQL and the relations it reads.
VIEWS = {
    "stg_client_events": ("select * except (received_at, batch_file) from {raw_client_events}", ["raw_client_events"]),
    "stg_server_logs": ("select * except (received_at, batch_file) from {raw_server_logs}", ["raw_server_logs"]),
    "int_events_enriched": (marts.INT_EVENTS_ENRICHED, ["stg_client_events", "event_types", "traffic_sources"]),
    "int_user_transaction_summary": (marts.INT_USER_TRANSACTION_SUMMARY, ["stg_server_logs"]),
}


def slicing(name: str) -> Column | None:
    return F.expr(SLICED_BY[name]) if name in SLICED_BY else None


def put(build: Build, name: str, df: DataFrame, replace: list[str] | None = None) -> DataFrame:
    """Write a table in its slices, or only the new rows of the slices in `replace`."""
    return build.write(name, df, slicing(name), replace)


def together(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other at once, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


# ingest ---------------------------------------------------------------------------
def _having(build: Build, rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows with one of these keys, for keys of which few are among the rows.

    Keys alone are compared first.  The few that are found are then sent to the
    rows, so that whole rows needn't be moved to meet their keys.
    """
    return rows.join(build.pin(rows.select(key).join(keys.select(key), key, "left_semi").distinct()), key, "left_semi")


def _changes(build: Build, feed: str, flat: DataFrame) -> DataFrame:
    """key, new and old version of every keyed row that these deliveries add or replace."""
    _, keyed_fn, key, order = FEEDS[feed]
    batch = build.pin(keyed_fn(flat).select(key, F.struct(*order).alias("new")))
    stored = build.pin(_having(build, build.read(KEYED[feed]), batch, key).select(key, F.struct(*order).alias("old")))
    # NULLs are the least values in structs, as they are when the newest delivery is chosen
    return build.pin(batch.join(stored, key, "left").where(F.col("old").isNull() | (F.col("new") > F.col("old"))))


def _versions(changes: DataFrame, key: str, *sides: str) -> DataFrame:
    """The old or new versions, or both, of changed rows as rows of the feed."""
    out = None
    for side in sides:
        rows = changes.where(F.col(side).isNotNull()).select(key, f"{side}.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def _fold_feed(build: Build, feed: str, flat: DataFrame) -> DataFrame | None:
    """Upsert deliveries into the keyed table, writing only the days that change.

    Returns the changed rows, or None when the whole table is new.
    """
    _, keyed_fn, key, order = FEEDS[feed]
    table = KEYED[feed]
    if table not in build.before:
        put(build, table, keyed_fn(flat))
        return None
    changes = _changes(build, feed, flat)
    days = slices_of(_versions(changes, key, "old", "new"), slicing(table))
    if days:
        # rows of new keys have nothing to be merged with
        added, again = changes.where(F.col("old").isNull()), build.pin(changes.where(F.col("old").isNotNull()))
        merged = staging.merge_by_key(build.read(table, days), _versions(again, key, "new"), key, order)
        put(build, table, merged.unionByName(_versions(added, key, "new")), days)
    return changes


def _replace_files(build: Build, name: str, rows: DataFrame, files: DataFrame) -> None:
    """Put the rows that a load found in its delivery files in place of those found there before.

    What a file yields follows from its rows alone, so loading it again changes
    nothing, and then nothing is written.
    """
    if name not in build.before:
        put(build, name, rows)
        return
    rows, files = build.pin(rows), files.select("batch_file", "received_at").distinct()
    days = slices_of(files, F.expr(RECEIVED_DAY))
    slices = [s for s in build.before[name]["slices"] if s.split("_")[0] in days]
    held = build.read(name, slices)
    before = held.join(files.select("batch_file").distinct(), "batch_file", "left_semi").select(rows.columns)
    if rows.exceptAll(before).isEmpty() and before.exceptAll(rows).isEmpty():
        return
    put(build, name, held.join(files.select("batch_file").distinct(), "batch_file", "left_anti").select(rows.columns).unionByName(rows), slices)


def _load(build: Build, raw: RawTables, feeds=("client_events", "server_logs")) -> dict[str, DataFrame | None]:
    """Fold both feeds' deliveries into the keyed tables and the quarantine; returns the changed rows by feed."""
    bad, steps = [], []
    for feed in feeds:
        flatten, _, key, _ = FEEDS[feed]
        delivered = getattr(raw, feed)
        bad.append(staging.quarantine(flatten(delivered), feed, key))
        steps.append(partial(_fold_feed, build, feed, flatten(staging.cluster_by_key(delivered, key))))
    rejects = reduce(DataFrame.unionByName, bad)
    files = reduce(DataFrame.unionByName, [getattr(raw, feed).select("batch_file", "received_at") for feed in feeds])
    *changed, _ = together(*steps, partial(_replace_files, build, QUARANTINE, rejects, files))
    return dict(zip(feeds, changed))


def ingest(spark: SparkSession, wh: Warehouse, raw: RawTables, feeds=("client_events", "server_logs")) -> dict[str, DataFrame]:
    """Load feeds into their keyed raw tables with quarantine, and publish once.

    Loading the same deliveries again writes nothing.
    """
    build = begin(wh)
    _load(build, raw, feeds)
    if build.catalog:
        build.commit()
    else:
        build.discard()
    return {k: wh.read(v) for k, v in KEYED.items() if k in feeds} | {QUARANTINE: wh.read(QUARANTINE)}


# marts ------------------------------------------------------------------------------
def _build_marts_into(build: Build, raw: RawTables) -> None:
    """Publish lookups, views and all six marts over the keyed tables of `build`."""
    put(build, "event_types", typed_event_types(raw.event_types))
    put(build, "traffic_sources", typed_traffic_sources(raw.traffic_sources))
    t = {name: materialize(build, name, "view", *VIEWS[name]) for name in VIEWS}
    facts = reconcile.fct_reconciliation(t["stg_server_logs"], t["stg_client_events"])
    together(
        lambda: put(build, "fct_revenue_summary", marts.fct_revenue_summary(put(build, "fct_reconciliation", facts))),
        lambda: put(build, "fct_user_journey", marts.fct_user_journey(t["int_events_enriched"], t["stg_server_logs"])),
        lambda: put(build, "dim_users", marts.dim_users(t["int_events_enriched"], t["stg_server_logs"])),
        lambda: put(build, "dim_products", marts.dim_products(t["int_events_enriched"])),
        lambda: put(build, "dim_dates", marts.dim_dates(t["stg_server_logs"])),
    )


RELATION_KINDS = {
    **{n: "lookup" for n in Model.LOOKUPS},
    **{n: "view" for n in Model.VIEWS},
    **{n: "table" for n in Model.MARTS},
}


def row_counts(wh: Warehouse, names, column: str) -> DataFrame:
    """One row per published relation: its name and its number of rows."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(column), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest(spark: SparkSession, wh: Warehouse, names=tuple(RELATION_KINDS)) -> DataFrame:
    """relation, kind, rows for the published relations."""
    kinds = F.create_map(*[F.lit(x) for n in names for x in (n, RELATION_KINDS.get(n, "table"))])
    return row_counts(wh, names, "relation").select("relation", kinds[F.col("relation")].alias("kind"), "rows")


def build_marts(spark: SparkSession, wh: Warehouse, raw: RawTables) -> DataFrame:
    """Key both feeds, attach lookups, rebuild all six marts and publish together."""
    m = Model(raw)
    build = begin(wh)
    together(lambda: put(build, KEYED["client_events"], m.keyed_client_events), lambda: put(build, KEYED["server_logs"], m.keyed_server_logs))
    _build_marts_into(build, raw)
    build.commit()
    return manifest(spark, wh)


def publish_mart(wh: Warehouse, model: Model, name: str) -> DataFrame:
    """Rebuild one mart in full and publish it."""
    build = begin(wh)
    put(build, name, model.relation(name))
    build.commit()
    return wh.read(name)


def published_marts(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.read(n) for n in Model.MARTS}


# refresh ------------------------------------------------------------------------------
def _suite_tables(t) -> dict[str, DataFrame]:
    return {name: t(name) for name, *_ in quality.STANDARD_SUITE}


def _write_checks(build: Build) -> None:
    report = put(build, "quality_report", quality.quality_report(_suite_tables(build.read)))
    put(build, "check_suite_result", quality.check_suite_result(report))


def run_checks(wh: Warehouse) -> None:
    """Check the published tables, and publish the results and their summary."""
    build = begin(wh)
    _write_checks(build)
    build.commit()


def _write_reports(build: Build) -> None:
    """The check results and the feeds of report and audit, from the tables as they will be published."""
    _write_checks(build)
    put(build, "revenue_summary_feed", reports.revenue_summary_feed(build.read("fct_revenue_summary")))
    put(build, "top_anomalies", reports.top_anomalies(build.read("fct_reconciliation")))


def daily_refresh(spark: SparkSession, wh: Warehouse, raw: RawTables) -> DataFrame:
    """Ingest with quarantine, rebuild marts, run the check suite, write the feeds; one commit.

    A failing check does not stop the run; an exception in any step leaves
    the previously published tables in place.
    """
    build = begin(wh)
    _load(build, raw)
    _build_marts_into(build, raw)
    _write_reports(build)
    build.commit()
    return wh.read("quality_report")


def replace_facts(build: Build, fresh: DataFrame, affected: DataFrame) -> None:
    """Put fresh facts in place of those of the affected payments (tx_id), and sum up the days they touch anew."""
    fresh, facts = build.pin(fresh), build.read("fct_reconciliation")
    days = slices_of(facts.join(affected, "tx_id", "left_semi").select("report_date").unionByName(fresh.select("report_date")), F.col("report_date"))
    if days:
        kept = build.read("fct_reconciliation", days).join(affected, "tx_id", "left_anti")
        put(build, "fct_reconciliation", kept.unionByName(fresh), days)
        put(build, "fct_revenue_summary", marts.fct_revenue_summary(build.read("fct_reconciliation", days)), days)


def _replace_members(build: Build, name: str, key: str, touched: DataFrame, mart: Callable[..., DataFrame], sources: list[DataFrame], slices: list[str] | None = None) -> None:
    """Bring the rows of touched users or products up to date, in `slices` or else in those that hold them.

    For a few members, only their own rows of the sources are read.  For many,
    everyone's are summed up, which moves less than finding theirs, and the
    slices are written anew.
    """
    touched = build.pin(touched.select(key).where(F.col(key).isNotNull()).distinct())
    slices = slices_of(touched, slicing(name)) if slices is None else slices
    if not slices:
        return
    if touched.count() <= FEW_MEMBERS:
        few = F.broadcast(touched)
        rows = build.read(name, slices).join(few, key, "left_anti").unionByName(mart(*[s.join(few, key, "left_semi") for s in sources]))
    else:
        rows = mart(*sources).where(F.coalesce(slicing(name).cast("string"), F.lit(NO_SLICE)).isin(slices))
    put(build, name, rows, slices)


def _update_marts(build: Build, events: DataFrame, payments: DataFrame) -> None:
    """Bring all marts up to date after changes to the keyed tables: key, old and new version of each row.

    Facts are recomputed for changed payments and for payments linked to
    changed events, and the summary for every day these facts had or now have.
    User-days are recomputed by day; users and products if any version of a
    changed row names them.
    """
    old_new_events, old_new_payments = _versions(events, "event_id", "old", "new"), _versions(payments, "tx_id", "old", "new")
    stg_events, stg_payments, enriched = build.read("stg_client_events"), build.read("stg_server_logs"), build.read("int_events_enriched")

    linked = stg_payments.join(events.select(F.col("event_id").alias("ext_id")), "ext_id", "left_semi").select("tx_id")
    affected = build.pin(payments.select("tx_id").unionByName(linked).distinct())
    facts = reconcile.fct_reconciliation(stg_payments.join(affected, "tx_id", "left_semi"), stg_events)
    # the keyed feeds are sliced by the same days as the journey
    days = slices_of(old_new_events.select(F.to_date("event_timestamp").alias("day")).unionByName(old_new_payments.select(F.to_date("tx_timestamp").alias("day"))), F.col("day"))
    users = old_new_events.select("user_id").unionByName(old_new_payments.select("user_id"))
    of_days = [build.read("int_events_enriched", days), build.read("stg_server_logs", days)]
    together(
        lambda: replace_facts(build, facts, affected),
        lambda: _replace_members(build, "fct_user_journey", "user_id", users, marts.fct_user_journey, of_days, days),
        lambda: _replace_members(build, "dim_users", "user_id", users, marts.dim_users, [enriched, stg_payments]),
        lambda: _replace_members(build, "dim_products", "product_id", old_new_events, marts.dim_products, [enriched]),
        lambda: put(build, "dim_dates", marts.dim_dates(stg_payments)),
    )


def incremental_refresh(spark: SparkSession, wh: Warehouse, new: RawTables) -> DataFrame:
    """Fold new deliveries into published keyed tables and marts, recomputing only what they touch.

    The result equals a full rebuild.  Slices that nothing touches keep their
    files, and deliveries that change nothing write nothing.
    """
    build = begin(wh)
    changed = _load(build, new)
    if not build.catalog:
        build.discard()
        return wh.read("fct_revenue_summary")
    _update_marts(build, changed["client_events"], changed["server_logs"])
    _write_reports(build)
    build.commit()
    return wh.read("fct_revenue_summary")


# deliveries with lineage ------------------------------------------------------------------
def load_deliveries(spark: SparkSession, wh: Warehouse, raw: RawTables) -> str:
    """Store every delivered row with its lineage, load the feeds from there, and publish all relations.

    Keeping the deliveries makes every figure traceable to its file, and lets
    `erase_users` bring back what an erased row had superseded.  Returns the
    load id.
    """
    load_id = uuid.uuid4().hex
    build = begin(wh)
    for feed, table in DELIVERIES.items():
        delivered = getattr(raw, feed)
        # delivery files can be many and small; tables are stored as they lie, without moving their rows
        near = slicing(table) if "_source_file" in delivered.columns else None
        rows = staging.stamp_load(delivered, load_id, schemas.RAW[feed].fieldNames(), near)
        _replace_files(build, table, rows, getattr(raw, feed))
    delivered = RawTables(*[build.read(t).select(schemas.RAW[feed].fieldNames()) for feed, t in DELIVERIES.items()], raw.event_types, raw.traffic_sources)
    _load(build, delivered)
    _build_marts_into(build, raw)
    m = Model(delivered)
    stats = [quality.load_stats(flat, build.read(KEYED[feed]), feed, FEEDS[feed][2]) for feed, flat in (("client_events", m.client_flat), ("server_logs", m.server_flat))]
    put(build, "load_stats", stats[0].unionByName(stats[1]))
    build.commit()
    return load_id


def fact_sources(wh: Warehouse) -> DataFrame:
    """Every fact with the delivery files that its payment and its intent were kept from."""
    payments = wh.read("raw_server_logs").select("tx_id", F.col("batch_file").alias("payment_file"))
    events = wh.read("raw_client_events").select("event_id", F.col("batch_file").alias("intent_file"))
    # facts without an intent join on a key of their own, so that they don't meet in one task
    facts = wh.read("fct_reconciliation").withColumn("link", F.coalesce("event_id", F.concat(F.lit("\u0000unmatched:"), F.col("tx_id"))))
    return facts.join(payments, "tx_id").join(events.withColumnRenamed("event_id", "link"), "link", "left").select(
        "tx_id", "report_date", "reconciliation_status", "server_amount", "intent_value", "payment_file", "intent_file"
    )


ERASED_FROM = {
    "ingest_client_events": "raw_client_events",
    "ingest_server_logs": "raw_server_logs",
    "quarantine_rejects": QUARANTINE,
    **{n: n for n in Model.MARTS},
}


def _withdraw(build: Build, feed: str, flat: DataFrame, theirs: Column) -> DataFrame:
    """Take users' rows out of a keyed table, and bring back the newest of the deliveries left for their keys.

    Returns key, old and new version of the changed rows; new is NULL where no delivery is left.
    """
    _, keyed_fn, key, order = FEEDS[feed]
    table = KEYED[feed]
    old = build.pin(build.read(table).where(theirs).select(key, F.struct(*order).alias("old")))
    new = build.pin(keyed_fn(_having(build, flat, old, key)).select(key, F.struct(*order).alias("new")))
    changes = build.pin(old.join(new, key, "left"))
    days = slices_of(_versions(changes, key, "old", "new"), slicing(table))
    if days:
        put(build, table, build.read(table, days).where(~theirs).unionByName(_versions(changes, key, "new")), days)
    return changes


def erase_users(spark: SparkSession, wh: Warehouse, user_ids: list[str]) -> DataFrame:
    """Erase every delivered row of these users, and bring all relations to where they'd be without them.

    Works on a warehouse filled by `load_deliveries`.  Where an erased row had
    superseded a copy under another user, that copy comes back from the
    deliveries that are left.  The marts are recomputed where these changes touch
    them.  Files of older versions are deleted, and so are relations of other
    jobs, such as audit evidence, which may quote the rows.  Rows without user_id
    stay; if no row has one of the users, nothing is written.

    Returns relation, rows_before and rows_after.
    """
    before = {r.relation: r.rows for r in row_counts(wh, ERASED_FROM.values(), "relation").collect()}
    theirs = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    build = begin(wh, carry=[*DELIVERIES.values(), *KEYED.values(), *RELATION_KINDS])
    for table in DELIVERIES.values():
        days = slices_of(build.read(table).where(theirs), slicing(table))
        if days:
            put(build, table, build.read(table, days).where(~theirs), days)
    if build.catalog:
        left = {feed: FEEDS[feed][0](build.read(t).select(schemas.RAW[feed].fieldNames())) for feed, t in DELIVERIES.items()}
        put(build, QUARANTINE, reduce(DataFrame.unionByName, [staging.quarantine(flat, feed, FEEDS[feed][2]) for feed, flat in left.items()]))
        _update_marts(build, *together(*[partial(_withdraw, build, feed, flat, theirs) for feed, flat in left.items()]))
        _write_reports(build)
        build.commit()
        wh.forget_old_versions()
    else:
        build.discard()
    known = spark.createDataFrame([(table, query, before[table]) for query, table in ERASED_FROM.items()], "table string, relation string, rows_before long")
    after = row_counts(wh, ERASED_FROM.values(), "table")
    return known.join(after, "table").select("relation", "rows_before", F.col("rows").alias("rows_after"))


# audit and report -----------------------------------------------------------------------
def audit_loop(spark: SparkSession, wh: Warehouse, responses: DataFrame, max_findings: int = fnd.MAX_FINDINGS,
               max_rows: int = fnd.MAX_EVIDENCE_ROWS) -> DataFrame:
    """Parse findings, gather evidence on the published marts, apply verdicts, tally; one commit.

    The marts are only read (as temporary views); the job writes its own
    evidence, verified, confirmed and tally tables.
    """
    payloads = fnd.extract_json_payloads(responses)
    build = begin(wh)
    payloads = build.write("audit_payloads", payloads)
    findings = build.write("audit_findings", fnd.parse_findings(payloads, max_findings))
    evidence = build.write("audit_evidence", fnd.collect_evidence(spark, findings, published_marts(wh), max_rows))
    verified = build.write("verified_findings", fnd.apply_verdicts(findings, payloads, responses, evidence))
    build.write("confirmed_findings", fnd.confirmed_findings(verified))
    build.write("verdict_tally", fnd.verdict_tally(verified, responses))
    build.commit()
    return wh.read("verified_findings")


def report_datasets(spark: SparkSession, wh: Warehouse, raw: RawTables, top_k: int = 15) -> DataFrame:
    """Write the report's datasets from the published tables; returns dataset, rows."""
    m = Model(raw)
    t = wh.read
    stats = quality.load_stats(m.client_flat, m.keyed_client_events, "client_events", "event_id").unionByName(
        quality.load_stats(m.server_flat, m.keyed_server_logs, "server_logs", "tx_id")
    )
    datasets = {
        "report_load_stats": stats,
        "report_event_type_counts": reports.event_type_counts(t("stg_client_events")),
        "report_tx_status_counts": reports.tx_status_counts(t("stg_server_logs")),
        "report_revenue_summary": reports.revenue_summary_feed(t("fct_revenue_summary")),
        "report_top_anomalies": reports.top_anomalies(t("fct_reconciliation"), top_k),
        "report_status_totals": reports.status_totals(t("fct_revenue_summary")),
        "report_quality": quality.quality_report(_suite_tables(t)),
    }
    build = begin(wh)
    for name, df in datasets.items():
        build.write(name, df)
    build.commit()
    return row_counts(wh, datasets, "dataset")
