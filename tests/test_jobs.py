import glob
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from helpers import client_df, client_row, lookups, server_df, server_row
from pyspark.sql import functions as F

from ledgermatch.operators import reports
from ledgermatch.plans import jobs
from ledgermatch.plans.model import Model
from ledgermatch.session import shared_dir
from ledgermatch.sources.tables import RawTables
from ledgermatch.sources.warehouse import Warehouse, begin
from ledgermatch.streaming.keyed import CLIENT_FEED, KeyedStore, stored


def _wh(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}")


def _same(a, b):
    return sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_uncommitted_build_is_invisible(spark):
    wh = _wh(spark)
    b = begin(wh)
    b.write("t", spark.range(3))
    b.commit()
    failed = begin(wh)
    failed.write("t", spark.range(10))
    # no commit: readers still see the first version
    assert wh.read("t").count() == 3
    b2 = begin(wh)
    b2.write("u", spark.range(1))
    b2.commit()
    assert wh.read("t").count() == 3 and wh.read("u").count() == 1


def test_build_marts_publishes_twelve_relations_and_reruns_the_same(spark, small):
    raw = RawTables.load(spark, small)
    wh = _wh(spark)
    first = {r.relation: (r.kind, r.rows) for r in jobs.build_marts(spark, wh, raw).collect()}
    second = {r.relation: (r.kind, r.rows) for r in jobs.build_marts(spark, wh, raw).collect()}
    assert len(first) == 12 and first == second
    assert first["fct_reconciliation"] == ("table", Model(raw).stg_server_logs.count())
    stored = wh.fs.list_names(f"{wh.root}/v/{wh.current()}")
    assert not set(Model.VIEWS) & set(stored)  # views are definitions, without files
    for name in Model.VIEWS:
        assert _same(wh.read(name), Model(raw).relation(name)), name


def test_ingest_rerun_is_idempotent(spark, small):
    raw = RawTables.load(spark, small)
    wh = _wh(spark)
    a = jobs.ingest(spark, wh, raw)
    counts = {k: v.count() for k, v in a.items()}
    b = jobs.ingest(spark, wh, raw)
    assert {k: v.count() for k, v in b.items()} == counts
    assert _same(b["client_events"], Model(raw).keyed_client_events)


def test_incremental_refresh_equals_full_rebuild(spark, small):
    raw = RawTables.load(spark, small)
    wh = _wh(spark)
    cutoff = F.to_timestamp(F.lit("2024-03-20T00:00:00Z"))
    jobs.daily_refresh(spark, wh, raw.delivered_until(cutoff))
    summary = jobs.incremental_refresh(spark, wh, raw.delivered_after(cutoff))
    full = Model(raw)
    assert _same(summary, full.fct_revenue_summary)
    for name in ("fct_reconciliation", "fct_user_journey", "dim_users", "dim_products", "dim_dates"):
        assert _same(wh.read(name), full.relation(name)), name
    for name in Model.VIEWS:
        assert _same(wh.read(name), full.relation(name)), name
    assert _same(wh.read("top_anomalies"), reports.top_anomalies(full.fct_reconciliation))
    assert _same(wh.read("quality_report"), jobs.quality.quality_report({n: full.relation(n) for n, *_ in jobs.quality.STANDARD_SUITE}))
    before = wh.fs.list_names(f"{wh.root}/v"), wh.versions()
    again = jobs.incremental_refresh(spark, wh, raw.delivered_after(cutoff))
    assert _same(again, full.fct_revenue_summary)
    assert (wh.fs.list_names(f"{wh.root}/v"), wh.versions()) == before  # a repeat writes nothing


def test_incremental_refresh_writes_only_the_days_it_touches(spark):
    raw = RawTables(
        client_df(spark, [client_row("a1", "2024-03-01T10:00:00Z", name="purchase_intent", value="5"), client_row("a2", "2024-03-02T10:00:00Z", "u2"), client_row("a3", "2024-03-03T10:00:00Z", "u3")]),
        server_df(spark, [server_row("t1", "2024-03-01T10:05:00Z", ext_id="a1"), server_row("t2", "2024-03-02T10:00:00Z", "u2"), server_row("t3", "2024-03-03T10:00:00Z", "u3", ext_id="late")]),
        *lookups(spark),
    )
    wh = _wh(spark)
    jobs.daily_refresh(spark, wh, raw)
    before = wh.catalog()
    # an intent that comes late, on another day than its payment
    late = client_row("late", "2024-03-04T00:10:00Z", "u3", "purchase_intent", value="9", rec=80, batch="client/late.json")
    jobs.incremental_refresh(spark, wh, RawTables(client_df(spark, [late]), server_df(spark, []), raw.event_types, raw.traffic_sources))
    after = wh.catalog()

    def changed(name):
        old, new = before[name]["slices"], after[name]["slices"]
        return {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}

    assert changed("fct_reconciliation") == changed("fct_revenue_summary") == {"2024-03-03"}
    assert changed("fct_user_journey") == changed("raw_client_events") == {"2024-03-04"}
    assert changed("raw_server_logs") == changed("quarantine") == set() and len(changed("dim_users")) == 1
    assert {r.tx_id: r.intent_value for r in wh.read("fct_reconciliation").collect()} == {"t1": 5.0, "t2": None, "t3": 9.0}


def test_erased_users_leave_no_trace(spark, odd):
    tables = RawTables.load(spark, odd)
    raw = RawTables(tables.client_events.where("event_id < 'a12'"), tables.server_logs.where("tx_id < 'tx_13'"), tables.event_types, tables.traffic_sources)
    # made up: a payment whose newer copy names another user
    extra = server_df(spark, [server_row("t0", user="u_kept", amount="3"), server_row("t0", user="u1", amount="4", rec=1), server_row("t_bad", user="u1", amount="x")])
    raw = replace(raw, server_logs=raw.server_logs.unionByName(extra))
    wh = _wh(spark)
    jobs.load_deliveries(spark, wh, raw)
    gone = ["u1", "nobody"]
    got = {r.relation: (r.rows_before, r.rows_after) for r in jobs.erase_users(spark, wh, gone).collect()}
    left = replace(raw, **{f: getattr(raw, f).where(~F.coalesce(F.col("user_id").isin(gone), F.lit(False))) for f in ("client_events", "server_logs")})
    full = Model(left)
    pairs = {"ingest_client_events": "keyed_client_events", "ingest_server_logs": "keyed_server_logs", "quarantine_rejects": "quarantine", **{n: n for n in Model.MARTS}}
    assert got["ingest_server_logs"][0] == Model(raw).keyed_server_logs.count()
    for name, r in pairs.items():
        want = full.relation(r).collect()
        assert got[name][1] == len(want) and sorted(wh.read(jobs.ERASED_FROM[name]).collect(), key=repr) == sorted(want, key=repr), name
    assert wh.read("fct_reconciliation").where("tx_id = 't0'").first().user_id == "u_kept"
    # every file below the warehouse, not only the published ones
    for file in glob.glob(f"{wh.root}/v/**/*.parquet", recursive=True):
        if "user_id" in pq.read_schema(file).names:
            assert "u1" not in pq.read_table(file, columns=["user_id"])["user_id"].to_pylist(), file
    version = wh.current()
    assert all(r.rows_before == r.rows_after for r in jobs.erase_users(spark, wh, gone).collect()) and wh.current() == version


def test_erasing_a_user_leaves_slices_without_their_rows_in_place(spark):
    raw = RawTables(
        client_df(spark, [client_row("a1", "2024-03-01T10:00:00Z", "gone"), client_row("a2", "2024-03-01T11:00:00Z", "u2"), client_row("a3", "2024-03-02T10:00:00Z", "u2")]),
        server_df(spark, [server_row("t1", "2024-03-01T10:05:00Z", "gone"), server_row("t2", "2024-03-01T10:00:00Z", "u2"), server_row("t3", "2024-03-02T10:00:00Z", "u2")]),
        *lookups(spark),
    )
    wh = _wh(spark)
    jobs.load_deliveries(spark, wh, raw)
    before = wh.catalog()
    jobs.erase_users(spark, wh, ["gone"])
    after = wh.catalog()
    for name in ("raw_client_events", "raw_server_logs", "fct_reconciliation", "fct_revenue_summary", "fct_user_journey"):
        old, new = before[name]["slices"], after[name]["slices"]
        assert {day for day in old if old[day] != new.get(day)} == {"2024-03-01"}, name
    assert {r.user_id for r in wh.read("dim_users").collect()} == {"u2"}


def test_facts_name_the_files_they_came_from(spark):
    raw = RawTables(
        client_df(spark, [client_row("a1", name="purchase_intent", value="5", batch="c1"), client_row("a1", name="purchase_intent", value="6", rec=1, batch="c2")]),
        server_df(spark, [server_row("t1", ext_id="a1", batch="s1"), server_row("t2", batch="s1"), server_row("t3", ext_id="none", batch="s2"), server_row("bad", amount="x", batch="s2")]),
        *lookups(spark),
    )
    wh = _wh(spark)
    first = jobs.load_deliveries(spark, wh, raw)
    facts = {r.tx_id: (r.intent_value, r.payment_file, r.intent_file) for r in jobs.fact_sources(wh).collect()}
    assert facts == {"t1": (6.0, "s1", "c2"), "t2": (None, "s1", None), "t3": (None, "s2", None)}
    assert {r.feed: (r.source_rows, r.rejected_rows, r.loaded_rows) for r in wh.read("load_stats").collect()} == {"client_events": (2, 0, 1), "server_logs": (4, 1, 3)}
    stored = wh.read("delivered_server_logs")
    assert stored.count() == 4 and {r._load_id for r in stored.collect()} == {first}
    second = jobs.load_deliveries(spark, wh, raw)
    again = wh.read("delivered_server_logs")
    assert {r._load_id for r in again.collect()} == {second} and _same(again.drop("_load_id"), stored.drop("_load_id"))
    assert {r.tx_id: (r.intent_value, r.payment_file, r.intent_file) for r in jobs.fact_sources(wh).collect()} == facts


def test_daily_refresh_returns_the_suite(spark, small):
    wh = _wh(spark)
    rows = jobs.daily_refresh(spark, wh, RawTables.load(spark, small)).collect()
    assert len(rows) == 37
    assert {"quality_report", "revenue_summary_feed", "top_anomalies", "fct_reconciliation"} <= set(wh.tables())


def test_failed_refresh_keeps_previous_tables(spark, small):
    raw = RawTables.load(spark, small)
    wh = _wh(spark)
    jobs.daily_refresh(spark, wh, raw)
    before = wh.current()
    broken = RawTables(raw.client_events, raw.server_logs, raw.event_types.drop("funnel_order"), raw.traffic_sources)
    with pytest.raises(Exception):
        jobs.daily_refresh(spark, wh, broken)
    assert wh.current() == before


def test_sliced_tables_are_written_where_their_rows_are(spark):
    build = begin(Warehouse(spark, f"{shared_dir(spark)}/slices-{uuid.uuid4().hex[:8]}"))
    got = build.write("t", spark.range(0, 40, 1, 4), F.col("id") % 2)
    # a file per task and slice: no row went to another task
    held = [sorted(r.ids) for r in got.groupBy(F.input_file_name()).agg(F.collect_list("id").alias("ids")).collect()]
    assert sorted(held) == sorted([i for i in range(start, start + 10) if i % 2 == odd] for start in range(0, 40, 10) for odd in (0, 1))


def test_a_micro_batch_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = client_df(spark, [client_row("e1"), client_row("e2", user=None)]).coalesce(1)
    store = KeyedStore(spark, f"{shared_dir(spark)}/store-{uuid.uuid4().hex[:8]}", CLIENT_FEED)
    with stored(rows.mapInArrow(count, rows.schema)) as batch:
        store.apply(batch, 0)
    assert (store.table().count(), store.quarantine().count(), read.value) == (1, 1, 2)
