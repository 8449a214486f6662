"""Hand-written rows for amounts, times, contracts and evidence at the edges of what the feeds deliver."""

import datetime as dt

import pytest
from helpers import client_df, client_row, lookups, server_df, server_row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermatch.functions.money import ratio_half_up
from ledgermatch.operators import findings, marts, profiling, reconcile, staging


def staged(spark, events, payments):
    return staging.stg_client_events(client_df(spark, events)), staging.stg_server_logs(server_df(spark, payments))


def test_very_large_amounts_count_in_full_and_unreadable_ones_are_rejected(spark):
    payments = [server_row("tx_1", amount="1" + "0" * 21), server_row("tx_2", amount="9" * 401), server_row("tx_3", amount="2.50")]
    events, txns = staged(spark, [client_row("a1")], payments)
    facts = reconcile.fct_reconciliation(txns, events)
    total = marts.fct_revenue_summary(facts).where("reconciliation_status = 'TOTAL'").first()
    assert (total.tx_count, total.server_revenue) == (2, 1e21)
    rejected = staging.quarantine(staging.flatten_server_logs(server_df(spark, payments)), "server_logs", "tx_id").collect()
    assert [(r.record_id, r.reason) for r in rejected] == [("tx_2", "bad_amount")]
    profile = {r.column_name: r for r in profiling.profile_columns({"payments": txns}).collect()}
    assert (profile["amount"].min_value, profile["amount"].max_value) == ("2.5", "1" + "0" * 21)


def test_ratios_of_large_counts_are_exact(spark):
    rows = [(2**53 + 1, 2**54 + 2), (10**17, 3 * 10**17), (1, 0)]
    got = spark.createDataFrame(rows, "a long, b long").select(ratio_half_up("a", "b", 4)).collect()
    assert [r[0] for r in got] == [0.5, 0.3333, None]


@pytest.fixture
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_lags_and_hours_do_not_depend_on_the_session_zone(spark, in_zone, zone):
    in_zone(zone)
    # 02:30 on this day does not exist in Los Angeles
    events, txns = staged(
        spark,
        [client_row("a1", ts="2024-03-10T01:55:59Z", name="purchase_intent", value="10")],
        [server_row("tx_1", ts="2024-03-10T02:30:00Z", ext_id="a1")],
    )
    assert reconcile.fct_reconciliation(txns, events).first().lag_minutes == 35
    assert profiling.attribution_rate_by_hour(txns).first().hour_start == dt.datetime(2024, 3, 10, 2)
    flat_c = staging.flatten_client_events(client_df(spark, [client_row("a1", ts="2024-03-01T10:00:00Z")]))
    flat_s = staging.flatten_server_logs(server_df(spark, [server_row("tx_1", ts="2024-03-01T11:30:00.5Z")]))
    late = {r.feed: r for r in profiling.late_delivery_profile(flat_c, flat_s).collect()}
    assert (late["client_events"].late_rows, late["client_events"].max_delay_minutes) == (1, 120)
    assert (late["server_logs"].late_rows, late["server_logs"].max_delay_minutes) == (0, 29)


def test_rejects_are_found_without_a_shuffle(spark):
    flat = staging.flatten_client_events(client_df(spark, [client_row("a1", user=None)]))
    plan = staging.quarantine(flat, "client_events", "event_id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_a_strict_contract_fails_whatever_is_selected(spark):
    strict = staging.enforce_contract(spark.createDataFrame([("a", "1"), ("b", "x")], "k string, v string"), ["k"], {"v": "int"}, on_error="raise")
    for read in (strict.count, strict.select("k").collect):
        with pytest.raises(Exception, match="bad_v"):
            read()


def test_nested_fields_are_conformed_by_name(spark):
    df = spark.sql("select named_struct('b', 'two', 'a', 'one', 'new', 1) as s union all select null")
    want = StructType.fromDDL("s struct<a: string, b: string, c: int>, extra date")
    rows = staging.conform_schema(df, want).collect()
    assert [r.s and tuple(r.s) for r in rows] == [("one", "two", None), None] and rows[0].extra is None


def test_text_after_a_stray_bracket_is_no_payload(spark):
    # replies made up for the test
    texts = ['{"a":1}] so there', '{"a":1}', "[1, 2]", '5 findings: [{"id": 1}]', '1, "end of text"', '7,8']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(findings.strict_json(F.col("t")).cast("string").alias("v"))
    assert [r.v for r in df.collect()] == [None, '{"a":1}', "[1,2]", None, None, None]


# Evidence queries made up for the test.
RUNS = [
    "select count(*) from `dim_users`;",
    "select extract(year from first_seen) from dim_users",
    "select trim(both ' ' from user_id) from dim_users",
    "select user_id is distinct from 'u1' from dim_users",
    "select a.user_id, b.user_id from dim_users a join dim_users b on a.user_id = b.user_id",
    "select user_id from dim_users where user_id in (select user_id from dim_users)",
]
REFUSED = [
    "select transform(user_id) using 'cat' from dim_users",
    "select * from dim_users, secret_table",
    "select * from dim_users, parquet.`/tmp/x`",
    "select (select max(x) from secret_table) from dim_users",
    "select 1; select 2",
    "drop table dim_users",
    "select reflect('java.lang.System', 'exit', 1)",
]


def test_evidence_reads_the_given_tables_and_nothing_else(spark):
    spark.sql("select 'u1' as user_id, date'2024-03-01' as first_seen").createOrReplaceTempView("dim_users")
    spark.sql("select 1 as x").createOrReplaceTempView("secret_table")
    results = {q: findings.run_query(spark, q, ["dim_users"]) for q in RUNS + REFUSED}
    assert {q: r[1] for q, r in results.items() if r[0] != (q in RUNS)} == {}


def test_lookups_join_without_counting_them_first(spark):
    events, _ = staged(spark, [client_row("a1", source="searchly")], [server_row("tx_1")])
    row = marts.int_events_enriched(events, *lookups(spark)).first()
    assert (row.channel_type, row.funnel_order) == ("search", 1)
