
from ledgermatch.operators import staging
from ledgermatch.plans import queries
from ledgermatch.plans.model import Model
from ledgermatch.sources.tables import RawTables

from helpers import client_df, client_row, lookups, server_df, server_row


def _model(spark, client_rows, server_rows):
    et, ts = lookups(spark)
    return Model(RawTables(client_df(spark, client_rows), server_df(spark, server_rows), et, ts))


def test_newest_valid_delivery_wins_and_invalid_rows_are_quarantined(spark):
    m = _model(
        spark,
        [
            client_row("a1", value="10.00", name="purchase_intent", product="p_1", rec=0),
            client_row("a1", value="12.50", name="purchase_intent", product="p_1", rec=5, batch="client/2024-03-01/1700-c00.json"),
            # a later copy that fails validation must not replace the valid one
            client_row("a1", ts="not recorded", value="99.00", name="purchase_intent", rec=9),
            client_row("a2", user=None),
            client_row("a3", ts="2024-02-30T10:00:00Z"),
            client_row(None),
            client_row("a4", name=None),
        ],
        [
            server_row("tx_1", status="pending", rec=0),
            server_row("tx_1", status="completed", rec=3),
            server_row("tx_2", amount="1.234,50"),
            server_row("tx_3", amount=None),
            server_row("tx_4", status=None),
        ],
    )
    events = {r.event_id: r for r in m.keyed_client_events.collect()}
    assert set(events) == {"a1"}
    assert events["a1"].intent_value == 12.5
    payments = {r.tx_id: r.status for r in m.keyed_server_logs.collect()}
    assert payments == {"tx_1": "completed"}
    reasons = sorted(((r.feed, r.record_id, r.reason) for r in m.quarantine.collect()), key=repr)
    assert reasons == sorted(
        [
            ("client_events", "a1", "bad_timestamp"),
            ("client_events", "a2", "missing_user_id"),
            ("client_events", "a3", "bad_timestamp"),
            ("client_events", None, "missing_event_id"),
            ("client_events", "a4", "missing_event_name"),
            ("server_logs", "tx_2", "bad_amount"),
            ("server_logs", "tx_3", "bad_amount"),
            ("server_logs", "tx_4", "missing_status"),
        ],
        key=repr,
    )


def test_flattening_keeps_text_and_drops_unknown_fields(spark):
    m = _model(
        spark,
        [
            client_row("a1", name="Page_View", source="Searchly", url="/blog", referrer="x" * 2000),
            client_row("a2", props=False),
            client_row("a3", name="purchase_intent", product="p_7", value="99.99", currency="EUR", discount_code="SPRING"),
            client_row("a4", name="purchase_intent", product="p_7"),
        ],
        [server_row("tx_1", meta=False), server_row("tx_2", ext_id=None), server_row("tx_3", ext_id="a3")],
    )
    rows = {r.event_id: r for r in m.stg_client_events.collect()}
    assert rows["a1"].event_name == "Page_View" and rows["a1"].traffic_source == "Searchly"
    assert (rows["a2"].url, rows["a2"].traffic_source, rows["a2"].product_id, rows["a2"].intent_value) == (None,) * 4
    assert rows["a3"].intent_value == 99.99
    assert rows["a4"].intent_value is None
    assert m.stg_client_events.columns == [
        "event_id", "event_timestamp", "user_id", "event_name", "url", "traffic_source", "product_id", "intent_value"
    ]
    links = {r.tx_id: r.ext_id for r in m.stg_server_logs.collect()}
    assert links == {"tx_1": None, "tx_2": None, "tx_3": "a3"}


def test_ties_between_copies_in_one_file_do_not_depend_on_partitioning(spark):
    rows = [client_row("a1", user=f"u{i}") for i in range(20)]
    df = client_df(spark, rows)
    one = staging.stg_client_events(df.coalesce(1)).collect()
    many = staging.stg_client_events(df.repartition(7)).collect()
    assert one == many and len(one) == 1


def test_merge_by_key_is_idempotent_and_keeps_untouched_rows(spark):
    first = staging.keyed_client_events(staging.flatten_client_events(client_df(spark, [client_row("a1"), client_row("a2")])))
    batch = staging.keyed_client_events(
        staging.flatten_client_events(client_df(spark, [client_row("a2", user="u9", rec=2), client_row("a3")]))
    )
    merged = staging.merge_by_key(first, batch, "event_id", staging.client_order())
    again = staging.merge_by_key(merged, batch, "event_id", staging.client_order())
    got = sorted((r.event_id, r.user_id) for r in merged.collect())
    assert got == [("a1", "u1"), ("a2", "u9"), ("a3", "u1")]
    assert sorted(merged.collect()) == sorted(again.collect())
    # an older delivery folded in later does not win
    stale = staging.keyed_client_events(staging.flatten_client_events(client_df(spark, [client_row("a2", user="u0", rec=-5)])))
    assert {r.event_id: r.user_id for r in staging.merge_by_key(merged, stale, "event_id", staging.client_order()).collect()}["a2"] == "u9"


def test_empty_feeds(spark):
    m = _model(spark, [], [])
    assert m.fct_reconciliation.count() == 0
    assert m.fct_revenue_summary.count() == 0
    assert m.dim_dates.count() == 0
    assert m.dim_users.count() == 0


def test_enforce_contract_quarantines_or_raises(spark):
    import pytest

    df = spark.createDataFrame([("a", "1.5"), (None, "2"), ("c", "x")], "k string, v string")
    ok, bad = staging.enforce_contract(df, ["k"], {"v": "double"})
    assert [tuple(r) for r in ok.collect()] == [("a", 1.5)]
    assert sorted(r.reject_reason for r in bad.collect()) == ["bad_v", "missing_k"]
    with pytest.raises(Exception):
        staging.enforce_contract(df, ["k"], {"v": "double"}, on_error="raise").collect()


def test_past_events_are_spread_over_tasks_before_they_are_sorted(spark, small, capsys):
    queries.events_as_of_delivery(spark, small).explain()
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]
