import datetime as dt

from ledgermatch.operators import quality, reports
from ledgermatch.plans.model import Model
from ledgermatch.sources.tables import RawTables

from helpers import client_df, client_row, lookups, server_df, server_row


def _model(spark, client_rows, server_rows):
    et, ts = lookups(spark)
    return Model(RawTables(client_df(spark, client_rows), server_df(spark, server_rows), et, ts))


def test_classification_link_and_measures(spark):
    m = _model(
        spark,
        [
            client_row("a1", ts="2024-03-01T10:00:59Z", name="purchase_intent", product="p_1", value="100.00"),
            client_row("a2", ts="2024-03-01T10:00:00Z", name="add_to_cart", product="p_1"),
            client_row("a3", ts="2024-03-01T10:05:00Z", name="purchase_intent", product="p_2", value="50.00"),
            client_row("a4", ts="2024-03-01T23:59:00Z", name="purchase_intent", product="p_3"),
        ],
        [
            server_row("tx_1", ts="2024-03-01T10:01:00Z", amount="100.01", ext_id="a1"),
            server_row("tx_2", ts="2024-03-01T10:00:00Z", status="failed", amount="40.00", ext_id="a2"),
            server_row("tx_3", ts="2024-03-01T10:00:00Z", amount="50.00", ext_id="a3"),
            server_row("tx_4", amount="25.00"),
            server_row("tx_5", status="failed", amount="30.00"),
            server_row("tx_6", status="refunded", amount="5.00", ext_id="a1"),
            server_row("tx_7", amount="10.00", ext_id="x404"),
            server_row("tx_8", ts="2024-03-02T00:00:10Z", amount="20.00", ext_id="a4"),
        ],
    )
    f = {r.tx_id: r for r in m.fct_reconciliation.collect()}
    assert len(f) == 8
    assert f["tx_1"].reconciliation_status == "confirmed_revenue"
    assert f["tx_1"].lag_minutes == 1 and f["tx_1"].server_after_client is True
    assert f["tx_1"].amount_delta == 0.01
    # a link to a cart event matches nothing but still counts as linked
    assert f["tx_2"].event_id is None and f["tx_2"].reconciliation_status == "intent_but_failed"
    assert f["tx_2"].amount_delta == 40.0 and f["tx_2"].lag_minutes is None
    assert f["tx_3"].lag_minutes == -5 and f["tx_3"].server_after_client is False
    assert f["tx_4"].reconciliation_status == "unattributed_server_tx"
    assert f["tx_5"].reconciliation_status == "failed_unattributed"
    assert f["tx_6"].reconciliation_status is None and f["tx_6"].event_id == "a1"
    assert f["tx_7"].reconciliation_status == "confirmed_revenue" and f["tx_7"].event_id is None
    # intent with no value: delta is the full amount; payment after midnight reports on its own day
    assert f["tx_8"].amount_delta == 20.0 and f["tx_8"].report_date == dt.date(2024, 3, 2)
    assert f["tx_8"].intent_value is None and f["tx_8"].event_id == "a4"

    assert {r.tx_id for r in quality.dangling_links(m.fct_reconciliation).collect()} == {"tx_2", "tx_7"}
    assert {r.tx_id for r in quality.causality_violations(m.fct_reconciliation).collect()} == {"tx_3"}
    # a one-cent gap passes the drift check; a dangling confirmed link fails it
    assert {r.tx_id for r in quality.amount_drift(m.fct_reconciliation).collect()} == {"tx_7", "tx_8"}
    assert reports.causality_violation_count(m.fct_reconciliation).first()[0] == 1


def test_summary_totals_add_up_and_null_status_is_its_own_group(spark):
    m = _model(
        spark,
        [client_row("a1", name="purchase_intent", value="10.00")],
        [
            server_row("tx_1", amount="10.00", ext_id="a1"),
            server_row("tx_2", status="pending", amount="3.00"),
            server_row("tx_3", status="failed", amount="7.00"),
        ],
    )
    rows = {r.reconciliation_status: r for r in m.fct_revenue_summary.collect()}
    assert set(rows) == {"confirmed_revenue", "failed_unattributed", None, "TOTAL"}
    total = rows["TOTAL"]
    assert total.tx_count == 3 and total.server_revenue == 20.0 and total.client_declared_revenue == 10.0
    assert sum(r.tx_count for k, r in rows.items() if k != "TOTAL") == total.tx_count


def test_two_payments_on_one_intent_both_link(spark):
    m = _model(
        spark,
        [client_row("a1", name="purchase_intent", value="10.00")],
        [server_row("tx_1", status="failed", amount="10.00", ext_id="a1"), server_row("tx_2", amount="10.00", ext_id="a1", ts="2024-03-01T10:09:00Z")],
    )
    f = {r.tx_id: r.event_id for r in m.fct_reconciliation.collect()}
    assert f == {"tx_1": "a1", "tx_2": "a1"}


def test_scenarios(spark):
    # Failed intents of 100 and 200, unattributed completions of 150, 250 and 200.
    m = _model(
        spark,
        [client_row("a1", name="purchase_intent", value="100.00"), client_row("a2", name="purchase_intent", value="200.00")],
        [
            server_row("tx_1", status="failed", amount="100.00", ext_id="a1"),
            server_row("tx_2", status="failed", amount="200.00", ext_id="a2"),
            server_row("tx_3", amount="150.00"),
            server_row("tx_4", amount="250.00"),
            server_row("tx_5", amount="200.00"),
        ],
    )
    r = reports.net_impact(m.fct_reconciliation).first()
    assert (r.client_overcount, r.server_undercount, r.net_server_surplus) == (300.0, 600.0, 300.0)
    top = reports.failed_intents(m.fct_reconciliation).collect()
    assert [t.tx_id for t in top] == ["tx_2", "tx_1"]
    assert [t.tx_id for t in reports.top_anomalies(m.fct_reconciliation, 3).collect()] == ["tx_4", "tx_2", "tx_5"]


def test_link_is_the_same_with_a_shuffled_join(spark, small):
    from ledgermatch.plans import queries

    a = queries.fct_reconciliation(spark, small).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = queries.fct_reconciliation(spark, small).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(a, key=repr) == sorted(b, key=repr)
    assert len(a) == len({r.tx_id for r in a})


def test_ties_at_the_top_k_cut_resolve_by_id(spark):
    # Five failed intents of the same amount; only the three smallest ids make the cut.
    m = _model(
        spark,
        [client_row(f"a{i}", name="purchase_intent", value="50.00") for i in range(5)],
        [server_row(f"tx_{i}", status="failed", amount="50.00", ext_id=f"a{i}") for i in (4, 2, 0, 3, 1)],
    )
    facts = m.fct_reconciliation.repartition(5)
    assert [r.tx_id for r in reports.failed_intents(facts, 3).collect()] == ["tx_0", "tx_1", "tx_2"]
    assert [r.tx_id for r in reports.top_anomalies(facts, 2).collect()] == ["tx_0", "tx_1"]
