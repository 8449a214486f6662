import datetime as dt

from ledgermatch.operators import marts
from ledgermatch.plans.model import Model
from ledgermatch.sources.tables import RawTables

from helpers import client_df, client_row, lookups, server_df, server_row


def _model(spark, client_rows, server_rows):
    et, ts = lookups(spark)
    return Model(RawTables(client_df(spark, client_rows), server_df(spark, server_rows), et, ts))


def test_users_modes_ties_and_zero_fill(spark):
    m = _model(
        spark,
        [
            client_row("a1", user="u1", source="searchly"),
            client_row("a2", user="u1", source="direct"),
            client_row("a3", user="u1", source=None),
            client_row("a4", user="u1", name="add_to_cart", product="p_1"),
            client_row("a5", user="u2", source="podcast"),
        ],
        [
            server_row("tx_1", user="u3", status="failed", amount="10.00"),
            server_row("tx_2", user="u1", amount="10.00"),
            server_row("tx_3", user="u1", amount="10.01"),
        ],
    )
    u = {r.user_id: r for r in m.dim_users.collect()}
    assert set(u) == {"u1", "u2", "u3"}
    # tie between 'direct' and 'searchly' goes to the smaller value
    assert u["u1"].primary_traffic_source == "direct"
    assert u["u1"].total_events == 4 and u["u1"].page_views == 3 and u["u1"].add_to_cart_count == 1
    # a mean that ends in half a cent rounds up
    assert u["u1"].avg_tx_amount == 10.01 and u["u1"].total_revenue == 20.01
    # a payer with only failed payments: revenue 0, no client activity
    assert u["u3"].total_revenue == 0.0 and u["u3"].has_client_activity is False and u["u3"].first_event_at is None
    assert u["u2"].total_txns == 0 and u["u2"].has_server_activity is False and u["u2"].first_tx_at is None
    s = {r.user_id: r for r in m.int_user_transaction_summary.collect()}
    assert s["u3"].total_revenue is None


def test_products_rate_may_exceed_one_and_is_null_without_carts(spark):
    m = _model(
        spark,
        [
            client_row("a1", user="u1", name="add_to_cart", product="p_1"),
            client_row("a2", user="u1", name="purchase_intent", product="p_1", value="10.00"),
            client_row("a3", user="u2", name="purchase_intent", product="p_1", value="20.01"),
            client_row("a4", user="u2", name="purchase_intent", product="p_2"),
            client_row("a5", user="u2", name="page_view", product="p_3"),
        ],
        [],
    )
    p = {r.product_id: r for r in m.dim_products.collect()}
    assert p["p_1"].cart_to_intent_rate == 2.0 and p["p_1"].total_intent_value == 30.01 and p["p_1"].avg_intent_value == 15.01
    assert p["p_2"].cart_to_intent_rate is None and p["p_2"].avg_intent_value == 0.0 and p["p_2"].total_purchase_intents == 1
    assert p["p_3"].total_add_to_cart == 0 and p["p_3"].total_purchase_intents == 0


def test_journey_flags_and_days(spark):
    m = _model(
        spark,
        [
            client_row("a1", user="u1", ts="2024-03-01T23:50:00Z", name="purchase_intent", product="p_1", value="5.00"),
            client_row("a2", user="u1", ts="2024-03-01T08:00:00Z", source="searchly"),
        ],
        [
            server_row("tx_1", user="u1", ts="2024-03-02T00:05:00Z", amount="5.00", ext_id="a1"),
            server_row("tx_2", user="u9", ts="2024-03-02T09:00:00Z", amount="7.00"),
        ],
    )
    j = {(r.user_id, r.activity_date): r for r in m.fct_user_journey.collect()}
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert set(j) == {("u1", d1), ("u1", d2), ("u9", d2)}
    assert j[("u1", d1)].had_purchase_intent and not j[("u1", d1)].had_conversion
    assert j[("u1", d1)].any_paid_session is True and j[("u1", d1)].primary_channel_type == "search"
    # a payment just after midnight is a conversion without intent on its own day
    assert j[("u1", d2)].had_conversion and not j[("u1", d2)].had_purchase_intent
    assert j[("u9", d2)].any_paid_session is False and j[("u9", d2)].server_revenue == 7.0


def test_calendar_has_no_gaps(spark):
    m = _model(spark, [], [server_row("tx_1", ts="2024-03-02T10:00:00Z"), server_row("tx_2", ts="2024-03-05T10:00:00Z")])
    d = m.dim_dates.orderBy("date_day").collect()
    assert [r.date_day for r in d] == [dt.date(2024, 3, i) for i in range(2, 6)]
    sat = [r for r in d if r.date_day == dt.date(2024, 3, 2)][0]
    assert (sat.day_of_week_num, sat.day_of_week_name, sat.month_name, sat.is_weekend) == (6, "Saturday", "March", True)
    sun = [r for r in d if r.date_day == dt.date(2024, 3, 3)][0]
    assert sun.day_of_week_num == 0 and sun.is_weekend


def test_user_days_move_events_rather_than_partial_sets(spark):
    events = spark.createDataFrame(
        [("u1", dt.datetime(2024, 3, 1, 10), name, "p1", 5.0, "direct", "direct", False) for name in ("add_to_cart", "purchase_intent")],
        "user_id string, event_timestamp timestamp_ntz, event_name string, product_id string, intent_value double, traffic_source string, channel_type string, is_paid boolean",
    )
    days = marts.client_daily_activity(events)
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_" not in plan.split("Exchange")[1]
    assert [(r.unique_products_carted, r.unique_products_intented, r._intent_value) for r in days.collect()] == [(1, 1, 5)]
