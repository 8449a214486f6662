"""Lost links, last touches, sessions and versions on small hand-written feeds."""

import datetime as dt
import random

import pytest
from helpers import client_df, client_row, lookups, server_df, server_row

from ledgermatch.operators import history, journeys, marts, recovery, staging
from ledgermatch.plans.model import Model
from ledgermatch.sources.tables import RawTables

START = dt.datetime(2024, 3, 1)


def iso(minutes):
    return (START + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")


def staged(spark, client, server):
    return staging.stg_server_logs(server_df(spark, server)), staging.stg_client_events(client_df(spark, client))


# lost links -------------------------------------------------------------------------
def greedy(intents, sales, lag):
    """Accept fitting pairs one by one: smallest difference, then tx_id, then event_id."""
    pairs = sorted(
        (at - since, tx, event) for tx, (who, cents, at) in sales.items() for event, (user, value, since) in intents.items()
        if who == user and cents == value and 0 <= at - since <= lag
    )
    out, used = dict.fromkeys(sales), set()
    for _, tx, event in pairs:
        if out[tx] is None and event not in used:
            out[tx] = event
            used.add(event)
    return out


@pytest.mark.parametrize(("seed", "lag"), [(1, 60), (2, 60), (3, 5), (4, 200), (5, 0)])
def test_lost_links_equal_the_greedy_matching(spark, seed, lag):
    draw = random.Random(seed)
    place = lambda: (draw.choice(["u1", "u1", "u2"]), draw.choice([1000, 1000, 2550]), draw.choice([draw.randrange(0, 3000), draw.randrange(1430, 1450)]))
    intents, sales = {f"a{k}": place() for k in range(150)}, {f"tx_{k}": place() for k in range(150)}
    pay, ev = staged(
        spark,
        [client_row(e, iso(at), user, "purchase_intent", value=f"{c / 100}") for e, (user, c, at) in intents.items()],
        [server_row(t, iso(at), user, amount=f"{c / 100:.2f}") for t, (user, c, at) in sales.items()],
    )
    got = recovery.recover_lost_links(pay, ev, lag).collect()
    assert {r.tx_id: r.event_id for r in got} == greedy(intents, sales, lag)
    assert all(r.event_id is None or r.client_timestamp == START + dt.timedelta(minutes=intents[r.event_id][2]) for r in got)


def test_lost_links_use_only_free_intents_and_unlinked_sales(spark):
    pay, ev = staged(
        spark,
        [
            client_row("taken", iso(0), "u1", "purchase_intent", value="10"),
            client_row("failed", iso(1), "u1", "purchase_intent", value="10.004"),
            client_row("cart", iso(8), "u1", "add_to_cart", value="10"),
            client_row("no_value", iso(9), "u1", "purchase_intent"),
        ],
        [
            server_row("t1", iso(2), ext_id="taken"), server_row("t2", iso(3), status="failed", ext_id="failed"),
            server_row("t3", iso(10)), server_row("t4", iso(11), status="failed"), server_row("t5", iso(62)),
        ],
    )
    got = {r.tx_id: r.event_id for r in recovery.recover_lost_links(pay, ev).collect()}
    assert got == {"t3": "failed", "t5": None}


# touches and sessions ---------------------------------------------------------------
def test_last_touch_is_the_latest_one_up_to_the_payment(spark):
    _, sources = lookups(spark)
    pay, ev = staged(
        spark,
        [
            client_row("a1", iso(0), source="direct"), client_row("a2", iso(500), source="searchly"), client_row("a3", iso(500), source="email"),
            client_row("a4", iso(510)), client_row("a5", iso(900), source="Email"), client_row("a6", iso(5), "u2", source="direct"),
        ],
        [
            server_row("same", iso(500)), server_row("before", iso(499)), server_row("days_later", iso(9000)), server_row("first", "2024-02-29T10:00:00Z"),
            server_row("stranger", iso(600), "u3"), server_row("linked", iso(511), ext_id="a4"), server_row("failed", iso(511), status="failed"),
        ],
    )
    got = {r.tx_id: (r.touch_at and int((r.touch_at - START).total_seconds() / 60), r.traffic_source, r.channel_type, r.is_paid) for r in journeys.last_touch_attribution(pay, ev, sources).collect()}
    assert got == {
        "same": (500, "email", "email", False), "before": (0, "direct", "direct", False), "days_later": (900, "Email", None, None),
        "first": (None, None, None, None), "stranger": (None, None, None, None), "linked": (500, "email", "email", False),
    }


def test_sessions_end_after_a_pause_and_run_across_midnight(spark):
    types, sources = lookups(spark)
    minutes = [0, 30, 60, 91, 1430, 1445, 1470]
    names = ["page_view", "page_view", "add_to_cart", "page_view", "page_view", "purchase_intent", "page_view"]
    sent = [None, "searchly", "email", None, "email", "direct", None]
    pay, ev = staged(
        spark,
        [client_row(f"a{m}", iso(m), "u1", n, source=s) for m, n, s in zip(minutes, names, sent)] + [client_row("b", iso(20), "u2", source="direct")],
        [server_row("t1", iso(5000), "u9", ext_id="a1445", amount="10.25"), server_row("t2", iso(1500), ext_id="a1445", amount="1"), server_row("t3", ext_id="a60"), server_row("t4", ext_id="a1445", status="failed")],
    )
    got = journeys.fct_sessions(marts.int_events_enriched(ev, types, sources), pay).collect()
    at = lambda t: int((t - START).total_seconds() / 60)
    assert sorted((r.user_id, at(r.session_start), at(r.session_end), r.events, r.page_views, r.add_to_cart_count, r.purchase_intent_count, r.entry_source, r.any_paid_session, r.settled_revenue) for r in got) == [
        ("u1", 0, 60, 3, 2, 1, 0, "searchly", True, 0.0), ("u1", 91, 91, 1, 1, 0, 0, None, False, 0.0),
        ("u1", 1430, 1470, 3, 2, 0, 1, "email", False, 11.25), ("u2", 20, 20, 1, 1, 0, 0, "direct", False, 0.0),
    ]
    every_event = journeys.fct_sessions(marts.int_events_enriched(ev, types, sources), pay, gap_minutes=0)
    assert every_event.count() == 8


# versions ---------------------------------------------------------------------------
def test_history_has_a_row_per_change(spark):
    rows = [
        server_row("t1", status="pending", rec=0, batch="f1"), server_row("t1", status="pending", rec=1, batch="f2"), server_row("t1", rec=2, batch="f3"),
        server_row("t1", amount="oops", rec=3, batch="f4"), server_row("t1", status="pending", rec=4, batch="f5"),
        server_row("t1", status="failed", rec=5, batch="f6"), server_row("t1", status="refunded", rec=5, batch="f7"), server_row("bad", user=None),
    ]
    hist = history.payment_history(staging.flatten_server_logs(server_df(spark, rows)))
    hour = lambda t: t and (t.hour + 24 * (t.day - 1) - 12)
    assert [(r.status, hour(r.valid_from), hour(r.valid_to)) for r in hist.orderBy("valid_from").collect()] == [
        ("pending", 0, 2), ("completed", 2, 4), ("pending", 4, 5), ("refunded", 5, None),
    ]


def test_restatements_equal_a_rebuild_at_every_close(spark):
    draw = random.Random(7)
    ids = [f"a{k}" for k in range(12)]
    client = [client_row(draw.choice(ids), iso(draw.randrange(4000)), name=draw.choice(["purchase_intent"] * 4 + ["page_view"]), value=str(draw.randrange(9)), rec=draw.randrange(-12, 90), batch=f"c{k}") for k in range(60)]
    server = [
        server_row(f"t{draw.randrange(25)}", iso(draw.randrange(4000)), status=draw.choice(["completed", "completed", "failed", "pending"]), amount=f"{draw.randrange(99)}.55",
                   ext_id=draw.choice([None, *ids]), rec=draw.randrange(-12, 90), batch=f"s{k}") for k in range(120)
    ]
    raw = RawTables(client_df(spark, client), server_df(spark, server), *lookups(spark))
    m = Model(raw)
    got = {(r.report_date, r.reconciliation_status): tuple(r[2:]) for r in history.revenue_restatements(m.server_flat, m.client_flat).collect()}

    final = {(r.report_date, r.reconciliation_status): r for r in m.fct_revenue_summary.collect()}
    reported = {}
    for day in {START.date() + dt.timedelta(days=k) for k in range(4)}:
        closed = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=30)
        then = RawTables(client_df(spark, [r for r in client if r[5] < closed]), server_df(spark, [r for r in server if r[6] < closed]), raw.event_types, raw.traffic_sources)
        reported |= {(r.report_date, r.reconciliation_status): r for r in Model(then).fct_revenue_summary.collect() if r.report_date == day}
    want = {}
    for key in final.keys() | reported.keys():
        old, new = reported.get(key), final.get(key)
        pair = [(x[c] if x else 0) for c in ("tx_count", "server_revenue", "client_declared_revenue") for x in (old, new)]
        want[key] = (*pair, round(pair[3] - pair[2], 2))
    assert got == want and any(row[-1] for row in got.values())
