"""The reconciliation stream, batch by batch, over hand-written deliveries."""

import uuid

from helpers import client_df, client_row, lookups, server_df, server_row

from ledgermatch.plans.model import Model
from ledgermatch.session import shared_dir
from ledgermatch.sources.tables import RawTables
from ledgermatch.streaming.keyed import KeyedStore
from ledgermatch.streaming.reconciliation import ReconciliationState, combined_stream


def _intent(event_id, value, rec, name="purchase_intent"):
    return client_row(event_id, name=name, value=value, rec=rec)


BATCHES = [
    ([_intent("a", "5", 0), _intent("b", "6", 0, "page_view"), _intent("c", "7", 5)], [server_row("t1", ext_id="a"), server_row("t2", ext_id="late")]),
    # an intent behind its payment, and copies that are older than the stored ones
    ([_intent("late", "8", 6), _intent("b", "9", -1), _intent("c", "1", 4)], [server_row("t3", ext_id="b", rec=6), server_row("t1", ext_id="c", amount="1", rec=-1)]),
    # an intent that turns out to be none, and a payment that now names another one
    ([_intent("a", "5", 7, "page_view")], [server_row("t2", "2024-03-02T10:05:00Z", ext_id="c", rec=7)]),
    ([], [server_row("t4", ext_id="a", rec=8)]),
    # an older copy, and rows delivered twice
    ([_intent("a", "4", 6), _intent("late", "8", 6)], [server_row("t4", ext_id="a", rec=8)] * 2),
]


def test_batches_in_any_order_give_the_facts_without_reading_the_whole_stores(spark, monkeypatch):
    def whole(*_):
        raise AssertionError("a batch read a whole keyed store")

    monkeypatch.setattr(KeyedStore, "table", whole)
    state = ReconciliationState(spark, f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}")
    for number, (events, payments) in enumerate(BATCHES):
        batch = combined_stream(client_df(spark, events), server_df(spark, payments))
        for _ in range(2 if number == 2 else 1):  # one batch is replayed, as after a crash
            state.apply(batch, number)
    events, payments = [[row for batch in BATCHES for row in batch[side]] for side in (0, 1)]
    full = Model(RawTables(client_df(spark, events), server_df(spark, payments), *lookups(spark)))
    for got, want in ((state.facts(), full.fct_reconciliation), (state.summary(), full.fct_revenue_summary)):
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
