"""Builders for small hand-written feeds used across the tests."""

from __future__ import annotations

import datetime as dt

from ledgermatch.sources import schemas

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def received(hours: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def client_row(event_id, ts="2024-03-01T10:00:00Z", user="u1", name="page_view", url=None, source=None,
               product=None, value=None, rec=0.0, batch="client/2024-03-01/1200-c00.json", props=True, **extra):
    p = None
    if props:
        p = (url, source, product, value, extra.get("currency"), extra.get("discount_code"), extra.get("referrer"))
    return (event_id, ts, user, name, p, received(rec), batch)


def server_row(tx_id, ts="2024-03-01T10:05:00Z", user="u1", status="completed", amount="10.00", ext_id=None,
               rec=0.0, batch="ledger/2024-03-01/1200-c00.json", meta=True):
    m = (ext_id, "gw-north", 1) if meta else None
    return (tx_id, ts, user, status, amount, m, received(rec), batch)


def client_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CLIENT_EVENTS)


def server_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SERVER_LOGS)


def lookups(spark):
    # The lookup values below are test fixtures shaped like the real lookups.
    et = spark.createDataFrame(
        [("page_view", "viewed", "awareness", 1), ("add_to_cart", "carted", "consideration", 2),
         ("purchase_intent", "pressed pay", "conversion", 3)],
        schemas.EVENT_TYPES,
    )
    ts = spark.createDataFrame(
        [("direct", "direct", False), ("searchly", "search", True), ("email", "email", False)],
        schemas.TRAFFIC_SOURCES,
    )
    return et, ts
