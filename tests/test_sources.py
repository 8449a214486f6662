import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators import staging
from ledgermatch.sources import schemas
from ledgermatch.sources.lookups import load_seeds
from ledgermatch.sources.tables import RawTables, read_json_records
from ledgermatch.sources.warehouse import Warehouse, begin, materialize

from helpers import lookups

# The delivery records below are made up for the test.
CLIENT_RECORDS = [
    {"event_id": "a1", "timestamp": "2024-03-01T08:01:00Z", "user_id": "u1", "event_name": "page_view",
     "properties": {"url": "/blog", "source": "email", "utm": "x"}},
    {"event_id": "a2", "timestamp": "2024-03-01T08:02:00Z", "user_id": "u1", "event_name": "purchase_intent",
     "properties": {"product_id": "p_1", "value": "99.99", "currency": "EUR", "discount_code": "X1"}, "new_field": 1},
    {"event_id": "a3", "timestamp": "2024-03-01T08:03:00Z", "user_id": "u2", "event_name": "add_to_cart"},
]
SERVER_RECORDS = [
    {"tx_id": "tx_1", "timestamp": "2024-03-01T08:05:00Z", "user_id": "u1", "status": "completed", "amount": "99.99",
     "meta": {"ext_id": "a2", "gateway": "gw-north", "attempt": 1}},
    {"tx_id": "tx_2", "timestamp": "2024-03-01T09:00:00Z", "user_id": "u3", "status": "failed", "amount": "5"},
]


def _write(folder, name, records, lines=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        if lines:
            f.write("\n".join(json.dumps(r) for r in records))
        else:
            json.dump(records, f)


def test_json_delivery_files_array_and_lines(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/client", "0800-c00.json", CLIENT_RECORDS[:2])
    _write(f"{d}/client", "0900-c00.json", CLIENT_RECORDS[2:])
    _write(f"{d}/server", "0900-c00.json", SERVER_RECORDS)
    et, ts = lookups(spark)
    raw = RawTables.from_json(spark, f"{d}/client", f"{d}/server", et, ts)
    assert raw.client_events.count() == 3 and raw.server_logs.count() == 2
    stg = {r.event_id: r for r in staging.stg_client_events(raw.client_events).collect()}
    assert stg["a2"].intent_value == 99.99 and stg["a3"].url is None and stg["a1"].traffic_source == "email"
    files = {r.batch_file.rsplit("/", 1)[-1] for r in raw.client_events.collect()}
    assert files == {"0800-c00.json", "0900-c00.json"}
    _write(f"{d}/lines", "x.jsonl", SERVER_RECORDS, lines=True)
    body = read_json_records(spark, f"{d}/lines", schemas.SERVER_LOGS)
    assert body.count() == 2 and body.where(F.col("meta").isNull()).count() == 1


def test_json_arrays_are_read_whole_however_they_are_laid_out(spark):
    d = tempfile.mkdtemp()
    tricky = {"tx_id": "tx_9", "user_id": "}, {", "status": '[{"a": 1}]', "meta": None}
    records = [*SERVER_RECORDS, tricky, {}]
    layouts = {
        "one_line": json.dumps(records), "indented": json.dumps(records, indent=2),
        "a_line_each": "[\n" + ",\n".join(map(json.dumps, records)) + "\n]\n", "leading_commas": "[" + "\n,".join(map(json.dumps, records)) + "]",
        "empty": "[]", "lines": "\n".join(map(json.dumps, records)),
    }
    for name, text in layouts.items():
        os.makedirs(f"{d}/{name}")
        with open(f"{d}/{name}/f.json", "w") as f:
            f.write(text)
    got = {}
    for r in read_json_records(spark, d, schemas.SERVER_LOGS).collect():
        got.setdefault(r._source_file.split("/")[-2], []).append((r.tx_id, r.user_id, r.status, r.meta and r.meta.ext_id))
    want = [("tx_1", "u1", "completed", "a2"), ("tx_2", "u3", "failed", None), ("tx_9", "}, {", '[{"a": 1}]', None), (None, None, None, None)]
    assert got == {name: want for name in layouts if name != "empty"}


def test_seeds_from_csv(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/et.csv", "w") as f:
        f.write("event_name,description,funnel_stage,funnel_order\npage_view,viewed,awareness,1\n")
    with open(f"{d}/ts.csv", "w") as f:
        f.write("traffic_source,channel_type,is_paid\ndirect,direct,false\nsearchly,search,true\n")
    et, ts = load_seeds(spark, f"{d}/et.csv", f"{d}/ts.csv", fmt="csv")
    assert et.first().funnel_order == 1
    assert {r.traffic_source: r.is_paid for r in ts.collect()} == {"direct": False, "searchly": True}


def test_stamp_load_and_conform_schema(spark):
    df = spark.createDataFrame([("a1", "x"), ("a2", None)], "event_id string, extra string")
    stamped = staging.stamp_load(df, "load-1", ["event_id"])
    rows = stamped.collect()
    assert {r._load_id for r in rows} == {"load-1"} and len({r._row_hash for r in rows}) == 2
    conformed = staging.conform_schema(df, schemas.CLIENT_EVENTS)
    assert conformed.columns == schemas.CLIENT_EVENTS.fieldNames() and conformed.count() == 2


def test_materialize_views_and_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    b = begin(wh)
    materialize(b, "three_rows", "table", spark.range(3))
    materialize(b, "two_rows", "view", "select id from {three_rows} where id > 0", ["three_rows"])
    materialize(b, "one_row", "view", "select max(id) as id from {two_rows}", ["two_rows"])
    b.commit()
    assert [wh.read(n).count() for n in ("three_rows", "two_rows", "one_row")] == [3, 2, 1]
    assert wh.fs.list_names(f"{wh.root}/v/{wh.current()}") == ["three_rows"]
    later = begin(wh)
    later.write("three_rows", spark.range(9))
    later.commit()
    assert wh.read("one_row").first().id == 8  # a view follows its tables


def test_replaced_slices_leave_the_others_untouched(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    day = F.col("day")
    b = begin(wh)
    b.write("t", spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "day string, n int"), day)
    b.commit()
    first = wh.catalog()["t"]["slices"]
    b = begin(wh)
    b.write("t", spark.createDataFrame([("b", 20), ("c", 30)], "day string, n int"), day, replace=["b", "c"])
    b.commit()
    assert sorted(r.n for r in wh.read("t").collect()) == [1, 3, 20, 30]
    assert [r.n for r in wh.read("t", slices=["c"]).collect()] == [30]
    now = wh.catalog()["t"]["slices"]
    assert now["a"] == first["a"] and now["none"] == first["none"] and now["b"] != first["b"]
    wh.forget_old_versions()
    assert wh.versions() == [wh.current()] and wh.read("t").count() == 4 and not wh.fs.exists(f"{wh.root}/v/{first['b']}")
    with pytest.raises(PermissionError):  # another object doesn't delete what it hasn't written
        Warehouse(spark, wh.root).forget_old_versions()


def test_command_line_lists_and_runs_queries(spark, small, capsys):
    from ledgermatch.__main__ import available, main

    names = available()
    assert "fct_revenue_summary" in names and "model" not in names
    assert main(["net_impact", small, "--show", "1"]) == 0
    assert "net_server_surplus" in capsys.readouterr().out
