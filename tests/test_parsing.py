import datetime as dt

from pyspark.sql import functions as F

from ledgermatch.functions.money import cents, money, ratio_half_up
from ledgermatch.functions.parsing import decimal_or_null, iso_instant_utc


def test_iso_instants_with_offsets_fractions_and_garbage(spark):
    rows = [
        ("2024-03-04T17:02:11Z", dt.datetime(2024, 3, 4, 17, 2, 11)),
        ("2024-03-04T17:02:11.250Z", dt.datetime(2024, 3, 4, 17, 2, 11, 250000)),
        ("2024-03-04T19:02:11+02:00", dt.datetime(2024, 3, 4, 17, 2, 11)),
        ("2024-03-04T12:02:11-05:00", dt.datetime(2024, 3, 4, 17, 2, 11)),
        ("2024-03-01T00:30:00+01:00", dt.datetime(2024, 2, 29, 23, 30, 0)),
        ("2024-02-30T10:00:00Z", None),
        ("2024-03-04T25:00:00Z", None),
        ("not recorded", None),
        ("1709290000", None),
        ("2024/03/05 10:11:12", None),
        ("2024-03-04T17:02:11", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts string")
    got = [r[0] for r in df.select(iso_instant_utc(F.col("ts"))).collect()]
    assert got == [r[1] for r in rows]


def test_result_does_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-04T19:02:11+02:00",)], "ts string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(iso_instant_utc(F.col("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 4, 17, 2, 11)


def test_decimal_text(spark):
    vals = ["12", "12.5", "129.99000000000001", "-3.25", "12,50", "1.234,50", "USD 12.00", "NaN", "N/A", "free", "", None, "1e3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(decimal_or_null(F.col("v"))).collect()]
    assert got == [12.0, 12.5, 129.99000000000001, -3.25, None, None, None, None, None, None, None, None, None]


def test_money_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (129.99000000000001,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(cents(money("x"))).collect()]
    assert got == [1.01, 2.68, 129.99, -1.01]


def test_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (5, 0), (3, 2), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up("a", "b", 3)).collect()]
    assert got == [0.125, 0.667, None, 1.5, 0.333]
