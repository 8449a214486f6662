import random

from pyspark.sql import functions as F

from ledgermatch.operators import approx, profiling
from ledgermatch.plans import queries


def _brute_force_runs(rows):
    rows = sorted(rows, key=lambda r: r[1])
    runs = []
    for tx, n, linked, amount in rows:
        if runs and runs[-1][0] == linked:
            runs[-1][2] = tx
            runs[-1][3] += 1
            runs[-1][4] += amount
        else:
            runs.append([linked, tx, tx, 1, amount])
    return sorted((r[0], r[1], r[2], r[3], round(r[4], 2)) for r in runs)


def test_runs_match_a_sequential_scan_across_id_ranges(spark):
    rng = random.Random(7)
    rows, linked = [], True
    for n in range(990, 1400):
        if rng.random() < 0.15:
            continue  # gaps in the numbering do not break a run
        if rng.random() < 0.1:
            linked = not linked
        rows.append((f"tx_{n}", n, linked, float(rng.randint(100, 9999)) / 100))
    df = spark.createDataFrame(
        [(tx, None if not lk else "a1", amt) for tx, _, lk, amt in rows] + [("bad_id", None, 1.0)],
        "tx_id string, ext_id string, amount double",
    )
    # ranges of 16 ids force many stitches across range borders
    got = sorted(tuple(r) for r in profiling.attribution_blocks(df, id_range=16).collect())
    assert got == _brute_force_runs(rows)
    assert sum(r[3] for r in got) == len(rows)


def test_approximate_distinct_counts_within_two_percent(spark, small):
    m = queries.model(spark, small)
    est = {r.activity_date: r for r in approx.approx_daily_active_users(m.stg_client_events, m.stg_server_logs).collect()}
    exact = {
        r.d: r.n
        for r in m.stg_client_events.groupBy(F.to_date("event_timestamp").alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()
    }
    for d, n in exact.items():
        assert abs(est[d].client_users - n) <= 0.02 * n


def test_lag_quantiles_within_rank_error(spark, small):
    m = queries.model(spark, small)
    q = {r.report_date: r for r in approx.approx_lag_quantiles(m.fct_reconciliation).collect()}
    lags = {}
    for r in m.fct_reconciliation.where("event_id is not null").select("report_date", "lag_minutes").collect():
        lags.setdefault(r.report_date, []).append(r.lag_minutes)
    for d, vals in lags.items():
        vals.sort()
        n = len(vals)
        assert q[d].pairs == n
        for f, got in ((0.5, q[d].p50_lag), (0.9, q[d].p90_lag), (0.99, q[d].p99_lag)):
            import math
            target = math.ceil(f * n)
            tol = max(1, int(0.01 * n))
            ok_values = {vals[i - 1] for i in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert got in ok_values


def test_partitioning_does_not_change_results(spark, small):
    a = queries.fct_revenue_summary(spark, small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = queries.fct_revenue_summary(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_profile_formats_numbers_and_times_as_plain_text(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(5.0, dt.datetime(2024, 3, 1, 10, 0, 0), "b"), (12.5, dt.datetime(2024, 3, 1, 10, 0, 0, 250000), None), (None, None, "A")],
        "amount double, ts timestamp_ntz, label string",
    )
    rows = {r.column_name: r for r in profiling.profile_columns({"t": df}).collect()}
    assert (rows["amount"].min_value, rows["amount"].max_value, rows["amount"].nulls) == ("5", "12.5", 1)
    assert (rows["ts"].min_value, rows["ts"].max_value) == ("2024-03-01 10:00:00", "2024-03-01 10:00:00.25")
    # byte order: upper case sorts before lower case
    assert (rows["label"].min_value, rows["label"].max_value, rows["label"].distinct_values) == ("A", "b", 2)
    assert {r.rows for r in rows.values()} == {3}
