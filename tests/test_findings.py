
from ledgermatch.operators import findings

# All replies below are made up for the tests.
FINDINGS_REPLY = (
    '3 findings: [{"id": "F1", "title": "Gap", "category": "undercount", "estimated_impact_usd": "120.5",'
    ' "confidence": "high", "verification_sql": "SELECT count(*) AS n FROM t"},'
    ' {"finding": "no id, no title", "estimated_impact_usd": "lots"}, 7,'
    ' {"id": "F4", "verification_sql": "DELETE FROM t"}, {"id": "F5"}, {"id": "F6"}, {"id": "F7"}]'
)


def _responses(spark, rows):
    return spark.createDataFrame(rows, "run_id string, position int, text string")


def test_json_recovery_rules(spark):
    rows = [
        ("r", 0, ' [1, 2] '),
        ("r", 1, '{"a": 1}'),
        ("r", 2, 'Here you go: [{"a": 1}] hope it helps'),
        ("r", 3, '```json\n[{"a": 2}]\n```'),
        ("r", 4, 'no json at all'),
        ("r", 5, '5 findings: [1, 2'),
        ("r", 6, 'so {"a":[2]} ok'),
        ("r", 7, '42'),
        ("r", 7, '42'),
    ]
    out = {r.position: (r.payload, r.payload_type) for r in findings.extract_json_payloads(_responses(spark, rows)).collect()}
    assert out[0] == ("[1, 2]", "array")
    assert out[1] == ('{"a": 1}', "object")
    assert out[2] == ('[{"a": 1}]', "array")
    assert out[3] == ('[{"a": 2}]', "array")
    assert out[4] == (None, None)
    assert out[5] == (None, None)
    assert out[6] == ("[2]", "array")
    assert out[7] == ("42", "scalar")
    assert len(out) == 8


def test_parse_findings_defaults_and_cap(spark):
    payloads = findings.extract_json_payloads(_responses(spark, [("r1", 0, FINDINGS_REPLY), ("r2", 0, "nothing to report")]))
    rows = {r.position: r for r in findings.parse_findings(payloads).collect()}
    assert sorted(rows) == [1, 2, 4, 5]
    assert rows[1].estimated_impact_usd == 120.5 and rows[1].title == "Gap"
    assert rows[2].finding_id == "F2" and rows[2].title == "Untitled" and rows[2].estimated_impact_usd == 0.0
    assert rows[2].verification_sql == "" and rows[2].category is None
    assert rows[5].finding_id == "F5"


def test_guard_allows_only_single_selects(spark):
    allowed = {"t"}
    assert findings.guard_query(spark, "SELECT * FROM t;", allowed) is None
    assert findings.guard_query(spark, "  select 1 + 1  ", allowed) is None
    for bad in ["DELETE FROM t", "DROP TABLE t", "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
                "SELECT 1; DROP TABLE t", "", "SELECT reflect('java.lang.System', 'exit', '0')",
                "SELECT * FROM parquet.`/tmp/x`", "SELECT * FROM other_table"]:
        assert findings.guard_query(spark, bad, allowed) is not None, bad
    assert findings.guard_query(spark, "SELECT ';' AS semi FROM t", allowed) is None


def test_guard_judges_the_parsed_query_not_its_text(spark):
    # queries as a careless or hostile reply might hold them, made up for the test
    refused = [
        "SELECT * FROM IDENTIFIER('parquet.`/path`')", "SELECT IDENTIFIER('reflect')('java.lang.System', 'getenv')", "SELECT reflect/**/('java.lang.System', 'getenv')",
        "SELECT `reflect`('a', 'b')", "SELECT system.builtin.reflect('a', 'b')", "SELECT sum(n) OVER w FROM t WINDOW w AS (PARTITION BY java_method('a', 'b'))",
        "SELECT n FROM t ORDER BY try_reflect('a', 'b')", "SELECT (SELECT max(n) FROM hidden) FROM t", "SELECT * FROM t, LATERAL (SELECT * FROM hidden)",
        "SELECT * FROM hidden WHERE EXISTS (WITH hidden AS (SELECT 1) SELECT * FROM hidden)", "SELECT TRANSFORM(n) USING 'cat' FROM t", "SELECT * FROM t UNION SELECT * FROM hidden", "SELECT 1;;",
    ]
    for q in refused:
        assert findings.guard_query(spark, q, ["t"]), q
    accepted = [
        "SELECT * FROM (WITH a AS (SELECT n FROM t), b AS (SELECT * FROM a) SELECT * FROM b)", "SELECT 'UnresolvedRelation [x]' AS text FROM t", "SELECT 'reflect(1)' AS text FROM T",
        "SELECT round(avg(n), 2), date_trunc('day', current_date()), extract(year FROM current_date()) FROM t GROUP BY ALL", "SELECT * FROM explode(array(1, 2))",
    ]
    for q in accepted:
        assert findings.guard_query(spark, q, ["t"]) is None, q


def test_a_null_in_a_verdict_replaces_the_findings_value(spark):
    reply = '[{"id": "F1", "title": "T", "category": "c", "estimated_impact_usd": 5, "verification_sql": "SELECT 1"}, {"id": "F2", "title": "U", "estimated_impact_usd": 7}]'
    resp = _responses(spark, [("r", 0, reply), ("r", 1, '{"title": null, "status": "confirmed", "final_impact_usd": null}'), ("r", 2, '{"estimated_impact_usd": null, "status": null}')])
    payloads = findings.extract_json_payloads(resp)
    f = findings.parse_findings(payloads)
    v = {r.position: r for r in findings.apply_verdicts(f, payloads, resp, findings.collect_evidence(spark, f, {"t": spark.range(1)})).collect()}
    assert (v[1].title, v[1].category, v[1].estimated_impact_usd, v[1].final_impact_usd, v[1].status) == (None, "c", 5.0, None, "confirmed")
    assert (v[2].title, v[2].estimated_impact_usd, v[2].final_impact_usd, v[2].status) == ("U", None, None, None)


def test_evidence_rows_capped_and_errors_recorded(spark):
    t = spark.createDataFrame([(i, i * 1.5, None if i % 2 else f"x{i}") for i in range(29)], "id int, val double, label string")
    f = spark.createDataFrame(
        [("r", 1, "SELECT * FROM t ORDER BY id"), ("r", 2, "DELETE FROM t"), ("r", 3, "SELECT * FROM missing_t"),
         ("r", 4, "SELECT 1 + 1 AS two"), ("r", 5, "SELEC oops FROM t")],
        "run_id string, position int, verification_sql string",
    )
    ev = {r.position: r for r in findings.collect_evidence(spark, f, {"t": t}).collect()}
    assert ev[1].ok and ev[1].row_count == 20 and len(ev[1].result_rows) == 20
    assert ev[1].result_columns == ["id", "val", "label"] and '"label":null' in ev[1].result_rows[1]
    assert not ev[2].ok and ev[2].row_count == 0 and ev[2].error
    assert not ev[3].ok and ev[3].error
    assert ev[4].ok and ev[4].result_rows == ['{"two":2}']
    assert not ev[5].ok and ev[5].error
    assert t.count() == 29


def test_verdicts_merge_and_tally(spark):
    resp = _responses(
        spark,
        [
            ("r1", 0, FINDINGS_REPLY),
            ("r1", 1, 'After review: {"id": "F1", "status": "confirmed", "explanation": "ok", "final_impact_usd": 99}'),
            ("r1", 2, '{"status": "revised", "title": "Renamed"}'),
            ("r1", 4, "I could not verify this one, the query was rejected."),
            ("r2", 0, "no findings"),
        ],
    )
    payloads = findings.extract_json_payloads(resp)
    f = findings.parse_findings(payloads)
    ev = findings.collect_evidence(spark, f, {"t": spark.range(3).withColumnRenamed("id", "n")})
    v = {r.position: r for r in findings.apply_verdicts(f, payloads, resp, ev).collect()}
    assert v[1].status == "confirmed" and v[1].final_impact_usd == 99.0 and v[1].evidence_ok is True
    assert v[2].status == "revised" and v[2].title == "Renamed" and v[2].final_impact_usd == 0.0 and v[2].explanation is None
    assert v[4].status == "unverified" and v[4].explanation.startswith("I could not") and v[4].evidence_ok is False
    assert v[5].status == "unverified" and v[5].explanation is None
    confirmed = findings.confirmed_findings(findings.apply_verdicts(f, payloads, resp, ev)).collect()
    assert [c.position for c in confirmed] == [1]
    tally = {r.run_id: r for r in findings.verdict_tally(findings.apply_verdicts(f, payloads, resp, ev), resp).collect()}
    assert (tally["r1"].generated, tally["r1"].confirmed, tally["r1"].revised, tally["r1"].unverified) == (4, 1, 1, 2)
    assert tally["r2"].generated == 0
