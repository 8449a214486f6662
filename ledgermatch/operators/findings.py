"""Verifying audit findings: recover JSON from model replies, parse findings,
gather SQL evidence read-only, merge verdicts and tally them.

Replies live in a table `responses(run_id, position, text)`: position 0 is
the findings reply, position n the verdict on finding n.  JSON recovery runs
JVM-side on Spark's VARIANT type.  Strictness comes from parsing the
candidate in brackets before a marker and requiring just these two elements,
because a plain parse accepts trailing text ('5 findings: [...]' would be 5).
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

MAX_FINDINGS = 5
MAX_EVIDENCE_ROWS = 20
EXPLANATION_CHARS = 300
VERDICT_STATUSES = ["confirmed", "retracted", "revised", "unverified"]


# JSON recovery ----------------------------------------------------------------
def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# Follows the text inside the brackets; if it is not the second and last element, the text held more than one value.
_END = "end of text"


def strict_json(text: Column) -> Column:
    """VARIANT of `text` when the whole text is exactly one JSON value, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    arr = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.size(arr) == 2) & (F.try_variant_get(F.get(arr, F.lit(1)), "$", "string") == _END)
    return F.when(whole, F.get(arr, F.lit(0)))


def _span(text: Column, open_ch: str, close_ch: str) -> Column:
    first = F.instr(text, open_ch)
    last = F.length(text) - F.instr(F.reverse(text), close_ch) + 1
    ok = (first > 0) & (F.instr(F.reverse(text), close_ch) > 0) & (last > first)
    return F.when(ok, F.substring(text, first, last - first + 1))


def _json_type(v: Column) -> Column:
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), "array")
        .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), "object")
        .otherwise("scalar")
    )


def extract_json_payloads(responses: DataFrame) -> DataFrame:
    """Per (run_id, position): the first strict JSON among whole text, [..] span, {..} span.

    Each candidate is parsed once into its own column, and the type is read
    from the chosen value, so no parse is repeated inside one expression.
    """
    r = responses.dropDuplicates(["run_id", "position"])
    spans = r.select(
        "run_id",
        "position",
        _strip_ws(F.col("text")).alias("_whole"),
        _span(F.col("text"), "[", "]").alias("_arr"),
        _span(F.col("text"), "{", "}").alias("_obj"),
    )
    parsed = spans.select(
        "*",
        strict_json(F.col("_whole")).alias("_v_whole"),
        strict_json(F.col("_arr")).alias("_v_arr"),
        strict_json(F.col("_obj")).alias("_v_obj"),
    )
    chosen = parsed.select(
        "run_id",
        "position",
        F.when(F.col("_v_whole").isNotNull(), F.col("_whole"))
        .when(F.col("_v_arr").isNotNull(), F.col("_arr"))
        .when(F.col("_v_obj").isNotNull(), F.col("_obj"))
        .alias("payload"),
        F.coalesce("_v_whole", "_v_arr", "_v_obj").alias("_v"),
    )
    return chosen.select("run_id", "position", "payload", _json_type(F.col("_v")).alias("payload_type"))


# findings -----------------------------------------------------------------------
def _field(v: Column, name: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, f"$['{name}']", kind)


def parse_findings(payloads: DataFrame, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """One row per finding object among the first `max_findings` array elements of position 0."""
    arrays = payloads.where((F.col("position") == 0) & (F.col("payload_type") == "array")).select(
        "run_id", F.slice(F.try_variant_get(F.parse_json("payload"), "$", "array<variant>"), 1, max_findings).alias("a")
    )
    elems = arrays.select("run_id", F.posexplode("a").alias("i", "e")).where(
        F.try_variant_get(F.col("e"), "$", "map<string,variant>").isNotNull()
    )
    e = F.col("e")
    pos = (F.col("i") + 1).cast("int")
    return elems.select(
        "run_id",
        pos.alias("position"),
        F.coalesce(_field(e, "id"), F.concat(F.lit("F"), pos.cast("string"))).alias("finding_id"),
        F.coalesce(_field(e, "title"), F.lit("Untitled")).alias("title"),
        _field(e, "finding").alias("finding"),
        _field(e, "category").alias("category"),
        F.coalesce(_field(e, "estimated_impact_usd", "double"), F.lit(0.0)).alias("estimated_impact_usd"),
        _field(e, "confidence").alias("confidence"),
        F.coalesce(_field(e, "verification_sql"), F.lit("")).alias("verification_sql"),
    )


def apply_verdicts(findings: DataFrame, payloads: DataFrame, responses: DataFrame, evidence: DataFrame) -> DataFrame:
    """Merge each finding with the verdict at the same (run_id, position).

    An object verdict overrides the finding's fields it carries, also with null; anything else
    (prose, an array, no reply) leaves the finding 'unverified' with the
    first 300 characters of the reply as explanation.
    """
    texts = responses.dropDuplicates(["run_id", "position"]).select("run_id", "position", "text")
    verdicts = payloads.where(F.col("position") >= 1).join(texts, ["run_id", "position"], "inner").select(
        "run_id",
        "position",
        F.when(F.col("payload_type") == "object", F.parse_json("payload")).alias("v"),
        "text",
    )
    ev = evidence.select("run_id", "position", F.col("ok").alias("evidence_ok"))
    j = findings.join(verdicts, ["run_id", "position"], "left").join(ev, ["run_id", "position"], "left")
    v = F.col("v")
    is_obj = v.isNotNull()

    def override(name: str, absent: Column, kind: str = "string") -> Column:
        """The verdict's field, NULL if it says null, or `absent` if it doesn't have one."""
        says_null = F.is_variant_null(F.try_variant_get(v, f"$.{name}", "variant"))
        return F.when(is_obj & says_null, F.lit(None).cast(kind)).when(is_obj, F.coalesce(_field(v, name, kind), absent)).otherwise(absent)

    est = override("estimated_impact_usd", F.col("estimated_impact_usd"), "double")
    return j.select(
        "run_id",
        "position",
        override("id", F.col("finding_id")).alias("finding_id"),
        override("title", F.col("title")).alias("title"),
        override("category", F.col("category")).alias("category"),
        override("confidence", F.col("confidence")).alias("confidence"),
        est.alias("estimated_impact_usd"),
        override("status", F.lit("unverified")).alias("status"),
        F.when(is_obj, _field(v, "explanation")).otherwise(F.substring("text", 1, EXPLANATION_CHARS)).alias("explanation"),
        override("final_impact_usd", est, "double").alias("final_impact_usd"),
        "evidence_ok",
    )


def confirmed_findings(verified: DataFrame) -> DataFrame:
    """Only findings whose verdict is exactly 'confirmed'."""
    return verified.where(F.col("status") == "confirmed")


def verdict_tally(verified: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run in the replies: findings generated and counts by verdict status."""
    runs = responses.select("run_id").distinct()
    s = F.col("status")
    counts = verified.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("generated"),
        *[F.count_if(s == name).alias(name) for name in VERDICT_STATUSES],
        F.count_if(s.isNull() | ~s.isin(VERDICT_STATUSES)).alias("other"),
    )
    cols = ["generated", *VERDICT_STATUSES, "other"]
    j = runs.join(counts, "run_id", "left")
    return j.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


# evidence --------------------------------------------------------------------------
#: Built-in functions that run other code or tell about the machine, which evidence has no use for.
OUTSIDE_FUNCTIONS = {"reflect", "try_reflect", "java_method", "input_file_name", "python_worker_logs"}
#: Queries that run at the same time.
AT_ONCE = 8


def normalize_query(sql: str | None) -> str:
    """Trim white space and one final ';'."""
    q = (sql or "").strip()
    if q.endswith(";"):
        q = q[:-1].strip()
    return q


@cache
def _safe_functions(spark: SparkSession) -> frozenset[str]:
    """Names of Spark's own scalar, aggregate and table functions that evidence may call."""
    analysis = spark._jvm.org.apache.spark.sql.catalyst.analysis
    registries = analysis.FunctionRegistry.builtin(), analysis.TableFunctionRegistry.builtin()
    return frozenset(f.funcName().lower() for r in registries for f in _each(r.listFunction())) - OUTSIDE_FUNCTIONS


def _each(many):
    items = many.iterator()
    while items.hasNext():
        yield items.next()


class _Guard:
    """Walks a parsed query and refuses whatever reaches beyond the given tables.

    It judges what Spark's parser made of the text, so comments, quoting and
    literals can't hide or feign anything.  Every part of every node is
    visited, and names that a WITH defines count only where it applies.
    """

    def __init__(self, spark: SparkSession, tables):
        jvm = spark._jvm
        self.tables = frozenset(t.lower() for t in tables)
        self.is_many = jvm.java.lang.Class.forName("scala.collection.Iterable").isInstance
        self.is_node = jvm.java.lang.Class.forName("scala.Product").isInstance
        self.functions = _safe_functions(spark)

    def why_not(self, part, names: frozenset = frozenset()) -> str | None:
        """The first reason against this part of the plan, or None."""
        if not isinstance(part, JavaObject):
            return None
        if self.is_many(part):
            return next((why for p in _each(part) if (why := self.why_not(p, names))), None)
        if not self.is_node(part):
            return None
        kind = part.getClass().getSimpleName()
        if kind == "UnresolvedWith":
            for relation in _each(part.cteRelations()):
                own = relation.productElement(0).lower()
                if why := self.why_not(relation.productElement(1), names | {own} if part.allowRecursion() else names):
                    return why
                names |= {own}
            return self.why_not(part.child(), names)
        if kind == "UnresolvedRelation":
            name = ".".join(_each(part.multipartIdentifier()))
            return None if name.lower() in self.tables | names else f"unknown table: {name}"
        if kind in ("UnresolvedFunction", "UnresolvedTableValuedFunction"):
            name = ".".join(_each(part.nameParts() if kind == "UnresolvedFunction" else part.name())).lower()
            if name not in self.functions:
                return f"rejected: function {name} is not allowed"
        elif "UnresolvedIdentifier" in kind:
            return "rejected: names must be written out, without IDENTIFIER"
        elif "Insert" in kind or "ScriptTransformation" in kind or kind.endswith(("Command", "Statement")):
            return f"rejected: {kind} is not a query"
        return next((why for k in range(part.productArity()) if (why := self.why_not(part.productElement(k), names))), None)


def guard_query(spark: SparkSession, sql: str | None, allowed_tables) -> str | None:
    """Why `sql` may not run read-only against `allowed_tables`, or None when it may.

    Only a single statement whose first word is SELECT passes, and only if all
    tables it reads are allowed and all functions are Spark's own harmless ones.
    """
    q = normalize_query(sql)
    if not re.match(r"(?is)^select\b", q):
        return "rejected: only a single SELECT statement may run"
    if q.endswith(";"):
        return "rejected: more than one statement"
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(q)
        return _Guard(spark, allowed_tables).why_not(plan)
    except Exception as exc:  # a parse error is an evidence failure, not a job failure
        return _message(exc)


def _message(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


EVIDENCE_SCHEMA = StructType(
    [
        StructField("query", StringType()),
        StructField("ok", BooleanType()),
        StructField("error", StringType()),
        StructField("row_count", LongType()),
        StructField("result_columns", ArrayType(StringType())),
        StructField("result_rows", ArrayType(StringType())),
    ]
)


def run_query(spark: SparkSession, sql: str, allowed_tables, max_rows: int = MAX_EVIDENCE_ROWS) -> tuple:
    """(ok, error, row_count, columns, rows as JSON texts) for one query text."""
    why = guard_query(spark, sql, allowed_tables)
    if why is not None:
        return (False, why, 0, [], [])
    try:
        df = spark.sql(normalize_query(sql))
        cols = list(df.columns)
        rows = [
            r[0]
            for r in df.limit(max_rows)
            .select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
            .collect()
        ]
        return (True, None, len(rows), cols, rows)
    except Exception as exc:  # a failing query is recorded as evidence, not raised
        return (False, _message(exc), 0, [], [])


def collect_evidence(
    spark: SparkSession, findings: DataFrame, relations: dict[str, DataFrame], max_rows: int = MAX_EVIDENCE_ROWS
) -> DataFrame:
    """Run each finding's verification query read-only against `relations`.

    Each distinct query text runs once, however many findings share it; the
    results (at most `max_rows` rows each) are joined back to the findings.
    The relations are registered as temporary views and never written.
    """
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    texts = [r[0] for r in findings.select(F.coalesce("verification_sql", F.lit("")).alias("q")).distinct().collect()]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        results = list(pool.map(lambda t: (t, *run_query(spark, t, relations.keys(), max_rows)), texts))
    ev = spark.createDataFrame(results, EVIDENCE_SCHEMA)
    return findings.select("run_id", "position", F.coalesce("verification_sql", F.lit("")).alias("query")).join(
        ev, "query", "left"
    ).select("run_id", "position", "ok", "error", "row_count", "result_columns", "result_rows")
