"""Loading the feeds: flatten, type, validate, quarantine and key.

Each raw row is judged on its own.  A valid row is flattened into typed
columns; an invalid row is routed to the quarantine with the first rule it
breaks.  Keying keeps, per event_id or tx_id, the valid row from the newest
delivery (latest received_at, then greatest batch_file).  Remaining ties
between different copies are broken by the row's own values so the result
never depends on partitioning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermatch.functions.parsing import decimal_or_null, is_decimal_text, iso_instant_utc

CLIENT_KEYED_COLUMNS = [
    "event_id",
    "event_timestamp",
    "user_id",
    "event_name",
    "url",
    "traffic_source",
    "product_id",
    "intent_value",
    "received_at",
    "batch_file",
]
SERVER_KEYED_COLUMNS = [
    "tx_id",
    "tx_timestamp",
    "user_id",
    "status",
    "amount",
    "ext_id",
    "received_at",
    "batch_file",
]
QUARANTINE_COLUMNS = ["feed", "record_id", "reason", "received_at", "batch_file"]

# Newest delivery first; the value columns only break ties between copies
# that arrived in the same file at the same moment.
DELIVERY_ORDER = ["received_at", "batch_file"]
CLIENT_TIEBREAK = ["event_timestamp", "user_id", "event_name", "url", "traffic_source", "product_id", "intent_value"]
SERVER_TIEBREAK = ["tx_timestamp", "user_id", "status", "amount", "ext_id"]


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition raw rows by their key before parsing.

    Keying needs exactly this shuffle, so doing it first costs nothing extra:
    the newest-delivery window reuses the partitioning, and parsing runs in
    as many tasks as there are shuffle partitions even when the raw files
    have few row groups.
    """
    return df.repartition(F.col(key))


def flatten_client_events(raw: DataFrame) -> DataFrame:
    """Typed, flat client events with the first failed rule in `reject_reason`.

    Promotes properties.url, .source, .product_id and .value to columns
    whatever the event type; other payload fields are dropped.  A NULL
    properties gives four NULL columns.
    """
    ts = iso_instant_utc(F.col("timestamp"))
    reason = (
        F.when(F.col("event_id").isNull(), "missing_event_id")
        .when(F.col("user_id").isNull(), "missing_user_id")
        .when(F.col("event_name").isNull(), "missing_event_name")
        .when(ts.isNull(), "bad_timestamp")
    )
    return raw.select(
        "event_id",
        ts.alias("event_timestamp"),
        "user_id",
        "event_name",
        F.col("properties.url").alias("url"),
        F.col("properties.source").alias("traffic_source"),
        F.col("properties.product_id").alias("product_id"),
        decimal_or_null(F.col("properties.value")).alias("intent_value"),
        "received_at",
        "batch_file",
        reason.alias("reject_reason"),
    )


def flatten_server_logs(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed, flat ledger rows with the first failed rule in `reject_reason`.

    Promotes meta.ext_id (NULL when meta is NULL); gateway and attempt are
    dropped, unless `more` asks for them.
    """
    ts = iso_instant_utc(F.col("timestamp"))
    reason = (
        F.when(F.col("tx_id").isNull(), "missing_tx_id")
        .when(F.col("user_id").isNull(), "missing_user_id")
        .when(F.col("status").isNull(), "missing_status")
        .when(ts.isNull(), "bad_timestamp")
        .when(~is_decimal_text(F.col("amount")), "bad_amount")
    )
    return raw.select(
        "tx_id",
        ts.alias("tx_timestamp"),
        "user_id",
        "status",
        decimal_or_null(F.col("amount")).alias("amount"),
        F.col("meta.ext_id").alias("ext_id"),
        "received_at",
        "batch_file",
        reason.alias("reject_reason"),
        *more,
    )


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per `key`: the greatest by `order` (descending, NULLs last).

    Spark plans this as a window with a group limit, which trims each key to
    one row before the final sort.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def quarantine(flat: DataFrame, feed: str, key: str) -> DataFrame:
    """The rejected rows of one flattened feed, with their reason."""
    return flat.where(F.col("reject_reason").isNotNull()).select(
        F.lit(feed).alias("feed"),
        F.col(key).alias("record_id"),
        F.col("reject_reason").alias("reason"),
        "received_at",
        "batch_file",
    )


def _newest_valid(flat: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Newest valid row per key.

    Valid rows rank first and the result keeps a key only if its top row is
    valid.  Filtering after the window (rather than before it) keeps the
    parsing that decides validity after the key shuffle, where it runs in as
    many tasks as there are partitions; rejects are a tiny share of a feed.
    """
    ranked = latest_per_key(flat.withColumn("_valid", F.col("reject_reason").isNull()), key, ["_valid", *order])
    return ranked.where(F.col("_valid")).select(*columns)


def keyed_client_events(flat: DataFrame) -> DataFrame:
    """The keyed raw events table: newest valid delivery per event_id."""
    return _newest_valid(flat, "event_id", DELIVERY_ORDER + CLIENT_TIEBREAK, CLIENT_KEYED_COLUMNS)


def keyed_server_logs(flat: DataFrame) -> DataFrame:
    """The keyed raw ledger table: newest valid delivery per tx_id."""
    return _newest_valid(flat, "tx_id", DELIVERY_ORDER + SERVER_TIEBREAK, SERVER_KEYED_COLUMNS)


def merge_by_key(target: DataFrame, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert: fold a batch of keyed rows into a keyed table, newest delivery wins.

    Stored rows whose key the batch does not touch pass through untouched;
    only keys present in the batch are re-ranked.  Reapplying the same batch
    gives the same table.
    """
    touched = batch.select(key).distinct()
    untouched = target.join(touched, key, "left_anti")
    contenders = target.join(touched, key, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_per_key(contenders, key, order))


def client_order() -> list[str]:
    return DELIVERY_ORDER + CLIENT_TIEBREAK


def server_order() -> list[str]:
    return DELIVERY_ORDER + SERVER_TIEBREAK


def stg_client_events(raw_client_events: DataFrame) -> DataFrame:
    """Staged client events: one clean typed row per event_id, lineage stripped."""
    return keyed_client_events(flatten_client_events(cluster_by_key(raw_client_events, "event_id"))).drop("received_at", "batch_file")


def stg_server_logs(raw_server_logs: DataFrame) -> DataFrame:
    """Staged payments: one clean typed row per tx_id, ext_id nullable, lineage stripped."""
    return keyed_server_logs(flatten_server_logs(cluster_by_key(raw_server_logs, "tx_id"))).drop("received_at", "batch_file")


def quarantine_rejects(raw_client_events: DataFrame, raw_server_logs: DataFrame) -> DataFrame:
    """Every raw row of both feeds that fails validation, with its first broken rule."""
    return quarantine(flatten_client_events(raw_client_events), "client_events", "event_id").unionByName(
        quarantine(flatten_server_logs(raw_server_logs), "server_logs", "tx_id")
    )


def stamp_load(df: DataFrame, load_id: str, key_columns: list[str] | None = None, near: Column | None = None) -> DataFrame:
    """Add lineage: the load id, the source file and a hash of the row's values.

    With `near`, rows of equal value there are brought together first, while
    they are still without their long hashes; deliveries can come in thousands
    of small files.

    The source file is the frame's own `_source_file`, else that of the file
    source's hidden `_metadata` column; frames not read from files get NULL.
    """
    cols = key_columns or df.columns
    if "_source_file" in df.columns:
        source = F.col("_source_file")
    else:
        try:
            df.select("_metadata.file_path")
            source = F.col("_metadata.file_path")
        except AnalysisException:  # not a file-based relation
            source = F.lit(None).cast("string")
    given = [c for c in df.columns if c != "_source_file"]
    found = df.select(*given, source.alias("_source_file"))
    if near is not None:
        found = found.withColumn("_near", near).hint("rebalance", "_near")
    return found.select(
        *given,
        F.lit(load_id).alias("_load_id"),
        "_source_file",
        F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256).alias("_row_hash"),
    )


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Drop unknown fields and add absent ones as typed NULLs, keeping every row."""
    return df.select(*_conformed(lambda name: F.col(f"`{name}`"), df.schema, schema))


def _conformed(field, given: StructType, wanted: StructType) -> list[Column]:
    """The wanted fields by name, nested ones too; a plain cast would match nested fields by position."""
    kinds = {f.name: f.dataType for f in given.fields}
    out = []
    for f in wanted.fields:
        value = field(f.name) if f.name in kinds else F.lit(None)
        if isinstance(f.dataType, StructType) and isinstance(kinds.get(f.name), StructType):
            inner = F.struct(*_conformed(lambda name, whole=value: whole.getField(name), kinds[f.name], f.dataType))
            value = F.when(value.isNotNull(), inner)
        out.append(value.cast(f.dataType).alias(f.name))
    return out


def enforce_contract(df: DataFrame, required: list[str], types: dict[str, str] | None = None, on_error: str = "quarantine"):
    """Cast columns to declared types and enforce required ones.

    With on_error="quarantine" returns (valid rows, rejects with the first
    failed rule, such as 'missing_<column>' or 'bad_<column>'); with
    "raise" the job fails on the first bad row, as a strict load would.
    """
    types = types or {}
    reason = F.lit(None).cast("string")
    for c in required:
        reason = F.coalesce(reason, F.when(F.col(c).isNull(), F.lit(f"missing_{c}")))
    for c, t in types.items():
        reason = F.coalesce(reason, F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), F.lit(f"bad_{c}")))
    cast = [F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    checked = df.select(*cast, reason.alias("reject_reason"))
    if on_error == "raise":
        # a filter, so that no choice of columns can skip the check
        broken = F.raise_error(F.concat(F.lit("contract violated: "), F.col("reject_reason"))).cast("boolean")
        return checked.where(F.when(F.col("reject_reason").isNotNull(), broken).otherwise(True)).drop("reject_reason")
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason"), checked.where(F.col("reject_reason").isNotNull())
