"""Keeping the reconciliation facts and the daily summary current while both feeds stream in.

Both feeds are read as streams and unioned into one streaming query, so one
writer owns the state.  Each micro-batch upserts its deltas into the keyed
stores, then recomputes only the facts it touches: payments it delivered and
payments linked to intents it delivered (so a payment that arrived before its
intent becomes linked when the intent arrives).  Intents are looked up in a
store of their own, a small share of all events, and payments that a batch
didn't deliver are taken from their facts, so neither keyed store is read
again as a whole.  Summary rows are recomputed for every report date those
facts had before or have now, which retracts a replaced copy's contribution
before adding the new one; other days keep their files.  Facts and summary of
a batch are published together as one warehouse version; a replayed batch
recomputes the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators import marts, reconcile, staging
from ledgermatch.plans.jobs import put, replace_facts
from ledgermatch.sources.warehouse import Warehouse, begin
from ledgermatch.streaming.keyed import CLIENT_FEED, SERVER_FEED, KeyedStore, read_feed_stream, stored

PAYMENT = ["tx_id", "tx_timestamp", "user_id", "status", "amount", "ext_id"]
INTENT = "event_id string, event_timestamp timestamp_ntz, event_name string, intent_value double, product_id string"


def combined_stream(client: DataFrame, server: DataFrame) -> DataFrame:
    """Both delivery streams as one, each row carrying its feed and its record."""
    c_type = client.schema
    s_type = server.schema
    c = client.select(
        F.lit("client_events").alias("feed"),
        F.struct(*client.columns).alias("client"),
        F.lit(None).cast(s_type).alias("server"),
    )
    s = server.select(
        F.lit("server_logs").alias("feed"),
        F.lit(None).cast(c_type).alias("client"),
        F.struct(*server.columns).alias("server"),
    )
    return c.unionByName(s)


class ReconciliationState:
    """Keyed stores of both feeds plus the published facts and summary."""

    FACTS, SUMMARY = "fct_reconciliation", "fct_revenue_summary"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.client = KeyedStore(spark, f"{root}/client_events", CLIENT_FEED)
        self.server = KeyedStore(spark, f"{root}/server_logs", SERVER_FEED)
        self.intents = f"{root}/intents"
        self.wh = Warehouse(spark, f"{root}/published")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with stored(batch) as rows:
            c_delta = self.client.apply(rows.where(F.col("feed") == "client_events").select("client.*"), batch_id)
            s_delta = self.server.apply(rows.where(F.col("feed") == "server_logs").select("server.*"), batch_id)
        changed = self._store_intents(self.client.newest(c_delta, batch_id), batch_id)
        self._refresh(self.server.newest(s_delta, batch_id).select(PAYMENT), changed, batch_id)

    def _intents(self, upto: int) -> DataFrame:
        """Every stored state of the events that are or were purchase intents, with the batch it is from."""
        return self.spark.read.schema(f"{INTENT}, batch long").parquet(self.intents).where(F.col("batch") <= upto)

    def _store_intents(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's purchase intents, and its events that were intents before; returns their ids."""
        events = events.select("event_id", "event_timestamp", "event_name", "intent_value", "product_id")
        is_intent = F.col("event_name") == marts.PURCHASE_INTENT
        rows = events.where(is_intent)
        if self.client.fs.exists(self.intents):
            known = self._intents(batch_id - 1).select("event_id")
            rows = rows.unionByName(events.where(~is_intent).join(known, "event_id", "left_semi"))
        path = f"{self.intents}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(INTENT).parquet(path).select("event_id")

    def _refresh(self, delivered: DataFrame, changed: DataFrame, batch_id: int) -> None:
        """Recompute the facts of delivered payments, and of those linked to changed intents."""
        build = begin(self.wh)
        payments = delivered
        if self.wh.has(self.FACTS):
            linked = self.facts().withColumnRenamed("server_amount", "amount").select(PAYMENT).join(changed.withColumnRenamed("event_id", "ext_id"), "ext_id", "left_semi")
            payments = delivered.unionByName(linked.join(delivered, "tx_id", "left_anti"))
        payments = build.pin(payments)
        named = payments.select(F.col("ext_id").alias("event_id"))
        intents = staging.latest_per_key(self._intents(batch_id).join(named, "event_id", "left_semi"), "event_id", ["batch"])
        fresh = reconcile.fct_reconciliation(payments, intents)
        if self.wh.has(self.FACTS):
            replace_facts(build, fresh, payments.select("tx_id"))
        else:
            put(build, self.SUMMARY, marts.fct_revenue_summary(put(build, self.FACTS, fresh)))
        if build.catalog:
            build.commit()
        else:
            build.discard()

    def facts(self) -> DataFrame:
        return self.wh.read(self.FACTS)

    def summary(self) -> DataFrame:
        return self.wh.read(self.SUMMARY)


def start_reconciliation_stream(
    spark: SparkSession, client_landing: str, server_landing: str, state_root: str, checkpoint: str,
    fmt: str = "parquet", files_per_batch: int | None = None, available_now: bool = True,
) -> tuple[StreamingQuery, ReconciliationState]:
    """Start the streaming reconciliation over two landing folders."""
    state = ReconciliationState(spark, state_root)
    stream = combined_stream(
        read_feed_stream(spark, client_landing, CLIENT_FEED, fmt, files_per_batch),
        read_feed_stream(spark, server_landing, SERVER_FEED, fmt, files_per_batch),
    )
    w = stream.writeStream.foreachBatch(state.apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(), state
