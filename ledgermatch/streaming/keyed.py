"""Streaming upsert of a delivery feed into its keyed raw table.

Deliveries are read with Structured Streaming from a landing folder.  Each
micro-batch is validated; its valid rows, reduced to one per key, are written
as that batch's delta, and its rejects as that batch's quarantine slice.
Both writes overwrite a folder named by the batch id, so a batch replayed
after a crash rewrites the same files: no key is lost or doubled and no
quarantine row is written twice.  The keyed table is the newest delivery per
key over the latest compacted base and the deltas after it.  Because "newest"
is decided by received_at and batch_file, the result does not depend on the
order batches arrive in, and a late row of any age still wins when its
delivery is newest.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgermatch.operators import staging
from ledgermatch.sources import schemas
from ledgermatch.sources.warehouse import _FS


@dataclass(frozen=True)
class FeedSpec:
    name: str
    key: str
    schema: object

    def flatten(self, df: DataFrame) -> DataFrame:
        if self.name == "client_events":
            return staging.flatten_client_events(df)
        return staging.flatten_server_logs(df)

    def keyed(self, flat: DataFrame) -> DataFrame:
        if self.name == "client_events":
            return staging.keyed_client_events(flat)
        return staging.keyed_server_logs(flat)

    def order(self) -> list[str]:
        return staging.client_order() if self.name == "client_events" else staging.server_order()


CLIENT_FEED = FeedSpec("client_events", "event_id", schemas.CLIENT_EVENTS)
SERVER_FEED = FeedSpec("server_logs", "tx_id", schemas.SERVER_LOGS)
FEED_SPECS = {"client_events": CLIENT_FEED, "server_logs": SERVER_FEED}


def read_feed_stream(spark: SparkSession, landing: str, feed: FeedSpec, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """The delivery files of a landing folder as a stream, with the feed's declared schema."""
    # folders named like partitions only sort the files; what a row holds is in its file
    r = spark.readStream.schema(feed.schema).format(fmt).option("recursiveFileLookup", True)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(landing).select(*[f.name for f in feed.schema.fields])


@contextmanager
def stored(batch: DataFrame):
    """A micro-batch that is read from its files once, however many tables are written from it."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


class KeyedStore:
    """Deltas and quarantine slices of one feed under `root`, one folder per batch.

    Every `compact_every` batches the newest row per key is written as a
    base covering all batches so far; reads take the newest complete base
    plus the deltas after it, found by partition pruning on the batch id.
    A base is only used once its write has finished (its _SUCCESS marker
    exists), so a crash during compaction leaves the previous base in use.
    """

    def __init__(self, spark: SparkSession, root: str, feed: FeedSpec, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feed = feed
        self.compact_every = compact_every
        self.fs = _FS(spark)

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def bases(self) -> str:
        return f"{self.root}/base"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def columns(self) -> list[str]:
        return staging.CLIENT_KEYED_COLUMNS if self.feed.name == "client_events" else staging.SERVER_KEYED_COLUMNS

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch's delta and rejects; returns the delta as read back."""
        flat = self.feed.flatten(batch)
        delta_path = f"{self.deltas}/batch={batch_id}"
        self.feed.keyed(flat).write.mode("overwrite").parquet(delta_path)
        staging.quarantine(flat, self.feed.name, self.feed.key).write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch={batch_id}"
        )
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)
        return self.spark.read.parquet(delta_path)

    def newest(self, delta: DataFrame, batch_id: int) -> DataFrame:
        """For every key of a batch's delta, the newest row delivered up to that batch.

        Only rows received no earlier than the delta's first one can outrank a
        row of it.  In a feed that arrives in order there are none, so a batch
        costs what it holds, however much is stored.
        """
        first, undated = delta.agg(F.min(F.unix_micros("received_at")), F.count_if(F.col("received_at").isNull())).first()
        rivals = self.spark.read.schema(StructType([*delta.schema, StructField("batch", LongType())])).parquet(self.deltas).where(F.col("batch") < batch_id)
        if not undated:
            rivals = rivals.where(F.col("received_at") >= F.timestamp_micros(F.lit(first)))
        if rivals.isEmpty():
            return delta
        rivals = rivals.select(delta.columns).join(delta.select(self.feed.key), self.feed.key, "left_semi")
        return staging.latest_per_key(delta.unionByName(rivals), self.feed.key, self.feed.order()).select(delta.columns)

    def _base(self) -> int | None:
        done = []
        for name in self.fs.list_names(self.bases):
            if name.startswith("upto=") and self.fs.exists(f"{self.bases}/{name}/_SUCCESS"):
                done.append(int(name.split("=", 1)[1]))
        return max(done) if done else None

    def compact(self, upto: int) -> None:
        """Write the newest row per key over batches up to `upto` as a new base."""
        current = self._table(upto)
        if current is not None:
            current.write.mode("overwrite").parquet(f"{self.bases}/upto={upto}")

    def _read(self, path: str, columns: list[str]) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path).select(*columns)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _table(self, upto: int | None = None) -> DataFrame | None:
        base = self._base()
        if upto is not None and base is not None and base > upto:
            base = None  # a replayed batch older than the newest base reads the deltas alone
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self.bases}/upto={base}").select(*self.columns))
        try:
            d = self.spark.read.parquet(self.deltas)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            d = None
        if d is not None:
            if base is not None:
                d = d.where(F.col("batch") > base)
            if upto is not None:
                d = d.where(F.col("batch") <= upto)
            parts.append(d.select(*self.columns))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return staging.latest_per_key(rows, self.feed.key, self.feed.order()).select(*self.columns)

    def table(self) -> DataFrame | None:
        """The keyed table: newest valid delivery per key over the base and later deltas."""
        return self._table()

    def quarantine(self) -> DataFrame | None:
        return self._read(self.quarantine_path, staging.QUARANTINE_COLUMNS)


def start_keyed_stream(stream: DataFrame, store: KeyedStore, checkpoint: str, available_now: bool = True, on_batch=None) -> StreamingQuery:
    """Run the upsert of `stream` into `store`, checkpointing progress at `checkpoint`.

    `on_batch(delta, batch_id)` runs after the batch's delta is written,
    inside the same micro-batch, so downstream tables follow every batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        with stored(batch) as rows:
            delta = store.apply(rows, batch_id)
        if on_batch is not None:
            on_batch(delta, batch_id)

    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
