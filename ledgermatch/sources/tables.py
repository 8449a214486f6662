"""Reading the raw tables.

Every reader takes the folder that holds the tables as an argument.  Parquet
tables are read with their declared schema so column pruning and filter
pushdown reach the scan; JSON deliveries are read with the same schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, StructType

from ledgermatch.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from `root`, with its declared schema when it has one."""
    reader = spark.read
    if name in schemas.RAW:
        reader = reader.schema(schemas.RAW[name])
    return reader.parquet(table_path(root, name))


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of JSON delivery files, with the file (_source_file) and its time (_landed_at).

    A file holds JSON lines or one JSON array.  Files with whole records on
    each line are read line by line, so Spark splits large ones over tasks.
    Arrays written in another way, such as indented ones, are found in a first
    pass and read one file per task.  Unknown fields are dropped and absent
    ones come back NULL, so the row count never depends on schema drift.
    """
    file, landed = F.col("_metadata.file_path").alias("_source_file"), F.col("_metadata.file_modification_time").alias("_landed_at")
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", file, landed).where(~F.col("value").rlike(r"^[\s\[\],]*$"))
    # records of one line as an array, without the brackets and commas between lines
    records = F.concat(F.lit("["), F.regexp_extract("value", r"^[\s\[,]*(\{.*\})[\s\],]*$", 1), F.lit("]"))
    broken = lines.where(F.coalesce(F.json_array_length(records), F.lit(0)) == 0)
    whole = [r[0] for r in broken.select("_source_file").distinct().collect()]
    split = lines.where(~F.col("_source_file").isin(whole)) if whole else lines
    out = split.select(F.explode(F.from_json(records, ArrayType(schema))).alias("r"), "_source_file", "_landed_at").select("r.*", "_source_file", "_landed_at")
    if not whole:
        return out
    return out.unionByName(spark.read.schema(schema).option("multiLine", True).json(whole).select(*schema.fieldNames(), file, landed))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw inputs of the reconciliation job."""

    client_events: DataFrame
    server_logs: DataFrame
    event_types: DataFrame
    traffic_sources: DataFrame

    @classmethod
    def from_json(cls, spark: SparkSession, client_path: str, server_path: str, event_types: DataFrame, traffic_sources: DataFrame) -> "RawTables":
        """The feeds from JSON delivery files, each row with its file in `_source_file`.

        Records that don't say when and in which delivery they came take the
        file's modification time, which is when it landed, and its path.
        """

        def feed(path: str, schema: StructType) -> DataFrame:
            own = {"received_at": F.coalesce("received_at", "_landed_at"), "batch_file": F.coalesce("batch_file", "_source_file")}
            return read_json_records(spark, path, schema).withColumns(own).drop("_landed_at")

        return cls(feed(client_path, schemas.CLIENT_EVENTS), feed(server_path, schemas.SERVER_LOGS), event_types, traffic_sources)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            client_events=read_table(spark, root, "client_events"),
            server_logs=read_table(spark, root, "server_logs"),
            event_types=read_table(spark, root, "event_types"),
            traffic_sources=read_table(spark, root, "traffic_sources"),
        )

    def delivered_until(self, cutoff) -> "RawTables":
        """The feeds as they stood after the deliveries received up to `cutoff`."""
        c = F.lit(cutoff).cast("timestamp")
        return RawTables(
            self.client_events.where(F.col("received_at") <= c),
            self.server_logs.where(F.col("received_at") <= c),
            self.event_types,
            self.traffic_sources,
        )

    def delivered_after(self, cutoff) -> "RawTables":
        """Only the deliveries received after `cutoff`."""
        c = F.lit(cutoff).cast("timestamp")
        return RawTables(
            self.client_events.where(F.col("received_at") > c),
            self.server_logs.where(F.col("received_at") > c),
            self.event_types,
            self.traffic_sources,
        )
