"""Deal records into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together, then by a
hash of doc_id.  Keys sampled in proportion to record size give the borders of many
small ranges.  Exact sizes of the ranges say which shard each belongs to.  A range
that is much too full, such as one text with very many copies, is subdivided by
doc_id, and the ranges on a border between shards are divided record by record.
"""

from __future__ import annotations

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.components import settled

#: Ranges per shard at least, and records per range on average at most: what one task sorts at a time.
RANGES, ROWS = 16, 50_000


def shard(docs: DataFrame, shards: int = 8, ranges: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, ... in each shard) for every record.

    size is the text's UTF-8 bytes plus 1; a null text counts as empty, and its
    checksum is that of no bytes.  Records with the same doc_id or the same text, and
    those without doc_id, are records like any other.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).cast("double").alias("place")))
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    n = ranges or max(shards * RANGES, count // ROWS)
    # a record's chance grows with its size; 20 keys a range are expected
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", "place"), F.lit(1 << 30)) / (1 << 30) < F.col("size") * (20.0 * n / total))
    borders = sorted(set(drawn.approxQuantile("place", [k / n for k in range(1, n)], 0.2 / n)))
    cut = Bucketizer(splits=[-inf, *borders, inf] if borders else [-inf, 0.0, inf], inputCol="place", outputCol="range").transform(rows)
    parts = F.greatest(F.lit(1), F.ceil(F.sum("size") * n / total)).cast("int")
    cut = cut.join(F.broadcast(cut.groupBy("range").agg(parts.alias("parts"))), "range")  # one row a range
    cut = cut.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cut.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
    cells = cells.select("range", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("place", "doc_id", "size")
    start = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = cut.join(F.broadcast(cells), ["range", "part"]).select(
        "doc_id", "size", "text_crc32",
        F.floor((start + F.col("size") / 2) * shards / total).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    placed = settled(placed)
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
