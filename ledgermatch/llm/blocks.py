"""Compare content across a corpus that no task can hold.

Documents are dealt into blocks by ranges of doc_id, so the order of blocks is the
order of ids.  A block sends each distinct fingerprint of its content once, packed
into one binary row per bucket of fingerprints; a bucket therefore gets at most one
entry per block and fingerprint, however many copies there are.  The answers go
back to the block that asked, as positions in its own sorted list.
"""

from __future__ import annotations

from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.vectors import U64, grouping

#: base: position of the row's first fingerprint in the block's sorted list.
PRINTS = "block int, bucket int, base long, prints binary, counts binary"
ANSWERS = "block int, at binary, counts binary"


def in_blocks(docs: DataFrame, rows_per_block: int = 1000, carry: bool = False) -> tuple[DataFrame, int]:
    """doc_id and text with the document's block, and the number of blocks; carry adds the whole row but its text as `rest`.

    The block borders are quantiles of doc_id; only they reach the driver, one
    number for every rows_per_block documents.  Rows without doc_id come last.
    """
    rest = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")] if carry else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("doc_id").cast("double").alias("place"), *rest)
    n = max(1, ceil(docs.count() / rows_per_block))
    borders = sorted(set(rows.approxQuantile("place", [k / n for k in range(1, n)], 0.2 / n))) if n > 1 else []
    cut = Bucketizer(splits=[-inf, *borders, inf] if borders else [-inf, 0.0, inf], inputCol="place", outputCol="part", handleInvalid="keep")
    return cut.transform(rows).select("doc_id", "text", F.col("part").cast("int").alias("block"), *["rest"] * carry), n


def sorted_block(table: pa.Table) -> pa.Table:
    """A block's rows in the order of doc_id, then of text, so that every pass over it sees the same order."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def to_planes(prints: np.ndarray, width: int) -> bytes:
    """Sorted fingerprints byte plane by byte plane, highest first: the first planes hardly change and compress away."""
    return np.ascontiguousarray(prints.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    full = np.zeros((planes.shape[1], 8), np.uint8)
    full[:, :width] = planes.T
    return full.reshape(-1).view(">u8").astype(np.uint64)


def print_rows(block: int, prints: np.ndarray, buckets: int, counts: np.ndarray | None = None, width: int = 8, counted=np.uint32) -> pa.Table:
    """Rows of PRINTS for a block's sorted distinct fingerprints; `counted` is the type that counts are sent as."""
    bucket = (prints >> U64(32)) * U64(buckets) >> U64(32)  # ascends with the prints; only buckets that get some cost anything
    first = np.flatnonzero(np.diff(bucket, prepend=U64(buckets)))
    spans = list(zip(first.tolist(), [*first[1:].tolist(), len(prints)]))
    return pa.table(
        {
            "block": pa.array(np.full(len(first), block, np.int32)),
            "bucket": pa.array(bucket[first].astype(np.int32)),
            "base": pa.array(first.astype(np.int64)),
            "prints": pa.array([to_planes(prints[a:b], width) for a, b in spans], pa.binary()),
            "counts": pa.array([b"" if counts is None else counts[a:b].astype(counted).tobytes() for a, b in spans], pa.binary()),
        }
    )


def answers(rows: DataFrame, earlier: bool, width: int = 8) -> DataFrame:
    """Tell each block which of its fingerprints other content shares.

    earlier: those that a lower block has too, with the counts that came with them;
    otherwise those that occur at least twice anywhere, with the number of occurrences.
    Rows with a negative bucket are messages of a block to itself and come back as
    they are.
    """

    def answer(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return pa.table({"block": table["block"], "at": pa.array([b""] * len(table), pa.binary()), "counts": table["counts"]})
        parts = [from_planes(x, width) for x in table["prints"].to_pylist()]
        size = np.array([len(x) for x in parts])
        prints, row = np.concatenate(parts), np.repeat(np.arange(len(parts)), size)
        own = np.concatenate([[0], np.cumsum(size)])
        order, starts, group = grouping(prints)
        given = [np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]
        total = np.concatenate([x if len(x) else np.ones(n, np.uint32) for x, n in zip(given, size)])
        if earlier:
            blocks = table["block"].to_numpy()[row]
            hit = blocks > np.minimum.reduceat(blocks[order], starts)[group]
        else:
            total = np.add.reduceat(total[order], starts)[group]
            hit = total > 1
        position = np.arange(len(prints)) - own[row] + table["base"].to_numpy()[row]
        cut = np.concatenate([[0], np.cumsum(hit)])[own]
        at, total = position[hit].astype(np.uint32), total[hit].astype(np.uint32)
        some = np.flatnonzero(np.diff(cut))
        return pa.table(
            {
                "block": table["block"].take(pa.array(some)).cast(pa.int32()),
                "at": pa.array([at[cut[k] : cut[k + 1]].tobytes() for k in some], pa.binary()),
                "counts": pa.array([total[cut[k] : cut[k + 1]].tobytes() for k in some], pa.binary()),
            }
        )

    return rows.groupBy("bucket").applyInArrow(answer, ANSWERS)


def joined(table: pa.Table, column: str, dtype=np.uint32) -> np.ndarray:
    """All values that a block's answers hold in one binary column."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)
