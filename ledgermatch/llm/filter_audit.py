"""How a chain of text filters acts together: what each step removes in every order of the filters.

Each document fails some of the filters.  In an order of filters it is removed at the
first step whose filter it fails.  With a matrix of masks (documents' failures by
filter: 0 where it fails, no removal otherwise) and a matrix of positions (the inverse
permutation of every order), that step is their min-plus product: the least sum over
the filters.  Documents with equal failures share it, so Spark counts the documents of
each part by mask, and the product scatters those counts over orders and steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import settled

FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
#: Parts whose results are built at once.
PARTS = 64


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, part, mask, good and toxic of every document; bit k of the mask is set if it fails filter k.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the
    characters are capitals A-Z.  D: holds one of #$%&*|.  E: a document with a smaller
    doc_id has the same text.

    A null text counts as empty and a null source as ''.  A document without doc_id is
    no copy and has none.  One without label is neither good nor toxic; of repeated
    labels, any 1 counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    fails = [n < 50, distinct * F.lit(100).cast("long") < n * F.lit(65), F.regexp_count("text", F.lit("[A-Z]")) * F.lit(100).cast("long") > F.length("text") * F.lit(5), F.col("text").rlike("[#$%&*|]")]
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    marked = settled(read.withColumn("words", words).select(
        "doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("same"),
        sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0)).alias("mask"),
    ))
    # the first document of each text is looked up by its doc_id, so common texts are no hot keys
    first = marked.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    said = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << 4).otherwise(0)
    return marked.join(first, ["doc_id", "same"], "left").join(said, "doc_id", "left").select(
        "doc_id", "part", (F.col("mask") + copy).alias("mask"), F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    )


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every order of the filters, each filter's position in it, and the step (mask by order) that removes a mask.

    The step is `filters` where nothing removes it.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, 1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    never = np.where(fails, 0, filters)
    return orders, position, np.minimum((never[:, None] + position).min(2), filters)


def interactions(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step removes, for every part, order of the filters and step (1, 2, ...).

    kept: documents left after the step.  removed: those it removes; good_lost and
    toxic_lost are those of them with such a label.  redundant: those that fail its
    filter but were removed before.  unique_fails: those that fail no other filter.
    shapley: what its filter removes, summed over all orders.

    `failed` has the columns part, mask, good and toxic.  No rows give no rows.
    """
    size = len(filters)

    def scatter(batches):
        orders, position, step = removal_steps(size)
        every, names = np.arange(len(orders)), ["".join(filters[k] for k in o) for o in orders]
        fails = np.arange(1 << size)[:, None] >> np.arange(size) & 1
        for batch in batches:
            for at in range(0, len(batch), PARTS):
                rows, out = batch.slice(at, PARTS), []
                for cells in rows["cells"].to_pylist():
                    count = np.zeros((3, 1 << size), np.int64)
                    for c in cells:
                        count[:, c["mask"]] = c["docs"], c["good"], c["toxic"]
                    gone = np.zeros((3, len(orders), size + 1), np.int64)
                    for k in range(3):
                        np.add.at(gone[k], (every, step), count[k][:, None])
                    removed, good, toxic = gone[:, :, :size]
                    failing = (count[0] @ fails)[orders]
                    share = np.take_along_axis(removed, position, 1).sum(0)[orders]
                    kept = count[0].sum() - removed.cumsum(1)
                    out.append(np.stack([kept, removed, failing - removed, count[0][1 << orders], good, toxic, share]))
                figures = np.stack(out, 1).reshape(len(COUNTS), -1)
                steps = len(orders) * size
                yield pa.RecordBatch.from_pydict({
                    "part": rows["part"].take(pa.array(np.repeat(np.arange(len(rows)), steps))),
                    "filter_order": pa.array(names * len(rows)).take(pa.array(np.repeat(np.arange(len(names) * len(rows)), size))),
                    "step": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders) * len(rows))),
                    **dict(zip(COUNTS, figures)),
                })

    cells = failed.groupBy("part", "mask").agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(scatter, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
