"""Turn raw documents into tokenized training data, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  run() applies them in
order to the folder's documents; every result is written to the cluster's checkpoint
folder and read again, so a lost executor costs at most the current stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.byte_pairs import decode, encode
from ledgermatch.llm.components import settled
from ledgermatch.llm.near_copies import similar_sets
from ledgermatch.llm.quality import fit, score
from ledgermatch.llm.substrings import remove_repeats
from ledgermatch.llm.templates import leaks
from ledgermatch.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and toxic documents."""
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    scored = score(whole, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.where("junk < 0.5 and toxic < 0.5").select("doc.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of copies and near copies, keep the document with the smallest doc_id.

    Rows that repeat a doc_id are documents of their own; of those in one group, the one
    whose text sorts first is kept.  Rows without doc_id all stay.
    """
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        own = settled(docs.select(F.struct(*docs.columns).alias("doc")).sort("doc.doc_id", "doc.text").withColumn("row", F.monotonically_increasing_id()))
        copies = similar_sets(own.where("doc.doc_id is not null").select(F.col("row").alias("doc_id"), "doc.text")).where("doc_id != component_id")
        return own.join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")
    return docs.join(similar_sets(docs).where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has; the rest of the text stays as it was."""
    cut = remove_repeats(docs, 13, rejoin=False, carry=True)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return cut.select([new.get(c, F.col(f"rest.`{c}`")) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return decode(encode(docs)).select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_first_copies),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
