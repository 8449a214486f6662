"""The corpus operators as named queries over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.byte_pairs import decode, encode
from ledgermatch.llm.embeddings import near_vectors
from ledgermatch.llm.filter_audit import failures, interactions
from ledgermatch.llm.languages import predict, profiles
from ledgermatch.llm.manifest import fold, manifest, siblings
from ledgermatch.llm.near_copies import similar_sets
from ledgermatch.llm.pages import extract
from ledgermatch.llm.quality import classify
from ledgermatch.llm.secrets import PATTERNS, secrets
from ledgermatch.llm.shards import shard
from ledgermatch.llm.substrings import remove_repeats
from ledgermatch.llm.suffixes import remove_repeated_bytes
from ledgermatch.llm.templates import leaks


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256(column: str):
    return F.sha2(F.col(column).cast("binary"), 256)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract(table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return similar_sets(table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    placed = shard(table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's token ids and of what they decode to."""
    read = decode(encode(table(spark, folder, "documents")))
    return read.select("doc_id", "n_tokens", sha256("ids").alias("ids_sha256"), sha256("decoded").alias("decoded_sha256"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of junk and of toxic text for every document, and whether it is worth keeping."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the passages that earlier documents have, and its checksum."""
    kept = remove_repeats(table(spark, folder, "documents"), 13)
    return kept.select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without byte strings of 100 or more that stand earlier, and its checksum."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"), 100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by doc_id, is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    known = profiles(docs.where(~held_out))
    return predict(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, re-parameterised ones included."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digests and proof in the dataset's Merkle manifest, and whether a received copy passes it.

    The copy of every document whose doc_id has an even checksum has lost its line breaks.
    """
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(damaged, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest(table(spark, folder, "documents"), received).withColumn("folded_root", fold(F.col("received_leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"), "folded_root", F.expr("folded_root = root").alias("verified"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: matches of fixed patterns, and strings in the formats learned from them."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    found = secrets(table(spark, folder, "documents"))
    matched = F.filter("spans", lambda s: s.kind.isin(*PATTERNS))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(matched).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of the filters."""
    return interactions(failures(table(spark, folder, "documents"), table(spark, folder, "labels")))
