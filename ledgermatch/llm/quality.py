"""Score documents for quality and toxicity, learning from weak labels.

Heuristic labellers and the annotators of the label table vote on a sample of
documents, each voting good, bad or not at all.  Expectation-maximisation estimates
how reliable each labeller is and, from that, the probability that a document is
bad.  These posteriors train a linear scorer over hashed words, word beginnings and
symbols, which then scores every document, whatever its language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgermatch.llm.near_copies import LOWER
from ledgermatch.llm.templates import IS_UPPER, IS_WORD, hashes
from ledgermatch.llm.vectors import U64, mix, prefix_hash, span_hash, text_bytes

#: Labelled documents that the scorer is fitted on at most, and the bits of a feature.
SAMPLE, BITS = 10_000, 30
STARTS = (4, 5, 6)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Features besides words: a word in capitals, and one that repeats the two words before it.
SHOUT, AGAIN = 1, 2
#: Common English insults.
INSULTS = "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown imbecile filth vermin bastard".split()
#: Texts that one step handles, which bounds its memory.
STEP = 500


class Texts:
    """Hashed features of a batch of texts, and the shares that the heuristics look at."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, at = text_bytes(column)
        n = self.n = len(at) - 1
        kind = np.where(IS_WORD[data], 1, np.where(SPACE[data], 0, 2)).astype(np.int8)
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = edge[-1] = True
        edge[1:-1] |= kind[1:] != kind[:-1]
        bounds = np.flatnonzero(edge)
        start, end = (bounds[:-1], bounds[1:]) if len(data) else (bounds[:0], bounds[:0])
        start, end = start[kind[start] > 0], end[kind[start] > 0]
        row = np.searchsorted(at, start, "right") - 1
        prefix = prefix_hash(LOWER[data])
        word = kind[start] == 1
        codes, rows = [span_hash(prefix, start, end)], [row]
        for size in STARTS:
            longer = np.flatnonzero(word & (end - start > size))
            codes.append(mix(span_hash(prefix, start[longer], start[longer] + size) + U64(size)))
            rows.append(row[longer])
        upper = np.concatenate([[0], np.cumsum(IS_UPPER[data])])
        shout = np.flatnonzero(word & (end - start > 1) & (upper[end] - upper[start] == end - start))
        codes.append(np.full(len(shout), mix(np.array([SHOUT], np.uint64))[0]))
        rows.append(row[shout])
        said = codes[0]
        again = np.flatnonzero(word[2:] & (said[2:] == said[1:-1]) & (said[2:] == said[:-2]) & (row[2:] == row[:-2]))
        codes.append(np.full(len(again), mix(np.array([AGAIN], np.uint64))[0]))
        rows.append(row[again])
        self.bucket = (np.concatenate(codes) >> U64(64 - BITS)).astype(np.int64)
        self.row = np.concatenate(rows)
        share = lambda x, of: np.bincount(x, minlength=n) / np.maximum(1, of)
        self.tokens = np.bincount(row, minlength=n)
        words = np.bincount(row[word], minlength=n)
        bad = np.isin(codes[0], hashes(INSULTS))
        long_symbol = ~word & (end - start > 1)
        shares = {
            "symbols": share(row[long_symbol], words),
            "shouts": share(row[shout], words),
            "repeats": share(row[again], words),
            "bars": share(row[~word & (data[start] == 124)], words) if len(start) else np.zeros(n),
        }
        #: 1 bad, 0 good, -1 no vote
        self.junk = np.stack([np.where(x > high, 1, np.where(x < low, 0, -1)) for x, low, high in ((shares["symbols"], 0.05, 0.2), (shares["shouts"], 0.1, 0.3), (shares["bars"], 0.05, 0.2), (shares["repeats"], 0.05, 0.2))], 1)
        self.insults = np.where(np.bincount(row[bad], minlength=n) > 0, 1, -1)


def reliability(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of bad for each row of votes, by expectation-maximisation over the labellers' hit and false-alarm rates."""
    yes, no = votes == 1, votes == 0
    bad = np.clip(yes.sum(1) / np.maximum(1, (votes >= 0).sum(1)), 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip(bad.mean(), 0.001, 0.999)
        hit = (yes.T @ bad + 0.7) / ((yes | no).T @ bad + 1)
        alarm = (yes.T @ (1 - bad) + 0.05) / ((yes | no).T @ (1 - bad) + 1)
        odds = np.log(prior / (1 - prior)) + yes @ np.log(hit / alarm) + no @ np.log((1 - hit) / (1 - alarm))
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad


def fit_line(row: np.ndarray, bucket: np.ndarray, bad: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets, weights and bias of a logistic scorer.

    Buckets that tell one in a hundred bad texts are taken, then one by one those that
    tell most of the bad texts not yet told by others; so words that merely stand in
    bad texts get no weight.  A
    weight is the log odds of bad among the texts that have the bucket.
    """
    names, bucket = np.unique(bucket, return_inverse=True)
    size = len(names)
    seen, hits = np.bincount(bucket, minlength=size), np.bincount(bucket, bad[row], minlength=size)
    sure = (hits >= 3) & (hits >= 0.9 * seen)
    row, bucket = row[sure[bucket]], bucket[sure[bucket]]
    often = (hits >= max(5, 0.01 * bad.sum())) & (hits >= 0.95 * seen)
    bias, used, left = -4.0, np.flatnonzero(often).tolist(), bad.copy()
    left[row[often[bucket]]] = 0
    while len(bucket):
        gain = np.bincount(bucket, left[row], minlength=size)
        best = int(gain.argmax())
        if gain[best] < 2:
            break
        used.append(best)
        left[row[bucket == best]] = 0
        stay = left[row] > 0.5
        row, bucket = row[stay], bucket[stay]
    used = np.array(used, np.int64)
    return names[used], np.log((hits[used] + 0.5) / (seen[used] - hits[used] + 0.5)) - bias, bias


def distinct(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and count of each distinct feature of each text."""
    joint, count = np.unique(t.row << BITS | t.bucket, return_counts=True)
    return joint >> BITS, joint & ((1 << BITS) - 1), count


def once(buckets: list[bytes]) -> np.ndarray:
    """The texts without further ones of the same two least hashes, so that copies of a bad text don't make its words bad."""
    least = [tuple(int(mix(np.frombuffer(x, np.int32).astype(np.uint64) + U64(k)).min()) if x else 0 for k in (1, 2)) for x in buckets]
    first = {pair: k for k, pair in reversed(list(enumerate(least)))}
    return np.array([first[pair] == k for k, pair in enumerate(least)], bool)


#: A feature's value in the junk scorer is its share of the text's tokens, times this, at most 1.
DENSE = 20


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, tuple]:
    """Scorers for junk and toxic text, from at most `sample` labelled documents.

    labels has doc_id, quality (1 good, 0 bad) and toxic (1 toxic, 0 not); a null is no
    vote.  Without labelled documents the scorers find nothing.
    """
    drawn = labels.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), (1 - F.col("quality")).cast("int").alias("poor"), F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "poor", "toxic").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(F.broadcast(drawn), "doc_id")  # at most `sample` rows

    def describe(batches):
        for batch in batches:
            for k in range(0, len(batch), STEP):
                part = batch.slice(k, STEP)
                t = Texts(part["text"])
                row, bucket, count = distinct(t)
                cut = np.searchsorted(row, np.arange(t.n + 1))
                given = [part[c].fill_null(-1).to_numpy(zero_copy_only=False) for c in ("poor", "toxic")]
                votes = np.column_stack([t.junk, given[0], t.insults, given[1]]).astype(np.int8)
                pack = lambda x, kind: pa.array([x[a:b].astype(kind).tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
                yield pa.RecordBatch.from_pydict({"tokens": pa.array(t.tokens, pa.int64()), "votes": pa.array([v.tobytes() for v in votes], pa.binary()), "buckets": pack(bucket, np.int32), "counts": pack(np.minimum(count, 65535), np.uint16)})

    def learn(table: pa.Table) -> pa.Table:
        table = table.filter(pa.array(once(table["buckets"].to_pylist())))
        votes = np.frombuffer(b"".join(table["votes"].to_pylist()), np.int8).reshape(len(table), -1)
        bucket = [np.frombuffer(x, np.int32) for x in table["buckets"].to_pylist()]
        row = np.repeat(np.arange(len(table)), [len(x) for x in bucket])
        bucket = np.concatenate(bucket).astype(np.int64)
        share = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint16) / np.maximum(1, table["tokens"].to_numpy())[row]
        toxic = votes[:, 5:]
        # words that mark toxic texts in two thirds of the sample vote on the rest
        learned = np.full((len(table), 1), -1)
        names, place = np.unique(bucket, return_inverse=True)
        third = np.arange(len(table)) % 3
        for k in range(3):
            use = (third != k)[row] & (toxic[row, 1] >= 0)
            hits = np.bincount(place[use], toxic[row[use], 1], minlength=len(names))
            telling = (hits >= 3) & (hits > 0.9 * np.bincount(place[use], minlength=len(names)))
            found = np.bincount(row[telling[place]], minlength=len(table)) > 0
            learned[third == k, 0] = found[third == k]
        out = []
        for head, own, use in (("junk", votes[:, :5], DENSE * share > 0.5), ("toxic", np.column_stack([toxic, learned]), share > 0)):
            used, weight, bias = fit_line(row[use], bucket[use], reliability(own))
            out.append({"head": head, "buckets": used.tolist(), "weights": weight.tolist(), "bias": float(bias)})
        return pa.Table.from_pylist(out, pa.schema([("head", pa.string()), ("buckets", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64())), ("bias", pa.float64())]))

    described = rows.mapInArrow(describe, "tokens long, votes binary, buckets binary, counts binary")
    model = described.groupBy(F.lit(0).alias("all")).applyInArrow(learn, "head string, buckets array<long>, weights array<double>, bias double")  # the bounded sample
    return {r["head"]: (np.array(r["buckets"], np.int64), np.array(r["weights"]), r["bias"]) for r in model.collect()}


def score(docs: DataFrame, model: dict[str, tuple]) -> DataFrame:
    """The rows of docs with junk and toxic, the scorers' probabilities; null and empty texts are junk (1.0)."""

    def run(batches):
        scorers = [model.get(head, (np.zeros(0, np.int64), np.zeros(0), -5.0)) for head in ("junk", "toxic")]
        used = np.unique(np.concatenate([x[0] for x in scorers]))
        weights = np.zeros((2, len(used) + 1))
        for k, (buckets, weight, _) in enumerate(scorers):
            weights[k, np.searchsorted(used, buckets)] = weight
        for batch in batches:
            out = [[np.zeros(0)], [np.zeros(0)]]
            for k in range(0, len(batch), STEP):
                t = Texts(batch["text"].slice(k, STEP))
                mine = np.isin(t.bucket, used)
                t.row, t.bucket = t.row[mine], np.searchsorted(used, t.bucket[mine])
                row, bucket, count = distinct(t)
                for head, value in enumerate((np.minimum(1, DENSE * count / np.maximum(1, t.tokens)[row]), 1)):
                    odds = scorers[head][2] + np.bincount(row, weights[head][bucket] * value, minlength=t.n)
                    out[head].append(np.where(t.tokens > 0, 1 / (1 + np.exp(-odds)), float(head == 0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.concatenate(x)) for x in out)], [*batch.schema.names, "junk", "toxic"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("junk", DoubleType()), StructField("toxic", DoubleType())]))


def classify(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, junk, toxic and kept (both below one half) for every document.

    A null or empty text is junk.  Repeated rows are judged alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return score(rows, fit(docs, labels, sample)).select("doc_id", "junk", "toxic", ((F.col("junk") < 0.5) & (F.col("toxic") < 0.5)).alias("kept"))
