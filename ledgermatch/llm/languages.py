"""Language identification with hyperdimensional profiles.

Every letter has a random vector of -1 and 1.  A letter triple is bound into one
vector: the product of its letters' vectors, each rotated by its place.  A text is the
bundle (sum) of its triples, a language the bundle of its texts, and a text speaks the
language whose profile has the largest cosine with it.

The bundle is linear, so a text's inner product with a profile is the sum of its
triples' inner products.  These are worked out once per distinct triple of a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.vectors import return_memory

DIMENSIONS = 2048
UNKNOWN = "und"
#: Characters handled at once, which bounds a task's memory whatever the texts' length.
SLICE = 1 << 20


def letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def bind(triples: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Vectors of letter triples, coded in base len(letters); letters[0] stands for everything that is no letter."""
    one = np.stack([letter_vector(x) for x in letters.tolist()])
    n = len(letters)
    return np.roll(one, 2, 1)[triples // (n * n)] * np.roll(one, 1, 1)[triples // n % n] * one[triples % n]


def triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters used, and how often each text (row) has each letter triple (column); runs of other characters count as one gap."""
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    used = np.flatnonzero(np.bincount(points))
    is_letter = np.array([chr(x).isalpha() for x in used.tolist()], bool)
    letters = np.concatenate([[0], used[is_letter]])
    code = np.zeros(int(used[-1]) + 1 if len(used) else 1, np.int64)
    code[letters[1:]] = np.arange(1, len(letters))
    line = code[points]
    solid = np.ones(len(line), bool)
    solid[1:] = (line[1:] > 0) | (line[:-1] > 0) | (row[1:] != row[:-1])
    line, row = line[solid], row[solid]
    n = len(letters)
    joint = (line[:-2] * n + line[1:-1]) * n + line[2:]
    inner = (row[:-2] == row[2:]) & (joint > 0)
    return letters, joint[inner], row[:-2][inner]


def slices(table: pa.Table | pa.RecordBatch):
    """Row ranges of about SLICE characters; a longer text is a range of its own."""
    size = np.cumsum([len(x or "") for x in table["text"].to_pylist()])
    cut = [0, *(np.flatnonzero(np.diff(size // SLICE)) + 1).tolist(), len(size)]
    return [table.slice(a, b - a) for a, b in zip(cut, cut[1:]) if a < b]


def profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language from rows of (text, lang); every task bundles its own rows first."""

    def bundle(batches):
        return_memory()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                langs = part["lang"].to_numpy(zero_copy_only=False)
                names, lang = np.unique(langs.astype(str), return_inverse=True)
                letters, joint, row = triples(part["text"].to_pylist())
                seen, column = np.unique(joint, return_inverse=True)
                count = np.bincount(lang[row] * len(seen) + column, minlength=len(names) * len(seen)).reshape(len(names), -1)
                total = np.zeros((len(names), DIMENSIONS))
                for k in range(0, len(seen), 4096):
                    total += count[:, k : k + 4096] @ bind(seen[k : k + 4096], letters).astype(np.float64)
                for name, vector in zip(names.tolist(), total):
                    sums[name] = sums.get(name, 0) + vector
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "bundle": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = texts.select("text", "lang").where("text is not null and lang is not null").mapInArrow(bundle, "lang string, bundle array<double>")
    out: dict[str, np.ndarray] = {}
    for r in parts.select("lang", F.posexplode("bundle").alias("k", "v")).groupBy("lang", "k").agg(F.sum("v").alias("v")).collect():
        out.setdefault(r.lang, np.zeros(DIMENSIONS))[r.k] = r.v
    return {k: v / np.linalg.norm(v) for k, v in sorted(out.items()) if v.any()}


def predict(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score: the best cosine's share of all positive ones.

    A null text, one without a letter, or no known profile at all gives 'und' and 0.
    Any other text gets a known language, with score 0 if it resembles none.
    Ties go to the language that comes first by name.
    """
    names, matrix = [*known, UNKNOWN], np.stack([*known.values(), np.zeros(DIMENSIONS)]).T

    def label(batches):
        return_memory()
        for batch in batches:
            for part in slices(batch):
                letters, joint, row = triples([x or "" for x in part["text"].to_pylist()])
                seen, column = np.unique(joint, return_inverse=True)
                inner = np.concatenate([np.zeros((0, len(names))), *(bind(seen[k : k + 4096], letters).astype(np.float64) @ matrix for k in range(0, len(seen), 4096))])
                cosine = np.stack([np.bincount(row, inner[column, k], minlength=len(part)) for k in range(len(names))], 1)
                has_letter = np.bincount(row, minlength=len(part)) > 0
                # the last column stands for no language; it wins only where there is nothing to compare
                best = np.where(has_letter, cosine[:, : max(1, len(names) - 1)].argmax(1), len(names) - 1)
                positive = cosine.clip(0)
                total = positive.sum(1)
                share = positive.max(1) / np.where(total > 0, total, 1)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang_pred": pa.array([names[k] for k in best], pa.string()), "score": share})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(label, "doc_id long, lang_pred string, score double")
