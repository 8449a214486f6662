"""Deduplication against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_first_copies
from ledgermatch.llm import blocks, near_copies
from ledgermatch.llm.components import components
from ledgermatch.llm.embeddings import near_vectors
from ledgermatch.llm.near_copies import similar_sets
from ledgermatch.llm.substrings import remove_repeats
from ledgermatch.llm.suffixes import Stretches, equal_windows, remove_repeated_bytes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Spread even a few documents over several blocks."""
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (7, False))


def corpus(seed=5):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "b", "Zoë", "x,", "the", "of"]) + str(rng.randint(0, 30))
    passage, line = [word() for _ in range(30)], "One line that stands in many texts, over and over and over again in each of them, and never changes at all. "
    texts = [None, "", " \n\t", "one", "One", "a b c d", "a b c d", "a " * 200, "a " * 200, "ha ho " * 60, "é" * 130, "xy" + "é" * 130]
    for k in range(50):
        own = [word() for _ in range(rng.randint(1, 80))]
        at = rng.randint(0, len(own))
        texts.append(" ".join(own[:at] + (passage[rng.randint(0, 9) : rng.randint(15, 30)] if k % 3 else []) + own[at:]) + line * (k % 5 == 0))
    base = [word() for _ in range(60)]
    for _ in range(25):  # near copies of one text
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(60)] = word()
        texts.append("  ".join(copy))
    return texts


def test_repeated_passages(docs):
    texts, seen = corpus(), {}
    got = {r.doc_id: r for r in remove_repeats(docs(texts), 13).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall((text or "").encode())
        gone = set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), k) < k:
                gone |= set(range(i, i + 13))
        assert (got[k].n_words, got[k].n_removed) == (len(words), len(gone))
        assert got[k].text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_cut_texts_keep_their_layout_and_columns(docs):
    shared = " ".join(f"w{k}" for k in range(13))
    rows = {r.doc_id: r for r in remove_repeats(docs([shared, f"My\n text: {shared}\n end."]), 13, rejoin=False, carry=True).collect()}
    assert (rows[0].text, rows[1].text) == (shared, "My\n text: end.")
    assert rows[1].rest.rest == "rest" and rows[1].rest.block == "x"


def test_repeated_bytes(docs):
    texts, seen = corpus(), set()
    got = {r.doc_id: r for r in remove_repeated_bytes(docs(texts), 100).collect()}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i + 1 : i + 101] = True
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone[1:-1]) if not g)
        assert (bytes(got[k].kept), got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (kept, len(data), gone.sum(), (gone[1:] & ~gone[:-1]).sum())


@pytest.mark.parametrize("between", [0, 20])
def test_strings_that_share_an_anchor_and_half_a_fingerprint_both_stay(docs, between):
    alike = [f"{k:06d} stands before a passage that many of the documents share, word for word, to its very last lin" for k in (90066, 138941)]
    one, two = Stretches(pa.table({"doc_id": [0, 1], "text": alike}), 100).whole.tolist()
    assert one != two and one % 2**32 == two % 2**32
    rows = remove_repeated_bytes(docs([alike[0], *map(str, range(between)), alike[1]]), 100).collect()
    assert sum(r.n_removed for r in rows) == 0


def test_equal_windows_by_backward_extension():
    text = np.frombuffer(b"abracadabra abracadabra abra", np.uint8)
    classes = equal_windows(text, 5)[: len(text) - 4]
    windows = [text[k : k + 5].tobytes() for k in range(len(classes))]
    assert all((classes[a] == classes[b]) == (windows[a] == windows[b]) for a, b in combinations(range(len(classes)), 2))


@pytest.mark.parametrize("node", [2, 16])
def test_near_copies(docs, monkeypatch, node):
    monkeypatch.setattr(near_copies, "NODE", node)
    texts = corpus()
    sets = []
    for text in texts:
        words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(docs(texts)).collect()}
    assert got == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_one_row_stays_of_copies_with_the_same_id(spark):
    same, other = "one two three four five six", "a text that no other document has"
    docs = spark.createDataFrame([(1, same), (1, same), (1, other), (2, same), (None, same)], "doc_id long, text string")
    kept = [tuple(r) for r in keep_first_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, other), (1, same), (None, same)]


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * 0.06).tolist(), k % 2) for k in range(150)]
    rows += [(150, rows[0][1], 0), (151, rows[0][1], 1), (152, rows[0][1], None), (153, None, 1), (154, [0.0] * 8, 1), (155, [float("nan")] * 8, 1), (156, [None] + [1.0] * 7, 1), (157, [], 1), (158, [1.0], 1)]
    valid = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, root = dict.fromkeys(range(159), 0), list(range(159))
    for (i, v, l), (j, w, m) in combinations(valid, 2):
        if l == m and len(v) == len(w) and v @ w >= 0.98:
            links[i] += 1
            links[j] += 1
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert sum(links.values()) > 100
    assert got == {k: (links[k], root[k], root[k] == k) for k in range(159)}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(chain).collect()} == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


@pytest.mark.parametrize("job", [similar_sets, remove_repeats, remove_repeated_bytes])
def test_empty_tables(docs, job):
    assert job(docs(["x"]).limit(0)).count() == 0
