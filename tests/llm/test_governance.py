"""Manifest, secret scan and filter audit, each against a plain version over the same rows."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from ledgermatch.llm import manifest as tree
from ledgermatch.llm import queries
from ledgermatch.llm.filter_audit import COUNTS, failures, interactions
from ledgermatch.llm.secrets import beginnings, learn, secrets

DOCS = "doc_id long, text string, source string, lang string, n_chars long, tree string, part string, rank long"
LABELS = "doc_id long, quality int, toxic int, text string"


def doc(k, text, source="web"):
    return (k, text, source, "en", None if text is None else len(text), "x", "y", 7)


def write(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# manifest ---------------------------------------------------------------------------
def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(k, text, source, lang, n):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, source, lang, n, text)])


def plain_tree(leaves):
    """The root, and per leaf the pairs of (left, right) siblings from the leaf up."""
    proofs, row, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(row) > 1:
        for p, k in zip(proofs, range(len(leaves))):
            run = row[at[k] // 3 * 3 : at[k] // 3 * 3 + 3]
            p.append(("".join(run[: at[k] % 3]), "".join(run[at[k] % 3 + 1 :])))
            at[k] //= 3
        row = [sha(*row[k : k + 3]) for k in range(0, len(row), 3)]
    return row[0], proofs


def plain_manifest(rows):
    """Per document: leaf, subroot, root, proof digest and whether its damaged copy passes."""
    sources = {}
    for k, text, source, lang, n, *_ in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(source, []).append((k, plain_leaf(k, text, source, lang, n), text, lang, n))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    roots = {s: plain_tree([r[1] for r in sources[s]]) for s in order}
    root, above = plain_tree([roots[s][0] for s in order])
    out = {}
    for s, up in zip(order, above):
        for (k, leaf, text, lang, n), proof in zip(sources[s], roots[s][1]):
            damaged = text.replace("\n", "") if text and zlib.crc32(str(k).encode()) % 2 == 0 else text
            node = plain_leaf(k, damaged, s, lang, n)
            for left, right in proof + up:
                node = sha(left, node, right)
            out[k] = (leaf, roots[s][0], root, sha(*[x for pair in proof + up for x in pair]), node, node == root)
    return out


def test_manifest_equals_plain_trees(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tree, "LEVELS", 2)  # small cells, so that these trees have several tiers
    monkeypatch.setattr(tree, "SPAN", 9)
    texts = ["", None, "one\ntwo", "ü\n", "plain", "x" * 5000 + "\n"]
    sizes = {"hot": 100, "lone": 1, None: 4, "": 3, "ä": 9, "a": 10, "b": 28}
    ids = iter(random.Random(1).sample(range(-500, 500), sum(sizes.values())))
    rows = [doc(next(ids), texts[k % 6], s) for s, n in sizes.items() for k in range(n)]
    got = queries.dataset_manifest(spark, write(spark, tmp_path, documents=spark.createDataFrame(rows, DOCS)))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_manifest(rows)


@pytest.mark.parametrize("rows", [[doc(1, "a\nb")], [doc(1, "a"), doc(2, None)]])
def test_manifest_of_a_single_source(spark, tmp_path, rows):
    got = queries.dataset_manifest(spark, write(spark, tmp_path, documents=spark.createDataFrame(rows, DOCS))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_manifest(rows)


def test_manifest_of_repeated_and_missing_rows(spark):
    rows = [doc(None, "a"), doc(1, "a"), doc(1, "a"), doc(1, "b"), doc(None, None, None)]
    found = tree.manifest(spark.createDataFrame(rows, DOCS)).withColumn("folded", tree.fold(tree.F.col("leaf"), tree.F.col("path"))).collect()
    assert len(found) == 5 and {r.folded for r in found} == {found[0].root}
    assert tree.manifest(spark.createDataFrame([], DOCS)).collect() == []


# filters ----------------------------------------------------------------------------
def plain_masks(rows):
    out, seen = {}, {}
    for k, text, *_ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        first = min(j for j, other, *_ in rows if (other or "") == t)
        out[k] = "".join(f for f, bad in zip("ABCDE", [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), bool(re.search("[#$%&*|]", t)), first < k,
        ]) if bad)
    return out


def test_filter_interactions_equal_a_replay_of_every_order(spark, tmp_path):
    many = " ".join(f"w{k}" for k in range(60))
    texts = [many, many, many + " X#", "short", "", None, "a " * 80, many.upper(), "SHORT | TEXT", many + "\x0b\x85more", "short", "a b " * 60]
    rows = [doc(k * 3 % 37, t, s) for k, (t, s) in enumerate(zip(texts * 3, ["web", "web", None, "", "news"] * 8))]
    labels = [(r[0], r[0] % 2, int(r[0] % 5 == 0), "x") for r in rows[::2]]
    folder = write(spark, tmp_path, documents=spark.createDataFrame(rows, DOCS), labels=spark.createDataFrame(labels, LABELS))
    got = queries.filter_interactions(spark, folder)
    assert got.columns == ["part", "filter_order", "step", *COUNTS]
    got = {tuple(r[:3]): tuple(r[3:]) for r in got.collect()}

    fails, want = plain_masks(rows), {}
    good, toxic = {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    for part in {"web", "", "news"}:
        members = [r[0] for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k]}
                failing = [k for k in members if f in fails[k]]
                total[f] += len(gone)
                left_before, left = left, left - gone
                want[part, "".join(order), step] = [len(left), len(gone), len([k for k in failing if k not in left_before]), len([k for k in members if fails[k] == f]), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_filter_masks_of_odd_rows(spark):
    rows = [doc(2, "same"), doc(2, "same"), doc(1, "other"), doc(3, "same"), doc(None, "same"), doc(4, None, None), doc(5, "")]
    labels = spark.createDataFrame([(2, 0, 1, "x"), (2, 1, None, "x"), (None, 1, 1, "x")], LABELS)
    found = failures(spark.createDataFrame(rows, DOCS), labels)
    got = sorted((r.doc_id or 0, r.mask >> 4, r.good, r.toxic) for r in found.collect())
    assert got == [(0, 0, False, False), (1, 0, False, False), (2, 0, True, True), (2, 0, True, True), (3, 1, False, False), (4, 0, False, False), (5, 1, False, False)]
    assert interactions(failures(spark.createDataFrame([], DOCS), labels)).collect() == []


# secrets: every credential below is made up for the test ----------------------------
def plain_spans(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate([
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32),
    ]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_secret_patterns_equal_plain_matches(spark, tmp_path):
    texts = [
        None, "", "nothing here", "é𝄞 token = \"abcdefgh\" and PassWord:'12345678' api_key=short", "password=token:abcdefgh12", "apikey  :  " + "0a" * 20,
        "AKIA" + "Z9" * 8 + " AKIASHORT " + "f" * 31 + " " + "f" * 32 + "g" + "0" * 40, "secret=secret=secret=12", "toKen=abcdefghijk", "x" * 300_000 + " token=" + "b" * 5000,
    ]
    rows = [doc(k, t) for k, t in enumerate(texts)]
    got = queries.secret_spans(spark, write(spark, tmp_path, documents=spark.createDataFrame(rows, DOCS)))
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for r in got.collect():
        want = plain_spans(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == sha(",".join(want))
        assert [s for s in r.spans.split(",") if s and not s.startswith("format")] == want


def test_learned_formats_find_credentials_without_a_keyword(spark):
    draw = random.Random(5)
    key = lambda: "sk_live_" + "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))
    word = lambda: "".join(draw.choices(["tion", "ver", "ment", "ing", "able", "con"], k=5))
    known = [f"{word()} token = {key()} {word()}" for _ in range(60)]
    plain = [f"{word()} {word()} {draw.randrange(10**15, 10**16)} {word()}.example.com" for _ in range(200)]
    hidden = [f"{word()} the value is {key()} {word()}" for _ in range(20)]
    texts = known + plain + hidden
    found = {r.doc_id: r.spans for r in secrets(spark.createDataFrame([doc(k, t) for k, t in enumerate(texts)], DOCS)).collect()}
    assert all([s.kind for s in found[k]] == ["assign"] for k in range(60))
    assert not any(found[k] for k in range(60, 260))
    for k in range(260, 280):
        (s,) = found[k]
        assert s.kind == "format" and texts[k][s.start : s.end].startswith("sk_live_") and s.score > 0.99


def test_formats_are_learned_from_every_string(spark):
    draw = random.Random(6)
    texts = {"k" + "".join(draw.choices("abc", k=draw.randrange(5, 12))) for _ in range(4000)} | {"k" * 300}
    strings = spark.createDataFrame([(kind, t) for kind in ("hex", "access") for t in texts], "kind string, text string").repartition(7)
    assert len(texts) > 2000
    for a in learn(strings).values():
        assert sum(a.ends) == len(texts)
    for kind, found in beginnings(strings, {"hex": 9, "access": 1}).items():
        counts = Counter(t[:d] for t in texts for d in range(1, min(len(t), 256) + 1))
        assert sorted(found) == sorted(t for t, n in counts.items() if n >= (9 if kind == "hex" else 1))


def test_secrets_of_odd_rows(spark):
    rows = [doc(None, "token=abcdefgh"), doc(1, "token=abcdefgh"), doc(1, "token=abcdefgh"), doc(2, None)]
    assert sorted(len(r.spans) for r in secrets(spark.createDataFrame(rows, DOCS)).collect()) == [0, 1, 1, 1]
    assert secrets(spark.createDataFrame([], DOCS)).collect() == []
