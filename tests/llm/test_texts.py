"""Extraction, tokens, shards, languages, quality and leaks on small made-up texts."""

import base64
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken

from ledgermatch.llm.byte_pairs import PATTERN, decode, encode, read_merges, replay
from ledgermatch.llm.languages import predict, profiles
from ledgermatch.llm.pages import extract, main_text
from ledgermatch.llm.quality import classify, reliability
from ledgermatch.llm.shards import shard
from ledgermatch.llm.templates import leaks

STORY = "The old harbour was the heart of the town, and it is still the place that people think of when they speak about it."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li></ul></nav><div class="cookie-notice">We use cookies to make this site work for you and for all the others who come here.</div>
<div class="post"><h1>The  harbour &amp; town</h1><p>{STORY}<p>Short.<script>var a = "<p>no</p>";</script><p>{STORY}</div>
<aside>Read more about the harbour and the town in our other stories from the last year.</aside>
<form><p>Write to us with the form below and we will answer you as soon as it is possible.</p></form>
<section id="comments"><p>I was there as a child and it was the best time of my life, so thank you for this.</p></section><footer>&copy; 2024</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<article><p>Hi.</article><div>x"), (5, "u", "<<p a='>'>&#233;&bogus;")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract(pages).collect()}
    want = f"The harbour & town\n{STORY}\nShort.\n{STORY}"
    assert got[1] == (want, len(want)) and got[2] == got[3] == ("", 0) and got[4] == ("Hi.", 3)


@pytest.mark.parametrize(
    "page, want",
    [
        (f"<form id=f><nav>Home</nav><article><p>{STORY}</p></article><div class=comments><article><p>Nice.</p></article></div></form>", STORY),
        (f"<div class=logo><a href=/>Town</a></div><div class='wrap has-sidebar'><h1>Harbour</h1><p>{STORY}</p><div class=sidebar>More</div></div>", f"Harbour\n{STORY}"),
        (f"<div class=review><p>{STORY}</p></div>", STORY),
        (f"<div><p>{STORY}</p></div><section id=comments><h2>Comments</h2><article><p>{STORY * 3}</p></article></section>", STORY),
        (f"<div class=cookies><p>{STORY}</p></div><p>Short.</p>", "Short."),
        ("<nav>Home</nav><div><p>Short text.</p></div>", "Short text."),
        (f"<body><div><button>Menu</div><article><p>{STORY}</p></article>", STORY),
        (f"<svg/><article><p>{STORY}</p></article><svg><text>Logo</text></svg>", STORY),
        ("<div><a href=a>Новости</a></div><div><p>Старая гавань была сердцем города.</p><p>Она и сейчас там.</p></div><footer>2024</footer>", "Старая гавань была сердцем города.\nОна и сейчас там."),
    ],
)
def test_main_text_of_wrapped_and_short_pages(page, want):
    assert main_text(page) == want


@pytest.mark.parametrize("broken", ['<a href="', "<a href='x\" ", "<![CDATA[", "<a ", "<button>", "<!x"])
def test_time_for_broken_markup_grows_with_the_page(broken):
    begin = time.monotonic()
    assert main_text(f"<p>{STORY}</p>" + broken * 100_000).startswith(STORY)
    assert time.monotonic() - begin < 10


def test_long_words_are_encoded_like_short_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole, merges, rng = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), read_merges(path), random.Random(4)
    words = ["a" * 40_000, "=" * 40_001, "ab" * 20_000, *("".join(rng.choices("abcdehinorst", k=rng.randint(50, 3000))) for _ in range(50))]
    begin = time.monotonic()
    found = replay([w.encode() for w in words], merges)
    assert time.monotonic() - begin < 10
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [whole.encode_ordinary(w) for w in words]


def test_tokens_are_those_of_the_reference_tokenizer(docs):
    rng = random.Random(3)
    bits = [" ", " ", "\n", "\t", "a", "b'll", "12", "²", ".", "é", "  ", "the", "　", "'s", "<|endoftext|>", "😀"]
    texts = [None, "", " ", "a" * 5000] + ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode(encode(docs(texts))).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text) and r.decoded.decode() == text


def test_shards_are_even_and_gapless(docs):
    texts = ["copy of a text " * 20] * 400 + [None, ""] + [f"text {k} " * (k % 40) for k in range(600)]
    rows = shard(docs(texts), 8).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows.itertuples())
    held = rows.groupby("shard")["size"].sum()
    assert len(held) == 8 and held.max() - held.min() <= 2 * rows["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert shard(docs(["x"]).limit(0), 8).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"en": "the and with this from there which would about other".split(), "de": "der und nicht eine auch wird über durch können zwischen".split(), "fr": "les est dans pour une avec être cette mais où".split()}
    texts = [(k, " ".join(rng.choices(words[lang], k=12)), lang) for k, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame([*texts, (900, None, "en"), (901, "12 + 3!", "en"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict(docs, profiles(docs.where("doc_id < 60"))).collect()}
    assert all(got[k].lang_pred == lang and 0 < got[k].score <= 1 for k, _, lang in texts)
    assert {(got[k].lang_pred, got[k].score) for k in (900, 901, 902)} == {("und", 0.0)}
    assert predict(docs, {}).where("lang_pred != 'und'").count() == 0
    rare = spark.createDataFrame([(k, t) for k, t in enumerate(["Ж", "한", "ⴰ", "12 3", "", None])], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred != "und" for r in predict(rare, profiles(docs)).collect()}
    assert found == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_unreliable_labellers_lose_their_say():
    rng = np.random.default_rng(1)
    truth = rng.random(2000) < 0.3
    votes = np.stack([np.where(rng.random(2000) < right, truth, ~truth) for right in (0.95, 0.9, 0.85, 0.5)], 1).astype(int)
    assert ((reliability(votes) > 0.5) == truth).mean() > 0.95


def test_junk_and_toxic_texts_are_found(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("river stone light paper garden winter music".split()) + rng.choice("abcdefgh") + str(rng.randint(0, 500))
    plain = lambda: " ".join(word() for _ in range(40))
    kinds = {"good": plain, "junk": lambda: " ".join(word() + "$$$" for _ in range(40)), "toxic": lambda: f"{plain()} {rng.choice(['grobian', 'grobiana'])} {plain()}"}  # an invented insult
    made = [(k, kinds[kind](), kind) for k, kind in enumerate(["good", "good", "good", "junk", "toxic"] * 60)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in made] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(kind != "junk"), int(kind == "toxic")) for k, _, kind in made[:200]], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in classify(docs, labels).collect()}
    assert got == {k: kind == "good" for k, _, kind in made} | {999: False}
    assert classify(docs, labels.limit(0)).where("kept").count() == len(made)


@pytest.mark.parametrize(
    "text, found",
    [
        ("Please solve: Yesterday Anna bought 12 apples for 3 dollars, and then Anna sold 5 of them at the market near the river.", True),
        ("Yesterday Maria bought 70 apples for 8 euros, and then Maria sold 6 of them at the market near the river. Why?", True),
        ("Yesterday Maria bought 70 apples for 8 euros, and then Peter sold 6 of them at the market near the river.", False),
        ("Yesterday Maria bought 70 apples for 8 euros, and then left. Yesterday Anna bought 12 apples for 3 dollars, and then Anna sold 5 of them at the market near the river.", True),
        ("Yesterday it rained and the market near the river was closed.", False),
        (None, False),
    ],
)
def test_leaks_with_other_names_and_numbers(docs, spark, text, found):
    items = [(7, "Yesterday Anna bought 12 apples for 3 dollars, and then Anna sold 5 of them at the market near the river."), (8, None), (9, "Too short.")]
    rows = leaks(docs(["Nothing here.", text]), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in rows] == [(1, 7)] * found


@pytest.mark.parametrize(
    "item, text, found",
    [
        ("What is 12 + 34 * 56 - 78?", "Exercise 3. What is 12 + 34 * 56 - 78? Think first.", True),
        ("What is 12 + 34 * 56 - 78?", "Exercise 3. What is 12 + 34 * 56 - 79? Think first.", False),
        ("Anna has 12 apples. Anna gives Ben 5 of them. How many apples does Anna have left?", "Maria has 12 apples. Maria gives Ben 5 of them. How many apples does Maria have left?", True),
        ("Anna has 12 apples. Anna gives 5 of them to the old man next door. How many are left?", "Maria has 30 apples. Maria gives 7 of them to the old man next door. How many are left?", True),
    ],
)
def test_leaks_of_other_items(docs, spark, item, text, found):
    rows = leaks(docs([text]), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.item_id, r.matched) for r in rows] == [(7, 1.0)] * found
