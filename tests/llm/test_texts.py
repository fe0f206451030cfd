"""Page texts, fingerprints, languages, toxicity and personal data on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tracelake.llm import language, page_text, personal_data, syncmers, toxicity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, many, many.</p></div>
<main><article><h1>A &amp; B</h1><p>First   paragraph, with <b>bold</b><br>text.<p>Second &quot;one&quot;, longer, with commas.
<ul><li>point one</li><li>point two</li></ul><form><p>Name, please</p><input></form></article>
<section id="comments"><p>Nice article, thanks, really, a lot.</p></section></main>
<aside><p>Other, related, things</p></aside><footer>&copy; me</footer>"""


def test_article_without_the_rest_of_the_page():
    assert page_text.main_text(PAGE) == ('A & B\nFirst paragraph, with bold text.\nSecond "one", longer, with commas.\n'
                                         "point one\npoint two")


def test_unmarked_containers_are_found_by_score():
    text = "<p>" + "Long paragraph, with commas, and words. " * 5 + "</p>"
    links = "<div><p>" + "<a href='x'>link, text</a> " * 30 + "</p></div>"
    got = page_text.main_text(f"<body>{links}<div id='x'>{text}<p>Short end.</p></div></body>")
    assert got.startswith("Long paragraph") and got.endswith("Short end.") and "link" not in got


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "just text &am", 1), (3, "u", "<p>cut <b", 1), (4, "u", "<div>" * 5000 + "deep", 1)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, "", 0), (2, "", 0), (3, "just text &am", 13), (3, "cut", 3), (4, "deep", 4)]


def test_syncmers_against_their_definition():
    chance = random.Random(2)
    text = "".join(chance.choice("abcdé 日") for _ in range(500))
    codes = syncmers.np.frombuffer(text.encode("utf-32-le"), "<u4").astype("u8")
    inner = syncmers.window_hashes(codes, 8).tolist()
    want = [i for i in range(500 - 24 + 1) if min(inner[i:i + 17]) in (inner[i], inner[i + 16])]
    assert syncmers.anchors(text)[0].tolist() == want
    moved = syncmers.anchors("x" * 37 + text)[0] - 37
    assert set(want) <= set(moved.tolist())  # a passage keeps its anchors wherever it stands


def test_fingerprint_likeness():
    chance = random.Random(4)
    one, two = (" ".join("".join(chance.choices("abcdefgh", k=6)) for _ in range(800)) for _ in range(2))
    a, b, half = (syncmers.fingerprint(t) for t in (one, two, one[:2800] + two[:2800]))
    assert syncmers.likeness(a, a) == 1 and syncmers.likeness(a, b) < 0.05 and 0.15 < syncmers.likeness(a, half) < 0.6
    assert syncmers.fingerprint(None) == syncmers.fingerprint("") == "" and syncmers.fingerprint("short") != ""
    assert syncmers.likeness("", a) == 0


WORDS = {"en": "the of and that with this from have thing other water", "de": "der die und nicht schön ist über wasser das auch eine",
         "fr": "le la les dans être où très avec pour des eau", "es": "el los que muy niño años porque está agua una por"}


def made_up_docs(spark):
    chance = random.Random(6)
    rows = [(i, " ".join(chance.choices(WORDS[lang].split(), k=40)), lang, 0.5) for i in range(240) for lang in [list(WORDS)[i % 4]]]
    return spark.createDataFrame(rows + [(900, None, "en", 0.5), (901, "123 %%%", None, 0.5), (902, "", "fr", 0.5)],
                                 "doc_id bigint, text string, lang string, score double")


def test_languages_of_held_out_texts(spark):
    docs = made_up_docs(spark)
    got = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert all(got[i].lang_pred == list(WORDS)[i % 4] for i in range(240)) and any(got[i].held_out for i in range(240))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 240
    assert language.train(docs.limit(0)) is None and language.predict(docs.limit(1), None).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark):
    chance, plain = random.Random(8), [f"word{i}" for i in range(60)]
    rows = []
    for i in range(600):  # made-up labels: one term is toxic, two others only together
        words, kind = chance.choices(plain, k=30), i % 6
        words[3:5] = [["blorb", "x"], ["snirk", "glarp"], ["snirk", "y"], ["z", "glarp"], ["q", "r"], ["s", "t"]][kind]
        rows.append((i, " ".join(words), int(kind < 2)))
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(999, None, 0)], "doc_id bigint, text string, held_out int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(held) > 100 and sum(p == y for p, y in held) >= 0.97 * len(held)
    assert 0 <= got[999].score < 0.7
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).agg({"score": "max"}).first()[0] < 0.01


# Made-up personal data.
TEXTS = ["", None, "a@b", "x a@b.c+d@e.f-g, 1.2.3.4.5 and 256.1.1.1 or 001.02.3.255", "card 4111 1111-1111 1111 or 4111111111111112",
         "+1 (555) 010-2030 and +12", "é +49 30 1234567.", "\x01 a@b.co \x01", "a" * 3000 + "@b.c", "1 " * 4000, "9" * 4000, "+" + "1 " * 40]
BASE = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def spans_by_hand(text):
    found = [(m.start(), n, m.end()) for n, (pattern, ok) in enumerate(BASE.values()) for m in re.finditer(pattern, text or "")
             if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(f"{list(BASE)[n]}:{a}:{b}" for a, n, b in sorted(found))


def test_pattern_spans(spark):
    chance = random.Random(9)
    texts = TEXTS + ["".join(chance.choice("ab@.+-12 34()é") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id bigint, text string, base string")
    got = {r.doc_id: r.spans for r in personal_data.report(personal_data.find(docs)).collect()}
    assert got == {i: spans_by_hand(t) for i, t in enumerate(texts)}


def test_disclosing_words_are_found_and_removed(spark):
    rows = [(i, f"note {i} common words Zorblat writes to z@x.org about {w}", 0) for i, w in enumerate(["ships", "trees", "stones", "rain"])]
    rows += [(10 + i, f"common words about nothing number {'abcdefgh'[i % 8]}", 0) for i in range(40)] + [(99, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    spans = {r.doc_id: r.spans for r in personal_data.report(personal_data.find(docs)).collect()}
    assert "term:20:27" in spans[0] or "term" in spans[0]
    assert "term" not in spans[10]
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == len(rows) and clean[99].text is None and clean[10].text == rows[4][1]
    assert all("[EMAIL]" in clean[i].text and "Zorblat" not in clean[i].text and "common words" in clean[i].text for i in range(4))
    assert all(r.n_chars == len(r.text) for i, r in clean.items() if i < 4)


@pytest.mark.parametrize("operator", [personal_data.find, personal_data.sanitise])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


ARTICLE = "<p>" + "An article about rivers, bridges and the towns between them. " * 6 + "</p>"


@pytest.mark.parametrize("page, kept", [
    (f'<div class="layout has-sidebar"><article>{ARTICLE}</article><div class="sidebar"><p>Side</p></div></div><div>Footer line</div>', 1),
    (f'<div class="row sidebar">{ARTICLE * 2}</div>', 2),
    (f'<article><section class="discussion">{ARTICLE}</section></article>', 1),
    (f'<div>{ARTICLE}</div><div class="comments">{ARTICLE * 5}</div>', 1),
    ('<div class="cookie-notice"><p>We use cookies.</p></div><div><p>Short text.</p></div>', 0),
])
def test_names_of_the_layout_do_not_drop_the_article(page, kept):
    lines = page_text.main_text(f"<body>{page}</body>").split("\n")
    assert lines == ([ARTICLE[3:-5]] * kept or ["Short text."])


@pytest.mark.parametrize("tag", ["<div>", "<blockquote>", "<p><table><tr><td>", "<div class='side'>"])
def test_deep_nesting_takes_seconds(tag):
    start = time.time()
    page_text.main_text(tag * 30000 + "<p>text")
    assert time.time() - start < 30


def test_documents_kept_by_language(spark):
    texts = {"en": "the river and the bridge over there are old", "es": "el río y el puente que están allí son muy viejos"}
    rows = [(i, texts[y] + f" {i}", y) for i in range(60) for y in ("en", "es")] + [(990, "123 !", "en"), (991, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language.keep_identified(docs).count() == 120
    assert {r.lang for r in language.keep_identified(docs, languages=["es"]).collect()} == {"es"}
    assert language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 120


def test_disclosure_against_counts_by_hand(spark):
    """Made-up addresses of two domains: words beside one domain only disclose it, whichever address stands there."""
    rng = random.Random(4)
    common = ["river", "bridge", "town", "stone", "road", "mill"]
    texts = []
    for i in range(60):
        words = [rng.choice(common) for _ in range(6)]
        if i % 4 == 0:
            words[3:3] = ["fleet" if i % 8 else "harbour", f"u{i}@{'sea' if i % 8 else 'Port'}.org", rng.choice(["captain", "mill"])]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plain = [re.sub(r"\S+@\S+", lambda m: " " * len(m[0]), t) for t in texts]
    holders = {d: [set(p.split()) for p, t in zip(plain, texts) if f"@{d}.org" in t.lower()] for d in ("sea", "port")}
    for row in personal_data.find(docs).collect():
        want = {}
        for d, having in holders.items():
            for m in re.finditer(r"\S+", plain[row.doc_id]) if f"@{d}.org" in texts[row.doc_id].lower() else ():
                both, seen = sum(m[0] in h for h in having), sum(m[0] in p.split() for p in plain)
                share = math.log2(60 * both / (len(having) * seen)) / math.log2(60 / len(having))
                if both >= 3 and share >= 0.5:
                    want[m.start()] = share
        assert {t.start: pytest.approx(t.disclosure) for t in row.terms} == want
        assert (row.doc_id % 4 == 0) == bool(row.terms)
