"""Corpus operators on small rows built here, odd ones included, against brute force or a round trip."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import (
    bit_slices, html_text, language, licenses, mixing, nearest, ngram_join, packing, quality, substrings,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string, size int"


def prose(seed, n, letters="abcdefgh"):
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return [("".join(rng.choices(letters, k=rng.randint(2, 7)))) for _ in range(n)]


def docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i, "a"), "clash", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "x", "long " * 30_000, "same text here", "same text here", "é ü 漢字   end"]
OPERATORS = {
    "mix": mixing.plan_copies,
    "mixed": mixing.mix,
    "pack": lambda d: packing.pack(d, packing.vocabulary_path()),
    "language": lambda d: language.predict(d, language.fit(language.count_triples(d))),
    "quality": lambda d: quality.score(d, quality.fit(d, d.select("doc_id", (F.col("doc_id") % 2).alias("quality")))),
    "licences": licenses.scan,
    "near": ngram_join.near_duplicates,
    "one": ngram_join.one_per_group,
    "repeats": substrings.remove_repeats,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_and_repeated_rows_and_empty_tables(spark, name):
    odd = docs(spark, ODD)
    odd = odd.unionByName(odd.where("doc_id in (0, 5)")).unionByName(odd.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    odd = odd.withColumn("source", F.when(F.col("doc_id") % 3 != 0, F.col("source")))
    out = OPERATORS[name](odd)
    n = out.count()
    assert name in ("mixed", "pack", "one") or n == odd.count()
    assert OPERATORS[name](odd.where("false")).count() == 0


def test_sources_reach_their_targets_and_no_document_is_taken_too_often(spark):
    texts = [" ".join(prose(i, 5 + i % 90)) for i in range(600)]
    sources = {i: (None if i % 10 == 0 else "abc"[i % 3] if i % 4 else "hot") for i in range(600)}
    rows = mixing.plan_copies(docs(spark, texts, source=sources)).select("source", "mix.*").collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 100
        assert max(r.copies for r in own) <= 3
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_packed_ids_give_back_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.vocabulary_path(os.environ["TOKENIZER_DIR"]))
    texts = [" ".join(prose(i, 1 + 37 * i % 900)) + "; It's 42…" for i in range(80)] + [None, ""]
    rows = packing.pack(docs(spark, texts), packing.vocabulary_path(), length=256, windows=3).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        length = sum(r.length for r in own)
        assert length <= 256 and length & (length - 1) == 0


def test_languages_of_unseen_texts(spark):
    letters = {"x1": "abcdeil", "x2": "mnopqrs"}
    texts = [" ".join(prose(i, 30, letters["x1" if i % 2 else "x2"])) for i in range(60)]
    learned = language.fit(language.count_triples(docs(spark, texts, lang={i: "x1" if i % 2 else "x2" for i in range(30)})))
    found = {r.doc_id: r for r in language.predict(docs(spark, [*texts, "12 34", None]), learned).collect()}
    assert all(found[i].lang_pred == ("x1" if i % 2 else "x2") for i in range(30, 60))
    assert found[60].lang_pred == found[61].lang_pred == "und"


def test_languages_of_a_rare_script_beside_a_latin_majority(spark):
    latin = " ".join(["".join(map(chr, range(33, 127)))] * 50)
    names, letters = ["l"] * 6 + ["c1", "c2"] * 6, {"c1": "абвгдежз", "c2": "ийклмноп"}
    texts = [latin if name == "l" else " ".join(prose(i, 30, letters[name])) for i, name in enumerate(names)]
    learned = language.fit(language.count_triples(docs(spark, texts, lang=dict(enumerate(names[:12])))))
    found = {r.doc_id: r.lang_pred for r in language.predict(docs(spark, texts), learned).collect()}
    assert [found[i] for i in range(18)] == names


def test_code_lengths_are_those_of_a_probability(spark):
    model = language.fit(language.count_triples(docs(spark, ["abracadabra alakazam"], lang={0: "m"})))
    shares = np.exp2(-model.bits[:, 0].astype(float)).reshape(-1, model.n_symbols)[:, 1:].sum(axis=1)
    assert (shares < 1 + 1e-4).all()


def test_quality_of_unseen_texts(spark):
    texts = [" ".join(prose(i, 20 + i)) if i % 2 else " ".join(f"{w}$$#" for w in prose(i, 20 + i)).upper() for i in range(160)]
    all_docs = docs(spark, texts)
    labels = all_docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    rated = quality.score(all_docs, quality.fit(all_docs, labels)).where("doc_id >= 120").collect()
    assert all(r.predicted == r.doc_id % 2 and 0 <= r.score <= 1 for r in rated)


def jaccard_groups(texts, n=5):
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(3), [None, "", "one two", "One  two", "one"]
    for family in range(6):
        base = prose(family, 90)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=5))
            texts.append(" ".join(copy))
    shared = " ".join(prose(99, 40))
    texts += [f"{shared} {' '.join(prose(200 + i, i))}" for i in range(40)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == jaccard_groups(texts)


def test_overlaps_equal_set_intersections():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))) for _ in range(70)]
    left, right = np.arange(0, 40), np.arange(30, 70)
    got = ngram_join.overlaps(np.concatenate(sets), np.array([len(s) for s in sets]), left, right)
    assert got.tolist() == [[len(np.intersect1d(sets[i], sets[j])) for j in right] for i in left]


def test_shared_passages_stay_in_one_document_and_others_are_untouched(spark):
    passage = " ".join(prose(7, 60))
    texts = [" ".join(prose(100 + i, 80)) for i in range(6)]
    mixed = [f"{texts[0]} {passage} {texts[1]}", texts[2], f"Inserted {texts[3]}\n{passage}", texts[4], texts[4]]
    out = {r.doc_id: r for r in substrings.remove_repeats(docs(spark, mixed)).collect()}
    assert [out[i].text for i in (0, 1, 3, 4)] == [*(mixed[i] for i in (0, 1, 3)), ""]
    words, left = passage.split(), out[2].text
    assert left.startswith(f"Inserted {texts[3]}\n"[:-20]) and len(left.split()) + out[2].removed_words == 141
    assert not any(" ".join(words[i : i + 50]) in left for i in range(11))


def test_common_phrases_from_different_documents_are_no_repeat(spark):
    phrases = [" ".join(prose(300 + i, 12)) for i in range(30)]
    sources = [f"{' '.join(prose(400 + i, 20))} {phrase} {' '.join(prose(500 + i, 20))}" for i, phrase in enumerate(phrases)]
    last = docs(spark, [*sources, " ".join(phrases)]).where("doc_id = 30").first().text
    out = {r.doc_id: r for r in substrings.remove_repeats(docs(spark, [*sources, last])).collect()}
    assert out[30].text == last and out[30].removed_words == 0


def test_licence_expressions():
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND CC-BY-4.0") == ({"mit", "gpl", "cc-by"}, 0.3)
    assert licenses.evaluate("GPL-2.0-or-later WITH Classpath-exception-2.0") == ({"gpl"}, pytest.approx(0.72))
    assert [licenses.evaluate(x) for x in ("", "MIT OR", "(MIT", "MIT)", "AND MIT", "MIT GPL-2.0", "()")] == [None] * 7


def test_licence_phrases_and_tags(spark):
    text = "SPDX-License-Identifier: MIT\nAll rights\treserved. CC-BY, cc by cc by; xcc by. GNU General-Public LICENSE"
    row = licenses.scan(docs(spark, [text])).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (5, 4, 16, "cc-by,gpl,reserved")
    assert row.labels == "cc-by,gpl,mit,reserved" and row.n_words == 19 and row.score == 1.0


@pytest.mark.parametrize("text, labels", [
    ("<!-- SPDX-License-Identifier: MIT --> x", "mit"),
    ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "gpl,mit"),
    ("SPDX-License-Identifier: Apache-2.0 This file is part of it", "apache"),
    ("SPDX-License-Identifier: MIT and this file is free. SPDX-License-Identifier: (BSD-3-Clause) Next", "bsd,mit"),
    ("SPDX-License-Identifier: MIT. SPDX-License-Identifier: curl or Zlib", "curl,mit,zlib"),
    ("SPDX-License-Identifier: tags are short", ""),
])
def test_text_after_licence_tags(spark, text, labels):
    assert licenses.scan(docs(spark, [text])).first().labels == labels


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice"><div>We use</div> cookies</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld   text<br>goes on.
<div class="ad">Buy</div><p>1 < 2 &lt;tag&gt;</p><!-- <p>hidden</p> --><script>var a = "<p>no</p>";</script><p>End.</article>
<div id="comments"><p>Reader says a lot of things here</p></div><footer>Foot</footer>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", "<nav>only</nav>"), (4, "u", "plain")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {1: "A & B First bold text goes on. 1 < 2 <tag> End.", 2: "", 3: "", 4: "plain"}


def test_articles_keep_short_parts_and_links():
    share = '<ul class="share"><li>One<li>Two<li>Three<li>Four</ul>'
    links = "".join(f'<li><a href="{i}">Source {i}</a>' for i in range(5))
    story = " ".join(prose(1, 200))
    page = f"<h1>Head</h1>{share}<p>{story}</p><ul>{links}</ul><p><a href=x>Linked</a></p>{share}<p>End."
    text = f"Head {story} Source 0 Source 1 Source 2 Source 3 Source 4 Linked End."
    assert html_text.main_text(page) == text
    assert html_text.main_text(f"<ul>{links}</ul>{page}<ul>{links}</ul>") == text
    assert html_text.main_text(f"<article><p>{story}</p><ul>{links}</ul></article>").endswith("Source 4")


@pytest.mark.parametrize("name", ["has-sidebar", "layout with-comments", "no-banner", "sidebar"])
def test_wrappers_named_after_their_layout_keep_the_article(name):
    nested = f'<div class="{name}"><article><p>Text here</p></article></div><div id="comments"><article>Reader</article></div>'
    assert html_text.main_text(nested) == "Text here"
    plain = f'<div class="{name}"><p>Text here</p></div>'
    assert html_text.main_text(plain) == ("" if name == "sidebar" else "Text here")


PROSE = [f"Sentence {i} of the article tells the reader something of interest about the subject." for i in range(6)]


def divs(*texts):
    return "".join(f"<div>{t}</div>" for t in texts)


@pytest.mark.parametrize("links", [1, 2, 3, 6])
def test_menus_around_plain_divs_go(links):
    menu = divs(*[f'<a href="/{i}">Page {i}</a>' for i in range(links)])
    assert html_text.main_text(menu + divs("Short title", *PROSE) + menu) == " ".join(["Short title", *PROSE])


def test_windows_decide_what_stands_far_from_the_article():
    scraps = divs("Home", "EN", "Login", "Cart", "Top")
    page = scraps + divs("Title", *PROSE) + scraps
    assert html_text.main_text(page, window=1) == " ".join(PROSE)
    found = html_text.main_text(page)
    assert " ".join(["Title", *PROSE]) in found and "Login" not in found.split(PROSE[-1])[1] and "Home EN" not in found.split("Title")[0]


@pytest.mark.parametrize("wrapper", ["<form>", '<div class="elementor-widget-container">', '<section class="page-header">', '<div id="social">'])
def test_wrappers_of_the_whole_page_are_content(wrapper):
    end = "</" + wrapper[1:].split()[0].rstrip(">") + ">"
    page = f'<nav>Menu</nav>{wrapper}<div class="widget">{divs(*PROSE)}</div><div class="ad">Buy</div>{end}<footer>{divs(*PROSE, *PROSE)}</footer>'
    assert html_text.main_text(page) == " ".join(PROSE)


def test_comments_and_small_forms_are_no_content():
    page = f'{divs(*PROSE[:2])}<form>{divs("Your name")}</form><div id="comments">{divs(*PROSE, *PROSE)}</div>'
    assert html_text.main_text(page) == " ".join(PROSE[:2])
    assert html_text.main_text("<header>Site name</header><form>Search</form>") == ""


def test_very_long_and_odd_pages(spark):
    table = spark.createDataFrame([(1, "<p>word word</p>" * 60_000, "x"), (2, None, "x"), (3, "", "x"), (4, "<", "x")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract(table).collect()}
    assert found == {1: " ".join(["word word"] * 60_000), 2: "", 3: "", 4: "<"}
    assert html_text.extract(table.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.3, 16).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(30)]
    odd = [(500, None), (520, [0.0] * 16), (540, [float("nan")] * 16), (560, [None] * 16), (580, [])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def test_nearest_vectors_equal_all_pairs(vectors):
    rows, table = vectors
    units = np.array([v for _, v in rows], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest.nearest(table, every=50, k=5).collect()}
    for i in [j for j in range(len(rows)) if rows[j][0] % 50 == 0]:
        scores = np.round(units @ units[i], 12)
        best = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if j != i][:5]
        assert [found[rows[i][0], k + 1] for k in range(5)] == [rows[j][0] for j in best]


def test_top_products_equal_all_pairs(vectors):
    rows, table = vectors
    numbers = np.floor(64 * np.array([v for _, v in rows], dtype=float)).astype(int)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in bit_slices.top_products(table.where("size(embedding) = 16 and embedding[0] <> 0")).collect()}
    for i in [j for j in range(len(rows)) if rows[j][0] % 20 == 0]:
        scores = numbers @ numbers[i]
        best = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if j != i][:20]
        assert [found[rows[i][0], k + 1] for k in range(20)] == [(rows[j][0], scores[j]) for j in best]


@pytest.mark.parametrize("search", [nearest.nearest, bit_slices.top_products])
def test_repeated_ids_count_once(vectors, search):
    table = vectors[1].where("vec_id < 200")
    found, again = (search(t, every=100, k=5).orderBy("query_id", "rank").collect() for t in (table, table.union(table.where("vec_id < 150"))))
    assert len(found) == 10 and [r[:3] for r in again] == [r[:3] for r in found]


def test_all_documents_stay_without_labels_of_both_classes(spark, scratch):
    table = docs(spark, [" ".join(prose(i, 40)) for i in range(20)])
    table.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, table, scratch).count() == 20


def test_very_large_components_count(spark):
    rows = [(0, [2.0**22, 1.0]), (1, [2.0**22, 3.0]), (2, [-5.0, 2.0**23]), (3, [0.5, 0.25]), (4, [1.5, -0.5]), (20, [0.25, 0.75])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = [tuple(r) for r in bit_slices.top_products(table, every=20, k=4).orderBy("query_id", "rank").collect()]
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    for query in (0, 20):
        scores = {i: sum(a * b for a, b in zip(whole[i], whole[query])) for i in whole if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:4]
        assert [r for r in found if r[0] == query] == [(query, n + 1, i, scores[i]) for n, i in enumerate(best)]
    for search in (bit_slices.top_products, nearest.nearest):
        assert search(table.where("false")).count() == 0


def test_ids_of_unusual_words_are_those_of_the_tokenizer():
    # Made-up words: marks inside, capitals whose lower case is longer, other scripts, control characters.
    texts = ["  Été, ÉTÉ été! don't x,y a.b.c. ... ß ẞ İstanbul µ ª \t\n", "Ωmega Ž! 日本語、 naïve... 3,14 $$$ a\x1cb  x y <|endoftext|>", "", " \n "]
    words = packing.WordIds(packing.vocabulary_path())
    got = words.of([text.encode() for text in texts] + [None])
    want = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts] + [[]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want
