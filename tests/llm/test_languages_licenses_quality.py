"""Language, licence and quality operators on small rows and held-out labels."""

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import jobs, language, licenses, quality
from parley.llm.license_texts import TEXTS


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = jobs.predict_languages(spark, sf001).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(found) > 100
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_spans_of_mixed_text(spark):
    # Made-up training texts in three languages and two scripts.
    texts = {"en": "the house and the garden of the old man with this thing ", "de": "der garten und das haus von dem alten mann mit einem hund ",
             "ru": "старый дом и сад этого человека с собакой "}
    docs = spark.createDataFrame([(i, t * 5, lang) for i, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    mixed = texts["en"] + texts["de"] + texts["ru"].strip()
    rows = [(1, mixed), (2, None), (3, ""), (4, "12 !? 3"), (5, "сад"), (5, "сад"), (None, "the man and the house")]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    spans = by_id[1].spans
    assert [s.lang for s in spans] == ["en", "de", "ru"]
    assert mixed[spans[1].start:spans[1].start + spans[1].length].strip() == texts["de"].strip()
    assert [(by_id[i].lang_pred, by_id[i].score, by_id[i].spans) for i in (2, 3, 4)] == [("und", 0.0, [])] * 3
    assert by_id[5].lang_pred == "ru" and by_id[None].lang_pred == "en"


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    assert language.identify_languages(docs, model).first().lang_pred == "und"
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_best_paths_equal_brute_force():
    from itertools import product

    rng = np.random.default_rng(1)
    sizes = [0, 1, 5, 3, 0, 6]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.standard_normal((bounds[-1], 3)).astype(np.float32) * 3
    found = language.best_paths([(scores, bounds)], len(sizes), 3, 2.0)
    for a, b in zip(bounds, bounds[1:]):
        value = lambda path: sum(scores[a + i, k] for i, k in enumerate(path)) - 2.0 * np.count_nonzero(np.diff(path))
        best = max(product(range(3), repeat=int(b - a)), key=value)
        assert value(found[a:b]) >= value(best) - 1e-4


def test_long_texts_have_the_same_spans_in_pieces(spark, monkeypatch):
    # Made-up words of two languages, changing every few hundred words.
    rng = np.random.default_rng(2)
    words = {"en": ["the", "house", "this", "thing", "with"], "de": ["der", "garten", "und", "einem", "zwischen"]}
    docs = spark.createDataFrame([(i, " ".join(w * 9), lang) for i, (lang, w) in enumerate(words.items())], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    long = " ".join(" ".join(rng.choice(words[lang], 300)) for lang in ["en", "de"] * 20)
    rows = spark.createDataFrame([(1, "the house"), (2, long), (3, "x" * 5000), (4, "und der garten")], "doc_id long, text string")
    whole = {r.doc_id: r for r in language.identify_languages(rows, model, with_fit=True).collect()}
    monkeypatch.setattr(language, "SCORES_HELD", 2000)
    in_pieces = {r.doc_id: r for r in language.identify_languages(rows, model, with_fit=True).collect()}
    assert len(whole[2].spans) == 40
    assert all(in_pieces[i] == whole[i] for i in (1, 2, 4))
    assert [(s.start, s.length) for s in in_pieces[3].spans] == [(0, 5000)]


def test_licences_are_found_in_any_dress(spark):
    mit = TEXTS["MIT"][0]
    rows = [
        (1, "Copyright (c) 2020 Someone\nAll rights reserved.\n" + mit.upper().replace(",", " ;")),
        (2, "Some words.\nreleased under the MIT licence\nMore words."),
        (3, "Intro\n\n" + TEXTS["ISC"][0].strip() + "\n\nLicensed under CC BY-NC 4.0."),
        (4, "We talked about the MIT License."), (5, None), (6, ""), (7, "Copyright 2020"), (None, "SPDX-License-Identifier: MIT"),
        (2, "Some words.\nreleased under the MIT licence\nMore words."),
    ]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, license string, digest string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: (r.text_license, r.licenses) for r in found}
    none = (None, [])
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, ["CC-BY-NC-4.0", "ISC"]), 4: none, 5: none, 6: none, 7: none, None: ("MIT", ["MIT"])}
    assert licenses.scan_licenses(docs.limit(0), licenses.known_licenses(spark)).count() == 0


def test_whole_licences_are_found_however_their_lines_break(spark):
    known = licenses.known_licenses(spark)
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {r.license for r in known.where("length(text) > 5000").collect()}
    rows = []
    for name, text in known.collect():
        words = " ".join(text.split())
        # Made-up holders.
        rows += [(name, dress) for dress in (text, words, "Copyright (c) 2020 Jane Doe\n\n" + words, "Copyright Jane Doe\n" + text,
                                             *(textwrap.fill(words, width) for width in (40, 61, 72, 78, 79, 80, 100)))]
    rows += [("MIT", "MIT License Copyright (c) 2020 Jane Doe " + " ".join(TEXTS["MIT"][0].split()))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.text_license for r in licenses.scan_licenses(docs, known).collect()}
    assert [(name, text[:300]) for i, (name, text) in enumerate(rows) if found[i] != name] == []


def test_license_lines_of_all_documents(spark, sf001):
    found = {r.doc_id for r in jobs.scan_document_licenses(spark, sf001).where(F.size("licenses") > 0).collect()}
    lines = ("Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
             "This work is licensed under the GNU General Public License, version 3.")
    want = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if set((r.text or "").split("\n")) & set(lines)}
    assert want and found == want


def test_quality_of_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    weights = quality.train_quality(docs, labels.where("doc_id % 3 != 0"))
    held_out = labels.where("doc_id % 3 = 0").select("doc_id", F.col("quality").alias("label"))
    found = quality.rate_quality(docs, weights, F.col("source"), F.col("lang")).join(held_out, "doc_id").collect()
    good, bad = ([r.kept for r in found if r.label == label] for label in (1, 0))
    assert len(bad) > 5
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.3


def test_sparse_sites_are_drawn_to_their_parents(spark):
    # Made-up texts: one host of junk, one of prose, and one with a single text.
    prose, junk = "a plain sentence about some quiet town near the river. ", "### *** word### word### $$$ "
    rows = [(i, prose * (i % 5 + 1), "good.example", "a") for i in range(60)] + [(100 + i, junk * (i % 5 + 1), "bad.example", "a") for i in range(60)]
    rows += [(300, junk, "new.example", "b"), (301, None, None, None), (302, "", "good.example", "a"), (None, prose, "good.example", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in (*range(40), *range(100, 140))], "doc_id long, quality int")
    found = quality.rate_quality(docs, quality.train_quality(docs, labels), F.col("host"), F.col("path")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert all(by_id[i].kept == (i < 100) for i in (*range(60), *range(100, 160)))
    assert by_id[110].site_quality < by_id[300].site_quality < by_id[10].site_quality
    assert (by_id[301].quality, by_id[302].quality, by_id[None].kept) == (0.0, 0.0, True)
    assert quality.rate_quality(docs.limit(0), quality.train_quality(docs.limit(0), labels.limit(0)), F.col("host"), F.col("path")).count() == 0


def test_posteriors_equal_a_plain_computation(spark):
    # Made-up texts: some prose and some junk on several hosts and paths.
    prose, junk = "a plain sentence about some quiet town near the river. ", "### *** word### word### $$$ "
    rows = [(i, (junk if i % 7 < i % 4 else prose) * (i % 3 + 1), f"h{i % 5}", f"p{i % 2}") for i in range(90)] + [(90, prose, "alone", "p"), (91, "", "h1", "p1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(not i % 7 < i % 4)) for i in range(0, 90, 2)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.rate_quality(docs, quality.train_quality(docs, labels), F.col("host"), F.col("path")).collect()}
    p = {i: found[i].text_quality for i, text, *_ in rows if text}
    hosts, paths = {}, {}
    for i, text, host, path in rows:
        if text:
            hosts.setdefault(host, []).append(i)
            paths.setdefault((host, path), []).append(i)
    usual = sum(p.values()) / len(p)

    def weight(groups, prior):
        between = sum(len(g) * (np.mean([p[i] for i in g]) - prior(k)) ** 2 for k, g in groups.items())
        chance = sum(prior(k) * (1 - prior(k)) for k in groups)
        every = sum(len(g) * prior(k) * (1 - prior(k)) for k, g in groups.items())
        return 1 / min(0.5, max(1e-4, (between - chance) / every)) - 1

    def mean(group, prior, weight, but=None):
        others = [p[i] for i in group if i != but]
        return (sum(others) + weight * prior) / (len(others) + weight)

    for_hosts = weight(hosts, lambda host: usual)
    for_paths = weight(paths, lambda site: mean(hosts[site[0]], usual, for_hosts))
    for i, text, host, path in rows:
        if text:
            site = mean(paths[host, path], mean(hosts[host], usual, for_hosts, i), for_paths, i)
            odds = p[i] / (1 - p[i]) * site / (1 - site) * (1 - usual) / usual
            assert np.allclose([found[i].site_quality, found[i].quality], [site, odds / (1 + odds)])
    assert found[90].site_quality == pytest.approx(usual)


def test_sites_and_visible_text_of_pages(spark):
    urls = ["https://www.Example.com/en/5?x=/a#top", "http://m.example.com//fr", "https://blog.example.com", "no address", None]
    html = "<p class='a>b'>One<!-- two > --> <SCRIPT>var t='</p>';</script >three</p>"
    found = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "i int, url string, html string").select(
        "i", *quality.site_of(F.col("url")), quality.visible_text(F.col("html"))).orderBy("i").collect()
    assert [tuple(r[1:3]) for r in found] == [("example.com", "en"), ("example.com", "fr"), ("blog.example.com", None), (None, None), (None, None)]
    assert found[0][3].split() == ["b'>One", "three"]


def test_every_page_is_rated(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = jobs.rate_pages(spark, sf001).collect()
    assert sorted(r.page_id for r in found) == sorted(pages)
    assert all(0 <= r.quality <= 1 and r.kept == (r.quality >= 0.5) for r in found)


def test_licences_of_rows_that_share_an_id(spark):
    known = spark.createDataFrame([("X", "you may use this freely")], "license string, text string")
    rows = [(None, "You may use this freely."), (None, "something else"), (1, "you may use this, freely"), (1, None), (1, "other words")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted((str(r.doc_id), str(r.text_license), r.licenses) for r in found) == [
        ("1", "None", []), ("1", "None", []), ("1", "X", ["X"]), ("None", "None", []), ("None", "X", ["X"])]
