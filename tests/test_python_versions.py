"""Queries without reference SQL, against plain-Python versions of their rules.

Each helper below restates a rule directly in Python (``re`` and string
methods, row by row) and the Spark job must agree with it on every row.
"""

import hashlib
import re
import unicodedata
from collections import defaultdict

import pytest

from parley.plans import jobs
from tests.compare import diff

PLACEHOLDERS = ("<media omitted>", "image omitted", "video omitted", "audio omitted",
                "document omitted", "this message was deleted")
URL = re.compile(r"https?://[!$-_a-z]+")
RUN = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-._~:/?#[]@!$&'()*+,;=%")
BARE = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.(?:com|org|net|edu|gov|io|in|co)(?=[/?#:]|[.,!?)'\"]*$)",
                  re.IGNORECASE)
SCHEME = re.compile(r"https?://|www\.", re.IGNORECASE)


def is_word_char(ch):
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def py_links(message):
    out = []
    for tok in (message or "").split():
        i = 0
        while i < len(tok):
            start = None
            if i == 0 and BARE.match(tok):
                start = 0
            else:
                m = SCHEME.search(tok, i)
                if m is None:
                    break
                start = m.start()
            end = start
            while end < len(tok) and tok[end] in RUN:
                end += 1
            link = tok[start:end].rstrip(".,!?)'\"")
            if link:
                out.append(link)
            i = max(end, start + 1)
    return out


def py_sentiment_text(message):
    t = message or ""
    for p in PLACEHOLDERS:
        t = re.sub(re.escape(p), "", t, flags=re.IGNORECASE)
    t = URL.sub("", t)
    out, i = [], 0
    while i < len(t):
        if t[i] in "@#" and i + 1 < len(t) and is_word_char(t[i + 1]):
            i += 1
            while i < len(t) and is_word_char(t[i]):
                i += 1
            continue
        out.append(t[i])
        i += 1
    return " ".join("".join(out).split())


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return spark.read.parquet(f"{sf001}/chat_messages.parquet").collect()


@pytest.fixture(scope="module")
def lexicon_words(spark, sf001):
    lex = spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet").collect()
    pos, neg, weights = set(), set(), defaultdict(list)
    for r in lex:
        w = r.word.strip().lower()
        if r.polarity > 0:
            pos.add(w)
        if r.polarity < 0:
            neg.add(w)
        weights[w].append(r.polarity)
    return pos, neg, {w: sum(v) / len(v) for w, v in weights.items()}


def test_links_match_python_rule(spark, sf001, rows):
    want = [(r.chat_id, r.msg_seq, i, link) for r in rows for i, link in enumerate(py_links(r.message))]
    got = jobs.extract_links(spark, sf001).collect()
    assert diff(got, want) == ""


def test_prepared_text_matches_python_rule(spark, sf001, rows):
    want = []
    for r in rows:
        t = py_sentiment_text(r.message)
        want.append((r.chat_id, r.msg_seq, t, len(t) >= 3))
    assert diff(jobs.prepare_sentiment_text(spark, sf001).collect(), want) == ""


def test_lexicon_scores_match_python_rule(spark, sf001, rows, lexicon_words):
    pos, neg, _ = lexicon_words
    want = []
    for r in rows:
        t = py_sentiment_text(r.message)
        if len(t) < 3:
            want.append((r.chat_id, r.msg_seq, 0, 0, "neutral", 0.5))
            continue
        toks = t.lower().split(" ")
        p, n = sum(x in pos for x in toks), sum(x in neg for x in toks)
        ratio = p / (p + n) if p + n else None
        if ratio is not None and ratio > 0.6:
            want.append((r.chat_id, r.msg_seq, p, n, "positive", ratio))
        elif ratio is not None and ratio < 0.4:
            want.append((r.chat_id, r.msg_seq, p, n, "negative", ratio))
        else:
            want.append((r.chat_id, r.msg_seq, p, n, "neutral", 0.5))
    assert diff(jobs.lexicon_sentiment(spark, sf001).collect(), want) == ""


def py_polarity(message, weights):
    t = py_sentiment_text(message)
    if len(t) < 3:
        return 0.0
    punct = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    toks = [x.strip(punct) for x in t.lower().split(" ")]
    hits = []
    for i, x in enumerate(toks):
        if x in weights:
            hits.append(weights[x] * (-0.5 if i > 0 and toks[i - 1] in ("not", "no", "never") else 1.0))
    return sum(hits) / len(hits) if hits else 0.0


def test_polarity_scores_match_python_rule(spark, sf001, rows, lexicon_words):
    weights = lexicon_words[2]
    want = []
    for r in rows:
        p = py_polarity(r.message, weights)
        if p > 0.1:
            want.append((r.chat_id, r.msg_seq, p, "positive", min(0.5 + p / 2, 1.0)))
        elif p < -0.1:
            want.append((r.chat_id, r.msg_seq, p, "negative", max(0.5 + p / 2, 0.0)))
        else:
            want.append((r.chat_id, r.msg_seq, p, "neutral", 0.5))
    assert diff(jobs.polarity_sentiment(spark, sf001).collect(), want) == ""


def test_validation_matches_python_rule(spark, sf001, rows):
    best = {}
    for r in rows:
        key = (r.chat_id, r.ts, r.author, r.message)
        if key not in best or (r.msg_seq, r.loaded_at) < (best[key].msg_seq, best[key].loaded_at):
            best[key] = r
    want = [tuple(r) for r in best.values()
            if r.ts is not None and 2009 <= r.ts.year <= 2026
            and r.message is not None and 1 <= len(r.message) <= 5000
            and r.author is not None and 1 <= len(r.author) <= 50
            and not any(c in r.author for c in "\r\n\t")]
    got = jobs.validate_messages(spark, sf001).collect()
    assert diff(got, want) == ""
    keys = [(r.chat_id.encode(), r.ts, r.msg_seq) for r in got]
    assert keys == sorted(keys)


def test_export_fingerprints_match_hashlib(spark, sf001):
    files = spark.read.parquet(f"{sf001}/chat_exports.parquet").collect()
    want = [(f.export_id, f.chat_id, f.file_name, f.received_at, len(f.content),
             hashlib.md5(bytes(f.content)).hexdigest()) for f in files]
    assert diff(jobs.read_exports(spark, sf001).collect(), want) == ""


def py_decode(content):
    b = bytes(content)
    if b[:2] == b"\xff\xfe":
        return "utf-16", b[2:].decode("utf-16-le", errors="replace")
    if b[:2] == b"\xfe\xff":
        return "utf-16", b[2:].decode("utf-16-be", errors="replace")
    if b[:3] == b"\xef\xbb\xbf":
        return "utf-8-sig", b[3:].decode("utf-8", errors="replace")
    try:
        return "utf-8", b.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", b.decode("latin-1")


def test_decoding_matches_python_codecs(spark, sf001):
    files = spark.read.parquet(f"{sf001}/chat_exports.parquet").collect()
    want = [(f.export_id, f.chat_id) + py_decode(f.content) for f in files]
    assert diff(jobs.decode_exports(spark, sf001).collect(), want) == ""


def test_changed_exports_match_python(spark, sf001):
    files = spark.read.parquet(f"{sf001}/chat_exports.parquet").collect()
    seen = {(m.chat_id, m.content_hash.lower())
            for m in spark.read.parquet(f"{sf001}/ingest_manifest.parquet").collect()}
    groups = defaultdict(list)
    for f in files:
        h = hashlib.md5(py_decode(f.content)[1].encode("utf-8")).hexdigest()
        groups[(f.chat_id, h)].append(f)
    want = []
    for (chat, h), fs in groups.items():
        if (chat, h) in seen:
            continue
        last = max(fs, key=lambda f: (f.received_at, f.export_id))
        want.append((chat, h, last.export_id, last.file_name, last.received_at, len(fs)))
    assert diff(jobs.changed_exports(spark, sf001).collect(), want) == ""


def test_reports_round_trip(spark, sf001):
    written = jobs.write_reports(spark, sf001).collect()
    direct = jobs.summary_report(spark, sf001).collect()
    assert diff(written, direct) == ""
    assert all(r.report.startswith("Chat summary") for r in direct)


def py_top(scores):
    valid = [s for s in (scores or []) if s.score is not None]
    if not valid:
        return None
    best = max(s.score for s in valid)
    return next(s for s in valid if s.score == best)


def py_label(raw):
    k = raw.strip().lower()
    if k in ("positive", "pos", "label_2", "2"):
        return "positive"
    if k in ("negative", "neg", "label_0", "0"):
        return "negative"
    return "neutral"


def test_model_output_scores_match_python_rule(spark, sf001, rows, lexicon_words):
    order = ["xlm-sent-3", "tw-sent-3", "review-stars-5"]
    outs = spark.read.parquet(f"{sf001}/model_outputs.parquet").collect()
    best = {}
    for o in outs:
        if o.model not in order:
            continue
        top = py_top(o.scores)
        if top is None:
            continue
        label = py_label(top.label)
        if label == "positive" and top.score < 0.6:
            label = "neutral"
        cand = (order.index(o.model), o.scored_at, top.score, label)
        key = (o.chat_id, o.msg_seq)
        cur = best.get(key)
        if cur is None or (cand[0], ) < (cur[0], ) or (cand[0] == cur[0] and cand[1:] > cur[1:]):
            best[key] = cand
    weights = lexicon_words[2]
    want = []
    for r in rows:
        t = py_sentiment_text(r.message)
        if len(t) < 3:
            label, score, pol, scorer = "neutral", 0.5, 0.5, "short"
        elif (r.chat_id, r.msg_seq) in best:
            rank, _, score, label = best[(r.chat_id, r.msg_seq)]
            scorer = order[rank]
            pol = 0.5 + score / 2 if label == "positive" else 0.5 - score / 2 if label == "negative" else 0.5
        else:
            p = py_polarity(r.message, weights)
            if p > 0.1:
                label, score = "positive", min(0.5 + p / 2, 1.0)
            elif p < -0.1:
                label, score = "negative", max(0.5 + p / 2, 0.0)
            else:
                label, score = "neutral", 0.5
            if label == "positive" and score < 0.6:
                label = "neutral"
            pol, scorer = score, "polarity"
        want.append((r.chat_id, r.msg_seq, r.ts, r.author, r.message, label, score, pol, scorer))
    assert diff(jobs.score_from_model_outputs(spark, sf001).collect(), want) == ""
