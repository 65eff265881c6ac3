"""Generated text: Spark's text expressions agree with plain-Python rules."""

import datetime as dt
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parley.operators import enrich
from parley.operators import sentiment as S
from tests.conftest import message_rows
from tests.test_python_versions import PLACEHOLDERS, URL, py_links, py_sentiment_text

# Made-up text pieces for the generator: words, accents, Devanagari, emoji,
# odd spaces, links, mentions and placeholder fragments.
PIECES = ["a", "Word", "CAFÉ", "naïve", "नमस्ते", "42", "a_b", "don't", "!!", "?", ",", ".",
          " ", "  ", "\t", "\n", " ", " ", "😍", "👍🏽", "❤️", "🇮🇳", "#tag", "@Asha",
          "https://ex.com/a?b=1", "HTTP://X.IO", "www.site.org", "example.com", "foo.in/x",
          "<Media omitted>", "image omitted", "This message was deleted", "sticker omitted",
          "good", "bad", "not", "(", ")", "'", "\""]

texts = st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join),
                 min_size=1, max_size=40)


def py_clean(message):
    t = (message or "").lower()
    for p in PLACEHOLDERS:
        t = re.sub(re.escape(p), "", t, flags=re.IGNORECASE)
    t = URL.sub("", t)
    t = "".join(ch if (ch == "_" or ch.isspace() or unicodedata.category(ch)[0] in "LN") else " "
                for ch in t)
    return " ".join(t.split())


def frame(spark, values):
    return message_rows(spark, [("c", i, dt.datetime(2024, 1, 1), "A", v) for i, v in enumerate(values)])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_clean_text_and_tokens(spark, values):
    df = frame(spark, values)
    got = {r.msg_seq: r.clean_text for r in enrich.normalize_text(df).collect()}
    assert got == {i: py_clean(v) for i, v in enumerate(values)}
    n = sum(len(py_clean(v).split(" ")) if py_clean(v) else 0 for v in values)
    assert enrich.tokenize(df).count() == n


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_links_and_prepared_text(spark, values):
    df = frame(spark, values)
    links = sorted((r.msg_seq, r.pos, r.link) for r in enrich.extract_links(df).collect())
    assert links == sorted((i, j, link) for i, v in enumerate(values) for j, link in enumerate(py_links(v)))
    prepared = {r.msg_seq: r.sentiment_text for r in S.prepare_sentiment_text(df).collect()}
    assert prepared == {i: py_sentiment_text(v) for i, v in enumerate(values)}
