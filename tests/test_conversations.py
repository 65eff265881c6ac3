"""Replies, sessions, shared copies and per-participant reports, checked against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from parley.operators import conversations, enrich
from parley.plans import jobs
from parley.schema import SYSTEM_AUTHORS
from tests.compare import diff
from tests.conftest import message_rows

DAY = dt.datetime(2024, 5, 1)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_replies_reach_back_over_days(spark):
    # Made-up chat: Ann talks to herself for three days before Bob answers.
    rows = message_rows(spark, [
        ("a", 1, at(0), "Bob", "hi"), ("a", 2, at(10), "Ann", "one"), ("a", 3, at(1450), "Ann", "two"),
        ("a", 4, at(2900), "Ann", "three"), ("a", 4, at(2900), "Ann", "three"), ("a", 5, at(2930), "Bob", "back"),
        ("b", 1, at(0), "Ann", "alone")])
    waits = {(r.chat_id, r.author): (r.n_waits, r.median_minutes) for r in conversations.reply_latency(rows).collect()}
    assert waits == {("a", "Ann"): (3, 1450.0), ("a", "Bob"): (1, 30.0)}
    replies = {(r.author, r.answered_author): (r.n_replies, r.percent) for r in conversations.reply_network(rows).collect()}
    assert replies == {("Ann", "Bob"): (1, 100.0), ("Bob", "Ann"): (1, 100.0)}


def test_a_gap_of_exactly_six_hours_does_not_split(spark):
    # Made-up chat.
    rows = message_rows(spark, [("a", 1, at(0), None, "x"), ("a", 2, at(360), "Ann", "y"), ("a", 3, at(721), "Bob", "z")])
    found = conversations.conversation_sessions(rows).orderBy("session_no").collect()
    assert [(r.session_no, r.length_minutes, r.n_messages, r.n_participants, r.starter) for r in found] == [
        (1, 360.0, 2, 1, None), (2, 0.0, 1, 1, "Bob")]


def py_anonymize(rows):
    first = defaultdict(dict)
    for r in rows:
        if r.author is not None and r.author not in SYSTEM_AUTHORS:
            first[r.chat_id][r.author] = min(r.msg_seq, first[r.chat_id].get(r.author, r.msg_seq))
    names = {chat: {a: f"participant_{i}" for i, a in enumerate(sorted(f, key=lambda a: (f[a], a)), 1)}
             for chat, f in first.items()}

    def clean(r):
        own, text, out, i = names.get(r.chat_id, {}), r.message, [], 0
        if text is None or r.author in SYSTEM_AUTHORS:
            return None

        def apart(a, b):
            return not (a and re.match(r"\w", text[a - 1])) and not re.match(r"\w", text[b:b + 1])

        while i < len(text):
            fits = [(len(s), own[n]) for n in own if re.search(r"\w", n) for s in (n, "@" + n)
                    if text.startswith(s, i) and apart(i, i + len(s))]
            mention, phone = re.match(r"@\w+", text[i:]), re.match(r"\+?[0-9](?:[ -]?[0-9]){7,}(?!\w)", text[i:])
            if fits:
                size, new = max(fits)
            elif mention:
                size, new = mention.end(), "@someone"
            elif phone and apart(i, i + phone.end()):
                size, new = phone.end(), "[phone]"
            else:
                size, new = 1, text[i]
            out.append(new)
            i += size
        return "".join(out)

    return [(r.chat_id, r.msg_seq, r.ts, names.get(r.chat_id, {}).get(r.author, r.author), clean(r), r.loaded_at) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anonymized_copy_of_the_store(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/chat_messages.parquet").collect()
    assert diff(jobs.anonymize_messages(spark, f"{data_root}/{folder}").collect(), py_anonymize(rows)) == ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorer_agreement(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    latest = {}
    outputs = jobs.S.apply_positive_threshold(jobs.S.pick_label(spark.read.parquet(f"{tables}/model_outputs.parquet")))
    rank = {"negative": 2, "neutral": 1, "positive": 0}
    for r in outputs.collect():
        key = (r.chat_id, r.msg_seq, r.model)
        latest[key] = max(latest.get(key, ()), (r.scored_at, r.sentiment_score, rank[r.sentiment_label], r.sentiment_label))
    by_message = defaultdict(dict)
    for (chat, seq, model), best in latest.items():
        by_message[chat, seq][model] = best[-1]
    pairs = defaultdict(Counter)
    for r in jobs.score_messages(spark, tables).collect():
        labels = {**by_message[r.chat_id, r.msg_seq], "lexicon": r.sentiment_label}
        for a, b in combinations(sorted(labels), 2):
            pairs[a, b][labels[a], labels[b]] += 1
    want = []
    for (a, b), table in pairs.items():
        n, agree = sum(table.values()), sum(c for (x, y), c in table.items() if x == y)
        e = sum(sum(c for (x, _), c in table.items() if x == lab) * sum(c for (_, y), c in table.items() if y == lab)
                for lab in rank) / n**2
        want.append((a, b, n, agree, 100 * agree / n, None if e == 1 else (agree / n - e) / (1 - e)))
    assert want and diff(jobs.compare_scorers(spark, tables).collect(), want, digits=5) == ""


def test_participant_reports_equal_single_participant_queries(spark, sf001):
    found = {(r.chat_id, r.author): r for r in jobs.participant_reports(spark, sf001).collect()}
    messages = spark.read.parquet(f"{sf001}/chat_messages.parquet").where("ts IS NOT NULL AND author IS NOT NULL")
    sent = Counter((r.chat_id, r.author) for r in messages.collect() if r.author not in SYSTEM_AUTHORS)
    assert {k: r.n_messages for k, r in found.items()} == dict(sent)
    name = max(sent, key=sent.get)[1]
    own = messages.where(messages.author == name)
    words = defaultdict(list)
    for r in jobs.rankings.top_words(own, jobs.build_stopwords(spark, sf001), 10).orderBy("rank").collect():
        words[r.chat_id].append(r.word)
    emoji = defaultdict(list)
    for r in jobs.rankings.emoji_counts(own, k=5).orderBy("rank").collect():
        emoji[r.chat_id].append(r.emoji)
    peaks = {r.chat_id: (r.peak_day, r.peak_hour) for r in jobs.activity.peak_activity(own).collect()}
    n_words = Counter()
    for r in own.select("chat_id", enrich.token_array().alias("t")).collect():
        n_words[r.chat_id] += len(r.t)
    for chat, peak in peaks.items():
        r = found[chat, name]
        assert (r.peak_day, r.peak_hour, r.n_words) == (*peak, n_words[chat])
        assert r.top_words == words[chat] and r.top_emoji == emoji[chat]
        assert math.isclose(r.pct_positive + r.pct_neutral + r.pct_negative, 100)
        assert name in r.report and r.verdict in r.report and all(w in r.report for w in r.top_words + r.top_emoji)
        assert ("Top emoji" in r.report) == bool(r.top_emoji)
