"""Queries without reference SQL, checked against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parley.operators import enrich, rankings, sketches
from parley.plans import jobs


@pytest.fixture(scope="module")
def cloud_input(spark, sf001):
    stop = {r.word for r in jobs.build_stopwords(spark, sf001).collect()}
    msgs = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    toks = rankings.cloud_tokens(msgs, jobs.build_stopwords(spark, sf001)).collect()
    return stop, toks


def test_collocations_brute_force(spark, sf001, cloud_input):
    stop, _ = cloud_input
    rows = rankings.cloud_rows(spark.read.parquet(f"{sf001}/chat_messages.parquet")).where("message IS NOT NULL").select(
        "chat_id", "msg_seq", "message", enrich.token_array().alias("words")).collect()
    per_chat = defaultdict(list)
    # Messages run by number, then text; each one's words stay together.
    for r in sorted(rows, key=lambda r: (r.msg_seq, r.message)):
        per_chat[r.chat_id] += [w for w in r.words if len(w) > 2 and w not in stop and not w.isdigit()]
    want = {}
    for chat, seq in per_chat.items():
        n = len(seq)
        uni = Counter(seq)
        bi = Counter(zip(seq, seq[1:]))

        def ll(k, m, x):
            a = 0.0 if k == 0 else k * math.log(x)
            b = 0.0 if m - k == 0 else (m - k) * math.log(1 - x)
            return a + b
        for (a, b), c12 in bi.items():
            c1, c2 = uni[a], uni[b]
            if c1 == n or c2 == n:
                continue
            p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
            s = 2 * (ll(c12, c1, p1) + ll(c2 - c12, n - c1, p2) - ll(c12, c1, p) - ll(c2 - c12, n - c1, p))
            if s > 30:
                want[(chat, f"{a} {b}")] = (c12, round(s, 6))
    got = {(r.chat_id, r.bigram): (r.frequency, round(r.score, 6))
           for r in jobs.word_cloud_collocations(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_word_cloud_brute_force(spark, sf001, cloud_input):
    _, toks = cloud_input
    per_chat = defaultdict(list)
    for t in toks:
        per_chat[t.chat_id].append((t.msg_seq, t.pos, t.word))
    want = {}
    for chat, items in per_chat.items():
        if len(items) < 5:
            continue
        counts, first = Counter(), {}
        for s, p, w in items:
            if w.isdigit():
                continue
            counts[w] += 1
            first[w] = min(first.get(w, (s, p)), (s, p))
        for w in [w for w in counts if w.endswith("s") and not w.endswith("ss") and w[:-1] in counts]:
            counts[w[:-1]] += counts.pop(w)
            first[w[:-1]] = min(first[w[:-1]], first.pop(w))
        ranked = sorted(counts, key=lambda w: (-counts[w], first[w]))[:100]
        top = counts[ranked[0]]
        for i, w in enumerate(ranked, 1):
            want[(chat, i)] = (w, counts[w], round(counts[w] / top, 9))
    got = {(r.chat_id, r.rank): (r.word, r.frequency, round(r.weight, 9))
           for r in jobs.word_cloud_weights(spark, sf001).collect()}
    assert got == want


def test_approx_counts_within_bounds(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    exact = jobs.participants(spark, sf001)
    per_chat = {r.chat_id: r.n for r in exact.groupBy("chat_id").agg(F.count("*").alias("n")).collect()}
    corpus = sum(per_chat.values())
    est = {r.chat_id: r.n_participants_est for r in sketches.approx_distinct_participants(msgs).collect()}
    for chat, n in list(per_chat.items()) + [(None, corpus)]:
        assert est[chat] == n if n < 100 else abs(est[chat] - n) <= 0.05 * n

    toks = rankings.word_tokens_for_stats(msgs, jobs.build_stopwords(spark, sf001))
    vocab = {r.chat_id: r.n for r in toks.groupBy("chat_id").agg(
        F.countDistinct("word").alias("n")).collect()}
    vest = {r.chat_id: r.n_distinct_est for r in sketches.approx_vocabulary_size(toks).collect()}
    assert set(vest) == set(vocab)
    for chat, n in vocab.items():
        assert vest[chat] == n if n < 100 else abs(vest[chat] - n) <= 0.05 * n


@pytest.mark.parametrize("tracked", [40, sketches.TRACKED_WORDS])
def test_approx_top_words_guarantee(spark, sf001, tracked):
    # With 40 words tracked the sketches really drop words.
    msgs = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    toks = rankings.word_tokens_for_stats(msgs, jobs.build_stopwords(spark, sf001))
    exact = defaultdict(Counter)
    for r in toks.select("chat_id", "word").collect():
        exact[r.chat_id][r.word] += 1
    got = defaultdict(dict)
    for r in sketches.approx_top_words(toks.repartition(4), tracked=tracked).collect():
        got[r.chat_id][r.word] = r.frequency_est
        assert 1 <= r.rank <= 25
    for chat, counts in exact.items():
        error = 3.5 / tracked * sum(counts.values())
        ordered = counts.most_common()
        f25 = ordered[min(24, len(ordered) - 1)][1]
        for w, est in got[chat].items():
            assert abs(counts[w] - est) <= error
        for w, f in ordered:
            if f > f25 + 2 * error:
                assert w in got[chat]


def test_repartitioning_changes_nothing(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    stop = jobs.build_stopwords(spark, sf001)
    a = rankings.top_words(msgs, stop).collect()
    b = rankings.top_words(msgs.repartition(13), stop).collect()
    assert sorted(a) == sorted(b)


def test_histograms_sum_to_totals(spark, sf001):
    stats = {r.chat_id: r.n_messages for r in jobs.chat_stats(spark, sf001).collect()}
    for job in (jobs.hourly_activity, jobs.weekday_activity, jobs.month_activity, jobs.daily_timeline):
        sums = {r.chat_id: r.s for r in job(spark, sf001).groupBy("chat_id").agg(
            F.sum("n_messages").alias("s")).collect()}
        assert sums == stats, job.__name__


def test_stat_ratios_add_up(spark, sf001):
    rows = jobs.stat_ratios(spark, sf001).collect()
    overall = {r.chat_id: r.n_messages for r in rows if r.overall}
    people = defaultdict(int)
    for r in rows:
        if not r.overall:
            people[r.chat_id] += r.n_messages
    assert all(people[c] <= n for c, n in overall.items())
    assert all(r.percent_of_chat == 100.0 for r in rows if r.overall)


def test_tokens_of_whitespace_mode(spark):
    df = spark.createDataFrame([("c", 1, "a  b\tc")], "chat_id string, msg_seq long, message string")
    assert [r.word for r in enrich.tokenize(df, mode="whitespace").collect()] == ["a", "b", "c"]


def test_participant_views_add_up_to_the_chat(spark, sf001):
    heat = jobs.participant_heatmap(spark, sf001).groupBy("chat_id", "day_name", "period").agg(
        F.sum("n_messages").alias("n"))
    whole = jobs.activity_heatmap(spark, sf001)
    people = {(r.chat_id, r.day_name, r.period): r.n for r in heat.collect()}
    for r in whole.collect():
        assert people.get((r.chat_id, r.day_name, r.period), 0) <= r.n_messages
    senti = jobs.participant_sentiment_summary(spark, sf001).collect()
    assert all(r.n_positive + r.n_neutral + r.n_negative == r.n_messages for r in senti)
    assert {r.author for r in senti} & {"group_notification", "Group notification", "System"} == set()


def test_chat_analysis_histograms(spark, sf001):
    rows = jobs.chat_analysis(spark, sf001).collect()
    stats = {r.chat_id: r.n_messages for r in jobs.chat_stats(spark, sf001).collect()}
    assert {r.chat_id for r in rows} == set(stats)
    for r in rows:
        assert (len(r.by_weekday), len(r.by_month), len(r.by_hour)) == (7, 12, 24)
        assert sum(r.by_weekday) == sum(r.by_month) == sum(r.by_hour) == stats[r.chat_id]
        assert len(r.top_words) <= 25 and len(r.top_emoji) <= 10 and len(r.top_participants) <= 10
        assert r.sentiment.n_messages >= r.n_messages


def test_corpus_overview_counts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/chat_messages.parquet").collect()
    dated = [r for r in rows if r.ts is not None]
    system = {"group_notification", "Group notification", "System"}
    got = jobs.corpus_overview(spark, sf001).collect()[0]
    assert got.n_chats == len({r.chat_id for r in dated})
    assert got.n_messages == len(dated)
    assert got.n_participants == len({(r.chat_id, r.author) for r in dated
                                      if r.author is not None and r.author not in system})
    assert (got.first_ts, got.last_ts) == (min(r.ts for r in dated), max(r.ts for r in dated))
    stats = jobs.chat_stats(spark, sf001).collect()
    assert got.n_words == sum(s.n_words for s in stats) and got.n_links == sum(s.n_links for s in stats)
