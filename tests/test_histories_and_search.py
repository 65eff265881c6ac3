"""Combined histories, message search, stored percentiles and influence against plain Python versions."""

import datetime as dt
import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from parley.operators import conversations
from parley.plans import history, influence, search, summaries
from tests.conftest import export_rows, message_rows


def test_history_keeps_what_any_export_holds(spark):
    # Made-up exports of one chat: the second lacks the first message and repeats another; the third chat's newest file is blank.
    lines = ["1/2/24, 10:00 - Ann: hello there", "1/2/24, 10:01 - Bob: yes", "1/2/24, 10:02 - Ann: bye now"]
    exports = export_rows(spark, ["\n".join(lines[:2]), "\n".join([lines[1], lines[1], lines[2]]), lines[0], " "]).selectExpr(
        "export_id", "IF(export_id < 3, 'one', 'two') AS chat_id", "file_name", "received_at", "content")
    rows = {(r.chat_id, r.message, r.copy_no): (r.n_exports, r.first_export_id, r.in_latest) for r in history.combine_exports(exports).collect()}
    assert rows == {("one", "hello there", 1): (1, 1, False), ("one", "yes", 1): (2, 1, True), ("one", "yes", 2): (1, 2, True),
                    ("one", "bye now", 1): (1, 2, True), ("two", "hello there", 1): (1, 3, False)}


def plain_search(texts, query):
    """Scores of matching texts by scanning all of them."""
    words = {i: re.findall(r"\w+", (t or "").lower()) for i, t in texts.items()}
    asked = re.findall(r"\w+", query.lower())
    spoken = [w for w in words.values() if w]
    mean = sum(map(len, spoken)) / len(spoken)
    found = {}
    for i, w in words.items():
        if query.startswith('"'):
            matches = any(w[k:k + len(asked)] == asked for k in range(len(w)))
        else:
            matches = set(asked) & set(w)
        if matches:
            found[i] = 0.0
            for word in set(asked) & set(w):
                d, f = sum(word in x for x in spoken), w.count(word)
                found[i] += log(1 + (len(spoken) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    return found


def test_search_equals_a_plain_scan(spark, scratch):
    rng = np.random.default_rng(3)
    texts = {i: " ".join(rng.choice(["the", "best", "Café", "day", "bye", "so"], rng.integers(0, 9))) + "!" for i in range(300)}
    texts |= {300: None, 301: "", 302: "bye bye the best"}
    when = dt.datetime(2024, 1, 1)
    rows = [(f"chat {i % 7}", i, when if i % 5 else None, "Ann" if i % 3 else None, t) for i, t in texts.items()]
    search.build_index(message_rows(spark, rows + rows[:20]), scratch)
    queries = ["day so", "CAFÉ", '"the best"', '"bye bye"', '"best"', "unheard", "?!", '"the unheard"']
    found = defaultdict(dict)
    for r in search.search_index(spark, scratch, queries).collect():
        found[r.query][r.chat_id, r.ts, r.author, r.message] = r.score
    distinct = {(f"chat {i % 7}", when if i % 5 else None, "Ann" if i % 3 else None, t): i for i, t in texts.items()}
    kept = {i: texts[i] for i in distinct.values()}
    for query in queries:
        want = plain_search(kept, query) if re.search(r"\w", query) else {}
        assert {distinct[key]: score for key, score in found[query].items()} == pytest.approx(want), query


def test_percentiles_of_any_span(spark):
    rng = np.random.default_rng(4)
    start = dt.datetime(2024, 1, 1)
    rows = [("a", i, start + dt.timedelta(minutes=30 * i), rng.choice(["Ann", "Bob"]).item(), "x" * int(rng.integers(0, 5000))) for i in range(4000)]
    days = summaries.daily_summaries(message_rows(spark, rows + rows[:50])).persist()
    assert days.where("measure = 'length'").count() == len({r[2].date() for r in rows})

    def within(found, values):
        ordered = np.sort(values)
        assert found.n_values == len(values)
        for name, rank in summaries.PERCENTILES.items():
            below, upto = (np.searchsorted(ordered, found[name], side=side) / len(values) for side in ("left", "right"))
            assert below <= rank + 0.01 and upto >= rank - 0.01

    table = {(r.measure, r.month): r for r in summaries.activity_percentiles(days).collect()}
    within(table["length", None], [len(r[4]) for r in rows])
    within(table["length", dt.date(2024, 2, 1)], [len(r[4]) for r in rows if r[2].month == 2])
    first, last = dt.date(2024, 1, 20), dt.date(2024, 2, 3)
    span = summaries.percentiles_between(days, first, last).where("measure = 'length'").first()
    within(span, [len(r[4]) for r in rows if first <= r[2].date() <= last])
    waits, by_other = [], {}
    for _, _, ts, author, _ in rows:
        heard = [t for a, t in by_other.items() if a != author]
        waits += [(ts - max(heard)).total_seconds() / 60] if heard else []
        by_other[author] = ts
    within(table["wait", None], waits)


def test_influence_equals_a_power_iteration(spark, sf001):
    from parley.sources import tables

    replies = conversations.reply_network(tables.messages(spark, sf001))
    found = {(r.chat_id, r.author): r.influence for r in influence.influential_participants(replies).collect()}
    links = defaultdict(list)
    for r in replies.collect():
        links[r.chat_id].append((r.author, r.answered_author, r.percent / 100))
    want = {}
    for chat, edges in links.items():
        people = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
        flow = np.zeros((len(people), len(people)))
        for a, b, part in edges:
            flow[people.index(b), people.index(a)] = part
        flow[:, flow.sum(0) == 0] = 1 / len(people)
        r = np.linalg.solve(np.eye(len(people)) - 0.85 * flow, np.full(len(people), 0.15 / len(people)))
        want |= {(chat, p): x for p, x in zip(people, r)}
    assert found == pytest.approx(want, rel=1e-3)
    totals = Counter()
    for (chat, _), share in found.items():
        totals[chat] += share
    assert all(total == pytest.approx(1) for total in totals.values())
    assert influence.influential_participants(replies.limit(0)).count() == 0
