"""Conversation repair against a brute-force search over all edits, in blocks of any size."""

import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest

from parley.llm import conversation_repair, edit_paths

SHAPE = re.compile(r"(s?(ua)+)?")


@lru_cache(maxsize=None)
def brute_edits(turns):
    """The least (cost, edits) by trying every way to keep, change, delete and insert turns."""
    best = {}
    todo = [(0, "", "", 0)]
    while todo:
        cost, edits, roles, used = todo.pop()
        if not re.fullmatch(r"s?(ua)*u?", roles) or cost > 2 * len(turns):  # deleting everything costs no more
            continue
        if used == len(turns):
            if SHAPE.fullmatch(roles):
                best[edits, roles] = cost
        else:
            turn = turns[used]
            extra = 5 * turn.isupper()
            todo.append((cost + 2, edits + "D", roles, used + 1))
            if not turn.isdigit():
                todo.append((cost + extra, edits + "K", roles + turn.lower(), used + 1))
                todo += [(cost + extra + 1, edits + "R", roles + role, used + 1) for role in "ua"]
        todo += [(cost + 5, edits + "I", roles + role, used) for role in "ua"]
    return min((cost, edits, roles) for (edits, roles), cost in best.items())


def test_cheapest_edits_equal_brute_force():
    rng = np.random.default_rng(3)
    cases = {"", "uaua", "suauaua"} | {"".join(rng.choice(list("suauauoUA1"), rng.integers(1, 8))) for _ in range(400)}
    for turns in cases:
        cost, edits, roles = brute_edits(turns)
        for size in (1, 2, 100):
            blocks = [turns[i:i + size] for i in range(0, len(turns), size)]
            paths = [{(first, last): found for first in range(4) for last, found in edit_paths.cheapest_edits(block, first).items()} for block in blocks]
            found, pieces = edit_paths.joined_edits(paths)
            assert (found, "".join(piece for _, piece in pieces)) == (cost, edits)
            left = [turn for block, (state, piece) in zip(blocks, pieces) for turn in zip(edit_paths.surviving_turns(block, state, piece), [block] * 99)]
            assert "".join((role or block[number].lower())[0] for (number, role), block in left) == roles


def test_colliding_hashes_are_noticed(monkeypatch):
    monkeypatch.setattr(edit_paths, "_PRIME", 3)
    rng = np.random.default_rng(4)
    for turns in {"".join(rng.choice(list("suauoUA1"), 7)) for _ in range(100)}:
        best = edit_paths.walked(turns, edit_paths.START)
        assert min(best[state] for state in edit_paths.COMPLETE if state in best) == brute_edits(turns)[:2]


def plain_audit(rows):
    """Faults, gaps and roles out of order of one conversation, row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, codes, seen = Counter(), "", set()
    for _, role, text in rows:
        core = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        place = "suao".index(role[:1] if role[:1] in ("s", "u", "a") else "o")
        codes += {"": "suao", "truncated": "SUAO"}.get(fault, "0123")[place]
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, _ = brute_edits(codes)
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits)


@pytest.mark.parametrize("block_turns", [2, 10_000])
def test_audits_equal_plain_ones(spark, monkeypatch, block_turns):
    # Made-up chat turns with every kind of damage.
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    rng = np.random.default_rng(6)
    rows = []
    for conversation in range(60):
        for turn in range(rng.integers(1, 7)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "Why?", "And then", " \n", "", "Done! ", None])
            rows += [(conversation, int(turn) if rng.random() < 0.9 else None, role, text, "x")] * int(rng.integers(1, 3) if rng.random() < 0.2 else 1)
    rows.append((None, 0, "user", "No id.", "x"))
    turns = spark.createDataFrame([tuple(None if v is None else v.item() if isinstance(v, np.generic) else v for v in r) for r in rows],
                                  "conv_id long, turn long, role string, text string, at string")
    audits, repaired = conversation_repair.repair_conversations(turns)
    by_conversation = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        by_conversation[conversation].append((turn, " " if role is None else str(role), " " if text is None else str(text)))
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {c: plain_audit(r) for c, r in by_conversation.items()}
    left = defaultdict(list)
    for r in repaired.orderBy("conv_id", "position").collect():
        assert r.position == len(left[r.conv_id])
        left[r.conv_id].append(r)
    assert left and all(SHAPE.fullmatch("".join(r.role[0] for r in turns)) for turns in left.values())
    import hashlib
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in turns).encode()).hexdigest() for c, turns in left.items()}


def test_a_long_conversation_of_copies_and_an_empty_table(spark):
    # Made-up turns: one said a thousand times, and many more that alternate.
    turns = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    copies = spark.range(1000).selectExpr("1L AS conv_id", "40000L AS turn", "'user' AS role", "'Again!' AS text")
    audits, repaired = conversation_repair.repair_conversations(turns.union(copies))
    audit = audits.first()
    assert (audit.audit, audit.cost, audit.duplicate, audit.gaps) == ("K" * 30_000 + "D" * 1000, 2000, 999, 10_000)
    assert repaired.count() == 30_000
    audits, repaired = conversation_repair.repair_conversations(turns.limit(0))
    assert audits.count() == repaired.count() == 0
