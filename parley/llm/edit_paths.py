"""The cheapest edits that make the roles of a conversation alternate, and the least such edits in ASCII order.

A dynamic program walks over the turns and keeps, for each role that may have
come last, the best edits so far.  Edit sequences share their prefixes: each is
a node linked to the one before.  Nodes hold links to ancestors 1, 2, 4, ...
steps back and a rolling hash of their whole sequence, so that two equally cheap
sequences are compared where their longest common prefix ends.
"""

from __future__ import annotations

from functools import lru_cache

#: Turns are coded by the initial of their role (s, u, a, or o for others).
#: Truncated turns are in upper case; turns that have to go are digits.
SOUND, TRUNCATED, REMOVED = "suao", "SUAO", "0123"

DELETE, INSERT, KEEP, REROLE = "DIKR"

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: What may have come last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

#: The state that a turn of a role leads to.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

#: The only user or assistant turn that may come next.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A conversation may end in these states.
COMPLETE = (START, ASSISTANT)

#: Results for conversations up to this length are remembered, as many are alike.
FEW_TURNS = 16

_BASE, _PRIME = 0x1F3D5B79, (1 << 61) - 1


class Edits:
    """A sequence of edits: the one before, and a piece more."""

    __slots__ = ("piece", "depth", "digest", "ancestors")

    def __init__(self, before: Edits | None, piece: str):
        self.piece = piece
        digest = before.digest if before else 0
        for c in piece:
            digest = (digest * _BASE + ord(c)) % _PRIME
        self.digest = digest
        self.depth = before.depth + 1 if before else 0
        self.ancestors = ()
        if before:
            links, step = [before], 0
            while step < len(links[step].ancestors):
                links.append(links[step].ancestors[step])
                step += 1
            self.ancestors = tuple(links)

    def back(self, steps: int) -> Edits:
        node, link = self, 0
        while steps:
            if steps & 1:
                node = node.ancestors[link]
            steps, link = steps >> 1, link + 1
        return node

    def since(self, ancestor: Edits) -> list[str]:
        """The pieces after ``ancestor``."""
        pieces, node = [], self
        while node is not ancestor:
            pieces.append(node.piece)
            node = node.ancestors[0]
        return pieces[::-1]


def parting(a: Edits, b: Edits, alike) -> tuple[Edits, Edits]:
    """The first nodes after the longest common prefix of two sequences of equal depth that differ."""
    for link in range(len(a.ancestors) - 1, -1, -1):
        if link < len(a.ancestors) and not alike(a.ancestors[link], b.ancestors[link]):
            a, b = a.ancestors[link], b.ancestors[link]
    return a, b


def is_less(a: Edits, b: Edits) -> bool:
    """Whether sequence ``a`` comes before ``b`` in ASCII order.

    Equal sequences are one node here: the same edits of the same turns lead to
    the same state, which keeps one node.  So where the hashes agree, the nodes
    have to be the same; if not, two hashes collide and the nodes are compared.
    """
    depth = min(a.depth, b.depth)
    x, y = a.back(a.depth - depth), b.back(b.depth - depth)
    if x is y:
        return a.depth < b.depth
    first, second = parting(x, y, lambda p, q: p.digest == q.digest)
    if first.ancestors[0] is not second.ancestors[0]:
        first, second = parting(x, y, lambda p, q: p is q)
    if first.piece.startswith(second.piece) or second.piece.startswith(first.piece):
        before = first.ancestors[0]
        return "".join(a.since(before)) < "".join(b.since(before))
    return first.piece < second.piece


Best = dict[int, tuple[int, Edits]]


def offer(best: Best, state: int, cost: int, before: Edits, piece: str) -> None:
    """Keep the cheaper way to a state, or the lesser of equally cheap ones."""
    held = best.get(state)
    if held is None or cost < held[0]:
        best[state] = cost, Edits(before, piece)
    elif cost == held[0]:
        found = Edits(before, piece)
        if is_less(found, held[1]):
            best[state] = cost, found


def with_inserts(best: Best) -> Best:
    """Add what inserted turns lead to.  Each costs something, so the cheapest states come first."""
    for _ in range(2):
        for state, (cost, edits) in sorted(best.items(), key=lambda kept: kept[1][0]):
            if best[state][1] is edits:
                offer(best, NEXT[state], cost + INSERT_COST, edits, INSERT)
    return best


def cheapest_edits(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """The least cost and the least such edits from state ``start`` over coded turns to each state that can be reached."""
    return cheapest_edits_of_few(turns, start) if len(turns) <= FEW_TURNS else walked(turns, start)


@lru_cache(maxsize=1 << 16)
def cheapest_edits_of_few(turns: str, start: int) -> dict[int, tuple[int, str]]:
    return walked(turns, start)


def walked(turns: str, start: int) -> dict[int, tuple[int, str]]:
    root = Edits(None, "")
    best = with_inserts({start: (0, root)})
    for turn in turns:
        after: Best = {}
        removed, truncated = turn in REMOVED, turn in TRUNCATED
        for state, (cost, edits) in best.items():
            offer(after, state, cost + DELETE_COST, edits, DELETE)
            if removed:
                continue
            cost += TRUNCATED_COST * truncated
            kept = FOLLOWS.get((state, turn.lower()))
            if kept is not None:
                offer(after, kept, cost, edits, KEEP)
            offer(after, NEXT[state], cost + REROLE_COST, edits, REROLE)
        best = with_inserts(after)
    return {state: (cost, "".join(edits.since(root))) for state, (cost, edits) in best.items()}


def joined_edits(blocks: list[dict[tuple[int, int], tuple[int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of a whole conversation, and the first state and edits of each of its blocks.

    A block says for each pair of states before and after it the least cost and edits.
    """
    root = Edits(None, "")
    best: Best = {START: (0, root)}
    for block in blocks:
        after: Best = {}
        for (first, last), (cost, edits) in sorted(block.items()):
            if first in best:
                offer(after, last, best[first][0] + cost, best[first][1], edits)
        best = after
    cost = min(best[state][0] for state in COMPLETE if state in best)
    ends = [best[state][1] for state in COMPLETE if state in best and best[state][0] == cost]
    chosen = ends[1] if len(ends) > 1 and is_less(ends[1], ends[0]) else ends[0]
    pieces = chosen.since(root)
    states = [START]
    for edits, block in zip(pieces, blocks):
        states.append(next(last for (first, last), (_, found) in block.items() if first == states[-1] and found == edits))
    return cost, list(zip(states, pieces))


def surviving_turns(turns: str, start: int, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that edits leave: number of the turn (null if inserted) and its new role (null if kept)."""
    left, state, number = [], start, 0
    for edit in edits:
        if edit == KEEP:
            state = FOLLOWS[state, turns[number].lower()]
            left.append((number, None))
        elif edit != DELETE:
            state = NEXT[state]
            left.append((number if edit == REROLE else None, ROLES[state]))
        number += edit != INSERT
    return left
