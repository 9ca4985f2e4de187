"""Conversation repair against a brute-force search over edits, on made-up turns."""

import hashlib
import heapq
import random
import re

from storeledger.llm import conversation_repair as repair

BLANKS = " \t\n\x0b\x0c\r"


def turn_faults(turns):
    """Fault of each ``(role, text)``, read from the definition."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].strip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_by_search(turns, faults):
    """Cost, edits and repaired turns, by Dijkstra's search over all scripts of edits."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, kept = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept)):
            return cost, edits, kept
        more = []
        if at < len(turns):
            role, text = turns[at]
            extra = faults[at] == "truncated"
            more.append((3, "D", 1, ()))
            if faults[at] not in ("blank", "duplicate"):
                more.append((extra, "K", 1, ((role, text),)))
                more += [(2 + extra, "R", 1, ((new, text),)) for new in ("user", "assistant")]
        more += [(2, "I", 0, ((new, ""),)) for new in ("user", "assistant")]
        for price, edit, step, new in more:
            initials = "".join(role[0] for role, _ in kept + new)
            if re.fullmatch("s?(ua)*u?", initials):
                heapq.heappush(queue, (cost + price, edits + edit, at + step, kept + new))


def made_up_conversations():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut o", "", " \n", "é?", "Yes."]
    for n in range(150):
        yield n, [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts) or str(rng.random())) for _ in range(rng.randint(1, 6))]
        yield 1000 + n, [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(1, 5))]


def test_repairs_are_the_cheapest(spark):
    conversations = dict(made_up_conversations())
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ordered = repair.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string").repartition(4))
    plans = repair.stored(repair.repair_plans(ordered))
    digests = {r["conv_id"]: r["sha256"] for r in repair.turn_digests(repair.repaired_turns(ordered, plans)).collect()}
    got = {r["conv_id"]: r for r in plans.collect()}
    assert set(got) == set(conversations)
    for c, turns in conversations.items():
        faults = turn_faults(turns)
        cost, edits, kept = cheapest_by_search(turns, faults)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert (got[c]["cost"], got[c]["audit"], got[c]["illegal"]) == (cost, edits, illegal)
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert digests.get(c, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_odd_turns(spark):
    # Made-up turns: without an id, number, role or text, repeated, and with gaps between their numbers.
    rows = [(None, 1, "user", "a."), (None, 1, "user", "a."), (None, 5, None, None), (7, None, "user", "b."), (7, 3, "assistant", "c.")]
    ordered = repair.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: (r["duplicate"], r["blank"], r["cost"], r["audit"]) for r in repair.repair_plans(ordered).collect()}
    assert got == {None: (1, 1, 8, "KDDI"), 7: (0, 0, 0, "KK")}
    assert {r["conv_id"]: r["gaps"] for r in repair.missing_turns(ordered).collect()} == {None: 3, 7: 0}
    none = repair.ordered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    plans = repair.repair_plans(none)
    assert plans.count() == repair.turn_digests(repair.repaired_turns(none, plans)).count() == 0


def test_a_very_long_conversation_gives_the_same_as_turn_by_turn():
    rng = random.Random(12)
    sequence = bytes(rng.choice(range(repair.SYMBOLS)) for _ in range(3000)) + bytes([2, 3] * 20_000)
    state = [[(0, ""), None, None, None]]
    for symbol in sequence:
        state = repair.times(state, repair.turn_matrix(symbol))
    ends = repair.times(state, repair.INSERTIONS)[0]
    cost, edits = repair.cheapest(ends[role] for role in (repair.NONE, repair.ASSISTANT))
    assert repair.cheapest_repairs([sequence, b"", sequence]) == [(cost, repair.letters(edits)), (0, ""), (cost, repair.letters(edits))]
