"""Repair of conversations: edits against a search of all of them, and repaired turns."""

import hashlib
import random
import re
from heapq import heappop, heappush

from postpulse.llm import conversation_repair as cr

VALID = re.compile(r"(s?(ua)+)?")


def _search(symbols):
    """The cheapest edits by trying them in order of cost and initials."""
    left = [(0, "", "", 0)]
    seen = set()
    while left:
        cost, audit, roles, place = heappop(left)
        state = (roles[-1:], place)
        if place == len(symbols) and VALID.fullmatch(roles):
            return cost, audit
        if state in seen:
            continue
        seen.add(state)
        steps = [(cr.INSERT, "I", role, 0) for role in "ua"]
        if place < len(symbols):
            symbol = symbols[place]
            steps.append((2, "D", "", 1))
            if symbol != "d":
                extra = 5 * symbol.isupper()
                steps += [(extra, "K", symbol.lower(), 1), *((1 + extra, "R", role, 1) for role in "ua")]
        for price, edit, role, step in steps:
            new = roles + role
            if not role or VALID.fullmatch(new) or VALID.fullmatch(new + "a") or new == "s":
                heappush(left, (cost + price, audit + edit, new, place + step))


def test_edits_equal_a_search_of_all():
    chosen = random.Random(6)
    texts = ["", "s", "ua", "a" * 9, "d" * 5] + ["".join(chosen.choices(cr.SYMBOLS, k=chosen.randrange(12))) for _ in range(1_500)]
    texts += ["".join(chosen.choices("uaaUd", k=60)) for _ in range(20)]
    found = cr.cheapest_edits(texts)
    for text in texts:
        assert found[text] == _search(text), text


def test_long_conversations_share_their_parts():
    text = "suaUaduu" * 20_000
    cost, audit = cr.cheapest_edits([text])[text]
    one = cr.cheapest_edits([text[:800]])[text[:800]]
    assert len(audit) >= len(text) and audit.startswith(one[1][:700]) and abs(cost - one[0] * 200) <= 2_000


def test_symbols_stand_for_their_pairs():
    chosen = random.Random(7)
    rows = [[chosen.randrange(3) for _ in range(chosen.randrange(30))] for _ in range(200)] + [[1] * 17]
    rules, written = cr.paired(rows, 3)

    def unfold(symbol):
        return [symbol] if symbol < 3 else [s for part in rules[symbol - 3] for s in unfold(part)]

    assert [[s for symbol in row for s in unfold(symbol)] for row in written] == rows
    pairs = [pair for row in written for pair in zip(row, row[1:])]
    assert len(rules) > 10 and sum(map(len, written)) < sum(map(len, rows)) / 2
    assert all(pairs.count(pair) <= 2 for pair in set(pairs))


# Conversations made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Is it far?"), (1, 2, "assistant", "No."), (1, 2, "assistant", "No."),
    (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \n"),
    (3, None, None, None), (3, None, "tool", "Hm."), (4, 5, "user", "a:\nb!"), (None, 1, "user", "Lost."),
]


def test_report_of_repaired_conversations(spark):
    turns = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id long, turn long, role string, text string, cost string")
    rows = {r.conv_id: r for r in cr.repair_report(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    faults = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in rows.items()}
    assert faults == {
        1: (0, 0, 1, 0, 1, 2, "KKKD"),
        2: (2, 1, 0, 1, 1, 6, "DDD"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert rows[1].repaired_sha256 == sha("system:Be brief.", "user:Is it far?", "assistant:No.")
    assert {rows[i].repaired_sha256 for i in (2, 3, 4)} == {sha()}
    assert cr.repair_report(turns.limit(0)).collect() == []


def test_inserted_and_changed_turns(spark):
    # Made up for the test: the second of two user turns becomes the assistant's, and the last question gets an answer.
    turns = [(7, i, role, text) for i, (role, text) in enumerate([("user", "a."), ("user", "b."), ("user", "c."), ("assistant", "d.")])]
    marked = cr.marked_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    repairs = cr.repairs_of(marked)
    assert repairs.first().audit == "KRKK"
    found = sorted(cr.repaired_turns(marked, repairs).collect())
    assert [tuple(r)[1:] for r in found] == [(0, "user", "a."), (1, "assistant", "b."), (2, "user", "c."), (3, "assistant", "d.")]
    places = spark.createDataFrame([(7, [1, None], "ua")], "conv_id long, places array<int>, roles string")
    assert [tuple(r)[1:] for r in sorted(cr.repaired_turns(marked, places).collect())] == [(0, "user", "a."), (1, "assistant", "")]
