"""Conversation repair against a search over all edits.  All conversations are
made up for the test."""

import random
import re
from heapq import heappop, heappush

from tessera.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")


def _search(turns):
    """Least (cost, audit) by trying edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles, audit) in done or not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and roles != "s":
            continue
        done.add((at, roles, audit))
        for role in "ua":
            heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heappush(heap, (cost + more, audit + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heappush(heap, (cost + more + 1, audit + "R", at + 1, roles + role))


def test_parse_finds_the_cheapest_repair():
    rng = random.Random(1)
    for _ in range(400):
        turns = tuple((rng.choice("suuaa ").strip(), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                      for _ in range(rng.randrange(7)))
        assert turn_repair.parse(turns) == _search(turns), turns


def test_long_conversations_are_parsed():
    turns = (("s", ""),) + (("u", ""), ("a", "")) * 20_000 + (("u", ""),)
    cost, audit = turn_repair.parse(turns)
    assert cost == 2 and len(audit) == len(turns) and audit.count("D") == 1


def test_reports_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x"),
            (2, 5, "user", "Hi.", "x"), (2, 2, "user", "Hi.", "x"), (2, None, None, None, "x"), (2, 9, "assistant", "cut", "x"),
            (3, None, "system", " ", "x"), (None, 1, "user", "One.", "x"), (None, 1, "user", "Two.", "x"),
            (4, 1, "system", "Rules.", "x"), (4, 2, "tool", "Long. " * 50_000, "x"), (4, 3, "assistant", "Yes!\n", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(turns).collect()}
    brief = lambda i: tuple(got[i])[1:8]
    assert brief(1) == (0, 0, 0, 0, 0, 0, "KK")
    assert brief(2) == (5, 1, 1, 1, 2, 8, "DDDD")  # cheaper than keeping the cut turn
    assert brief(3) == (0, 1, 0, 0, 0, 2, "D") and got[3].repaired == []
    assert brief(None) == (0, 0, 0, 0, 1, 1, "KR") and got[None].repaired[1].role == "assistant"
    assert brief(4) == (0, 0, 0, 0, 2, 1, "KRK") and [t.role for t in got[4].repaired] == ["system", "user", "assistant"]
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0
