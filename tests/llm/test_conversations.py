"""Conversation repair against trying every possible edit."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from fleetlens.llm.conversation_repair import EditSearch, Prices, repair_reports, repaired_turns

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str | None]], prices: Prices = Prices()) -> tuple[int, str]:
    """Cost and letters of the best edits of (initial, fault) turns, by trying all of them."""
    ways = []
    for initial, fault in turns:
        extra = prices.truncated if fault == "truncated" else 0
        here = [("D", "", prices.delete)]
        if fault not in ("blank", "duplicate"):
            here += [("K", initial, extra), ("R", "u", extra + prices.rerole), ("R", "a", extra + prices.rerole)]
        ways.append(here)
    found = []
    inserts = [("", "", 0), *(("I" * len(r), r, len(r) * prices.insert) for r in ("u", "a", "ua", "au"))]
    for chosen in product(*(step for way in ways for step in (inserts, way)), inserts):
        if LEGAL.fullmatch("".join(c[1] for c in chosen)):
            found.append((sum(c[2] for c in chosen), "".join(c[0] for c in chosen)))
    return min(found)


def test_search_equals_trying_all_edits():
    dice = random.Random(5)
    faults = [None, None, None, "blank", "duplicate", "truncated"]
    for prices in (Prices(), Prices(3, 4, 1, 2), Prices(1, 1, 1, 1), Prices(2, 6, 1, 0)):
        for _ in range(60):
            turns = [(dice.choice("suuaat"), dice.choice(faults)) for _ in range(dice.randrange(4))]
            search = EditSearch(prices)
            letters = [g for t in turns for g in search.push(*t)] + search.finish()
            assert "".join(letters) == cheapest(turns, prices)[1], (turns, prices)


def test_edits_are_emitted_early():
    search, given, most = EditSearch(), 0, 0
    for i in range(20_000):
        given += len(search.push("ua"[i % 2] if i % 7 else "s", "truncated" if i % 11 == 0 else None))
        most = max(most, i + 1 - given)
    assert most <= 100
    assert given + len(search.finish()) - 1 == 20_000


# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
    (1, 5, "user", "Cut off"), (1, 6, "assistant", "  \n"), (2, None, "user", None), (3, 1, None, "Who speaks?"),
    (3, 2, "user", "I do. \t"), (None, 1, "user", "A."), (None, 2, "assistant", "B!"), (4, 1, "user", "x" * 200_000 + "."),
    (4, 2, "assistant", "é漢."),
]


def test_reports(spark):
    rows = spark.createDataFrame([(*t, "x", "y") for t in TURNS], "conv_id long, turn long, role string, text string, fault string, _place string")
    repaired = repaired_turns(rows)
    got = {r.conv_id: r for r in repair_reports(repaired).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert got[1][1:8] == (2, 1, 1, 1, 1, 6, "KKKDDD")
    assert got[2][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert got[3][1:8] == (0, 0, 0, 0, 1, 2, "RR")
    assert got[None].audit == got[4].audit == "KK"
    assert got[3].repaired_sha256 == hashlib.sha256("user:Who speaks?\nassistant:I do. \t".encode()).hexdigest()
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    kept = defaultdict(str)
    for r in repaired.filter("edit != 'D'").collect():
        kept[r.conv_id] += r.role[0]
    assert all(LEGAL.fullmatch(roles) for roles in kept.values())
    assert repair_reports(repaired_turns(rows.limit(0))).collect() == []
