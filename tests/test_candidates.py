"""Suggested sales channel entries against comparing every pair of names (all names made up)."""

from __future__ import annotations

import random
import unicodedata

from fleetlens.plans.customers import channel_candidates


def _compared(name: str) -> str:
    return "".join(unicodedata.normalize("NFKC", name).lower().split()).replace("(주)", "").replace("주식회사", "")


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_candidates_equal_comparing_all_pairs(spark):
    dice = random.Random(3)
    numbers = [None, "-", *map(str, range(40))]
    made = ["".join(dice.choice("가나ab") for _ in range(dice.randrange(1, 5))) for _ in range(60)]
    odd = [None, "", " ", "(주)", "주식회사 ", "ＡＢ", "ab", "(주) 가 나", "㈜가나", "Ab ", "😀나", "나", "x" * 500, "x" * 499 + "y"]
    weekly = [(n, dice.choice(numbers)) for n in made[:35] + odd + odd]
    channels = [(n, dice.choice(numbers)) for n in made[25:] + odd[::2]]
    want = set()
    for company in {n for n, _ in weekly if n is not None} - {n for n, _ in channels}:
        own = {b for n, b in weekly if n == company} - {None, "-"}
        for candidate in {n for n, _ in channels if n is not None}:
            a, b = _compared(company), _compared(candidate)
            same = bool(own & {b for n, b in channels if n == candidate})
            if same or (a and b and _distance(a, b) <= 1):
                want.add((company, candidate, _distance(a, b), same))
    names = "company string, biz_no string"
    got = channel_candidates(spark.createDataFrame(weekly, names), spark.createDataFrame(channels, names)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
