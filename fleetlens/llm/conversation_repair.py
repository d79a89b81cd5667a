"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given the wrong role.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in strict alternation.  Every turn is kept (K), given the
role that fits (R) or deleted (D), and missing turns may be inserted (I).  The
cheapest edits are found by a Viterbi search over the role of the last turn
kept.  Of equally cheap edits, those whose letters sort first win.

The search reads a conversation once, in order.  Each of its four states keeps
one survivor, the best edits that lead to it, as a path in a tree of
backpointers that counts how often a node is used.  As soon as all survivors
share an ancestor, the edits up to it are final: they are emitted and freed.
So a conversation of any length streams through one task in the memory of its
few undecided turns.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import arrow_schema

SPACE = "\t\n\x0b\f\r "
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


class Prices(NamedTuple):
    """What each edit costs; ``truncated`` is added for every cut-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


# States: the initial of the last turn kept ("" before the first), the turns
# that may follow, and how many inserts end the conversation properly.
_STATES = ("", "s", "u", "a")
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDING = {"": 0, "s": 2, "u": 1, "a": 0}
_ROLES = {"u": "user", "a": "assistant"}


def _fitting(state: str) -> str:
    """Initial of the dialogue turn that may follow ``state``."""
    return _NEXT[state][-1]


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str | None, prices: Prices) -> tuple[tuple[int, int, int, str], ...]:
    """Every way to treat one turn: state before, state after, cost, letters.

    Up to two turns are inserted before it; more would only return to a state
    at a higher cost.
    """
    found = []
    for number, state in enumerate(_STATES):
        now = state
        for inserted in range(3):
            cost, letters = inserted * prices.insert, "I" * inserted
            found.append((number, _STATES.index(now), cost + prices.delete, letters + "D"))
            if fault not in (BLANK, DUPLICATE):
                kept = cost + (prices.truncated if fault == TRUNCATED else 0)
                if initial and initial in _NEXT[now]:
                    found.append((number, _STATES.index(initial), kept, letters + "K"))
                found.append((number, _STATES.index(_fitting(now)), kept + prices.rerole, letters + "R"))
            now = _fitting(now)
    return tuple(found)


@lru_cache(maxsize=100_000)
def _advance(costs: tuple, order: tuple, initial: str, fault: str | None, prices: Prices) -> tuple[tuple, tuple, tuple]:
    """Survivors after one more turn: costs above the cheapest, order of their letters, (state before, letters).

    Every turn adds letters that end in the first K, R or D, so no turn's
    letters begin another's.  Two paths therefore compare like their places in
    the order so far and then their new letters: that is the comparison of
    all their undecided letters.
    """
    best: dict[int, tuple] = {}
    for before, after, cost, letters in _moves(initial, fault, prices):
        if costs[before] is not None:
            candidate = (costs[before] + cost, order[before], letters, before)
            if after not in best or candidate < best[after]:
                best[after] = candidate
    # Any state reaches what another one can for two inserts and a delete more.
    limit = min(c[0] for c in best.values()) + 2 * prices.insert + prices.delete
    best = {state: c for state, c in best.items() if c[0] <= limit}
    least = min(c[0] for c in best.values())
    ranked = sorted(best, key=lambda state: best[state][1:3])
    every = range(len(_STATES))
    return (
        tuple(best[s][0] - least if s in best else None for s in every),
        tuple(ranked.index(s) if s in best else None for s in every),
        tuple((best[s][3], best[s][2]) if s in best else None for s in every),
    )


class _Node:
    """One turn's letters on a path; ``uses`` counts the paths that go on from here or end here."""

    __slots__ = ("parent", "letters", "uses")

    def __init__(self, parent: _Node | None, letters: str):
        self.parent, self.letters, self.uses = parent, letters, 1


class EditSearch:
    """Finds the edits of one conversation turn by turn and gives them out once they are final."""

    def __init__(self, prices: Prices = Prices()):
        self.prices = prices
        self.costs: tuple = (0, None, None, None)
        self.order: tuple = (0, None, None, None)
        self.root = _Node(None, "")
        self.ends: list[_Node | None] = [self.root, None, None, None]
        self.undecided, self.look_at = 0, 32

    def push(self, initial: str, fault: str | None) -> list[str]:
        """Take one more turn; returns the letters of the turns that became final, oldest first."""
        initial = initial if initial in _STATES else ""
        self.costs, self.order, steps = _advance(self.costs, self.order, initial, fault, self.prices)
        old = self.ends
        self.ends = [None if step is None else _Node(old[step[0]], step[1]) for step in steps]
        for node in self.ends:
            if node is not None:
                node.parent.uses += 1
        for node in old:
            while node is not None:
                node.uses -= 1
                node = node.parent if not node.uses else None
        self.undecided += 1
        if self.undecided < self.look_at:
            return []
        path = self._path(next(node for node in self.ends if node is not None))
        final = []
        for node in path:
            if self.root.uses > 1:
                break
            final.append(node.letters)
            self.root, node.parent = node, None
        self.undecided -= len(final)
        self.look_at = max(32, 2 * self.undecided)
        return final

    def finish(self) -> list[str]:
        """Letters of the turns not given out yet, and last those of turns inserted at the end."""
        endings = []
        for number, state in enumerate(_STATES):
            if self.costs[number] is not None:
                inserted = _ENDING[state]
                endings.append((self.costs[number] + inserted * self.prices.insert, self.order[number], inserted, number))
        _, _, inserted, number = min(endings)
        return [node.letters for node in self._path(self.ends[number])] + ["I" * inserted]

    def _path(self, node: _Node) -> list[_Node]:
        found = []
        while node is not self.root:
            found.append(node)
            node = node.parent
        return found[::-1]


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and each turn's first ``fault``, a conversation's turns together and in order.

    ``blank``: nothing but white space.  ``duplicate``: an earlier turn has
    the same role and text.  ``truncated``: the text does not end in ``.``,
    ``!`` or ``?``.  Null roles and texts count as empty.  Turns without a
    number come first; those that share one are ordered by role and text.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.rtrim("text", F.lit(SPACE))
    fault = F.when(end == "", BLANK).when(F.col("_place") > 1, DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    return (
        rows.repartition("conv_id")
        .withColumn("_place", place)
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )


class _Conversation:
    """Turns of one conversation that wait for their final edits."""

    def __init__(self, conv_id, prices: Prices):
        self.conv_id, self.prices = conv_id, prices
        self.search, self.waiting, self.last = EditSearch(prices), deque(), ""

    def add(self, turn, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.waiting.append((turn, role, text, fault))
        return self._rows(self.search.push(role[:1], fault))

    def end(self) -> Iterator[tuple]:
        return self._rows(self.search.finish())

    def _rows(self, letters: list[str]) -> Iterator[tuple]:
        for edit in "".join(letters):
            turn, old, text, fault = (None, None, "", None) if edit == "I" else self.waiting.popleft()
            if edit == "D":
                yield self.conv_id, turn, old, fault, edit, self.prices.delete, None, None
                continue
            role = old if edit == "K" else _ROLES[_fitting(self.last)]
            cost = {"K": 0, "R": self.prices.rerole, "I": self.prices.insert}[edit]
            cost += self.prices.truncated if fault == TRUNCATED else 0
            yield self.conv_id, turn, old, fault, edit, cost, role, text
            self.last = role[:1]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(zip(*rows), schema)], schema=schema)


def repaired_turns(turns: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per edit, a conversation's rows together and in order: ``conv_id``,
    ``turn``, ``old_role``, ``fault``, ``edit`` (K, R, D or I), ``cost``,
    ``role`` and ``text``.  The rows that are not deleted are the repaired
    conversation.  Deleted turns have neither role nor text, inserted ones an
    empty text and no ``turn``.  Blank and duplicate turns are always deleted,
    so a repeated row counts once.  Turns without a ``conv_id`` form one
    conversation.  Other columns are ignored; an empty table gives an empty
    result.
    """
    types = dict(turns.dtypes)
    schema = (
        f"conv_id {types['conv_id']}, turn {types['turn']}, old_role string, fault string, "
        "edit string, cost long, role string, text string"
    )
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    rows += now.end() if now else ()
                    now = _Conversation(conv_id, prices)
                rows += now.add(*turn)
            if rows:
                yield _batch(rows, out_schema)
                rows = []
        rows += now.end() if now else ()
        if rows:
            yield _batch(rows, out_schema)

    return with_faults(turns).mapInArrow(run, schema)


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.counts, self.cost, self.audit = conv_id, Counter(), 0, []
        self.first = self.last = self.role = None
        self.numbers, self.text, self.empty = 0, hashlib.sha256(), True

    def add(self, turn, old_role, fault, edit, cost, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            self.counts[fault] += 1
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = old_role
            if turn is not None:
                self.numbers += turn != self.last
                self.first, self.last = turn if self.first is None else self.first, turn
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        counts = [self.counts[name] for name in (BLANK, DUPLICATE, TRUNCATED, "illegal")]
        return self.conv_id, gaps, *counts, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`, read in the order in which that function leaves its rows.

    ``gaps`` are turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults, ``illegal`` the
    neighbouring turns whose roles do not follow each other.  ``audit`` holds
    the letters of all edits and ``repaired_sha256`` the digest of the repaired
    conversation, written as ``role:text`` lines.
    """
    schema = (
        f"conv_id {dict(repaired.dtypes)['conv_id']}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired_sha256 string"
    )
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    rows += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*edit)
            if rows:
                yield _batch(rows, out_schema)
                rows = []
        if now:
            yield _batch([now.row()], out_schema)

    return repaired.mapInArrow(run, schema)
