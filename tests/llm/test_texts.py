"""Tokens, packing, copies, repeated strings and quality rules against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.common import tokenizer_file
from fleetlens.llm.exact_dedup import bucket_directory, directory, drop_exact_copies, exact_copies
from fleetlens.llm.near_dedup import drop_near_copies, near_copies
from fleetlens.llm.packing import SIZES, WAITING, WINDOW, Packer, pack
from fleetlens.llm.quality_rules import MEASURES, judge, measure, thresholds
from fleetlens.llm.repeated_text import without_repeats
from fleetlens.llm.word_bpe import encode_and_decode
from tests.llm.conftest import ODD


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_bpe_equals_merging(documents):
    words = [(20, "antidisestablishmentarianism's unbelievably 12345 co-operate!!! aaaaaaaaaaaaa hhhhahahaha")]
    own = _tokenizer("word_bpe_49k.json")
    texts = dict(ODD + words)
    rows = encode_and_decode(documents(ODD + words), tokenizer_file("word_bpe_49k.json")).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == own.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(documents):
    rows = [*dict(ODD).items(), *[(i, f"text number {i} " * (i % 90)) for i in range(100, 400)]]
    own = _tokenizer("byte_bpe_50k.json")
    want = {i: own.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    got, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack(documents(rows), tokenizer_file("byte_bpe_50k.json")).collect():
        got[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
        assert r.doc_tokens == len(want[r.doc_id])
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in got.items()} == want
    short = 0
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset]
        assert at <= 1024
        short += at & (at - 1) != 0
    assert short <= 8  # one for each task


def test_packing_takes_linear_time_and_little_memory():
    # Documents of 700 ids find no shorter ones to fill their windows.
    ids, seconds = b"abcd" * 700, []
    for n in (20_000, 80_000):
        packer, most, began, placed = Packer(), 0, time.process_time(), 0
        for i in range(n):
            packer.add(i, ids)
            packer.fill_gaps()
            packer.pack_waiting()
            most = max(most, sum(packer.tokens.values()))
            placed += sum(row[2] for row in packer.out)
            packer.out = []
        packer.finish()
        assert placed + sum(row[2] for row in packer.out) == 700 * n
        assert most <= (WAITING + WINDOW) * len(SIZES)
        seconds.append(time.process_time() - began)
    assert seconds[1] < 8 * seconds[0]


def test_exact_copies(documents):
    rows = exact_copies(documents([*ODD, (11, "one \n two"), (12, "one")])).collect()
    keep = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert keep[1] == (1, 2, True) and keep[2] == (1, 2, False)  # null and empty are equal
    assert keep[5] == (5, 4, True) and keep[11] == (5, 4, False) and keep[12] == (4, 2, False)
    docs = documents([(1, "x"), (2, "x")])
    assert drop_exact_copies(docs).collect() == docs.filter("doc_id = 1").collect()


def test_exact_copies_equal_plain_python_over_many_buckets(documents):
    dice = random.Random(9)
    rows = [*ODD, (None, "one"), (None, "a b"), *[(i, dice.choice(" \t\n") .join(dice.choices("ab", k=dice.randrange(7)))) for i in range(100, 900)]]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i is not None and i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    for capacity in (1_000_000, 5):
        assert Counter(map(tuple, exact_copies(documents(rows), capacity).collect())) == want
    keys = documents(rows).select(F.xxhash64("text").alias("hash"))
    assert bucket_directory(keys, 5).select("bucket").distinct().count() > 16


def test_directory_doubles_where_buckets_are_full():
    depth, slots = directory({0: 5, 1: 5, 7: 1}, capacity=5, max_depth=3)
    assert depth == 3
    assert slots[0] != slots[1] and slots[4] == slots[7] and slots[2] == slots[3]


def test_near_copies_follow_links_between_any_members(documents):
    base = [f"w{i}" for i in range(200)]

    def changed(*at: int) -> str:
        return " ".join("new" + w if i in at else w for i, w in enumerate(base))

    # 1-2 and 2-3 are similar enough, 1-3 are not.
    rows = [(1, changed()), (2, changed(10, 30, 50, 70)), (3, changed(10, 30, 50, 70, 90, 110, 130, 150)), (4, "other words"), *ODD[:4]]
    rows = [(i + 100 * (i < 5 and t is not None and len(t) > 20), t) for i, t in rows]
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_copies(documents([*rows, (200, "ONE")])).collect()}
    assert [got[i][0] for i in (101, 102, 103)] == [101] * 3
    assert got[1] == (1, 0) and got[2] == (2, 0) and got[200][0] == 4
    docs = documents([(1, changed()), (2, changed(5))])
    assert drop_near_copies(docs).collect() == docs.filter("doc_id = 1").collect()


def test_rows_without_an_id_stay_and_hide_no_copies(documents):
    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words[:-1], "end"])
    docs = documents([(None, " ".join(words)), (1, " ".join(words)), (2, near), (3, near)])
    for drop, left in ((drop_exact_copies, [1, 2]), (drop_near_copies, [1])):
        ids = [r.doc_id for r in drop(docs).collect()]
        assert ids.count(None) == 1 and sorted(i for i in ids if i is not None) == left


def test_repeated_strings_byte_by_byte(documents):
    rng = np.random.default_rng(5)
    shared = ["".join(rng.choice(list("abé "), 150)) for _ in range(3)]
    rows = [(i, "".join(rng.choice(list("abé "), rng.integers(0, 200))) + shared[i % 3][i % 60 :] + "z" * (i % 150)) for i in range(60)]
    rows += [(100 + i, t) for i, t in dict(ODD).items()]
    seen: set[bytes] = set()
    want = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        want[i] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), len(re.findall(b"\1+", gone.tobytes())))
    got = {r.doc_id: (bytes(r.kept_text), r.n_removed, r.n_spans) for r in without_repeats(documents(rows)).collect()}
    assert got == want


def test_quality_rules(documents):
    assert measure("a b c\na b c\n\nd#") == (7, 8, 1, 1, 6, 3, 0)
    plain = [(100 + i, " ".join(f"word{i}x{j}" for j in range(80))) for i in range(40)]
    noisy = [(99, " ".join(f"wo#{j}$$$" for j in range(80)))]
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in judge(documents([*ODD, *plain, *noisy])).collect()}
    assert all(verdict[i] == (False, True) for i, _ in plain)
    assert verdict[99] == (False, False)
    assert all(verdict[i] == (True, False) for i in range(1, 11))


def test_limits_follow_a_growing_group_without_a_jump(spark):
    def limit(n: int) -> float:
        rows = [(i, "en", "small" if i < n else "large", 100, 500, 50 if i < n else 0, 0, 0, 5, 0) for i in range(n + 2000)]
        return thresholds(spark.createDataFrame(rows, MEASURES)).filter("_source = 'small'").first().max_symbols

    few, below, above = limit(20), limit(199), limit(200)
    assert few < below < above < below + 0.001


def test_empty_tables(documents):
    nothing = documents([])
    for result in (
        exact_copies(nothing), near_copies(nothing), without_repeats(nothing), judge(nothing),
        pack(nothing, tokenizer_file("byte_bpe_50k.json")), encode_and_decode(nothing, tokenizer_file("word_bpe_49k.json")),
    ):
        assert result.count() == 0
    assert not Counter(drop_near_copies(nothing).collect())
