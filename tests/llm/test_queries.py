"""The jobs over whole corpus tables, against plain Python over the same small tables (all texts made up)."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import queries
from tests.llm.conftest import ODD

SPACE, WORD = r"[\x20\x09-\x0D]+", re.compile(r"[^\x20\x09-\x0D]+")


def _private(i: int) -> str:
    number = [4] + [int(d) for d in f"{i:014d}"]
    check = -sum(sum(divmod(2 * d, 10)) if k % 2 == 0 else d for k, d in enumerate(reversed(number))) % 10
    card = "".join(map(str, [*number, check]))
    return f"mail u{i}@host-{i}.example.org now, 10.{i}.0.255 or 10.0.0.{250 + i % 9}; card {card[:4]} {card[4:]} or {card[:-1]}{(check + 1) % 10}, +1 (555) {i:07d}"


@pytest.fixture(scope="module")
def rows() -> dict[int, str | None]:
    dice = random.Random(21)
    names = [f"word{i}" for i in range(500)]
    found = dict(ODD)
    for i in range(100, 300):
        found[i] = " ".join(dice.choices(names, k=dice.randrange(1, 150))) + ".\n" * (i % 3)
    for i in range(300, 380):  # near and exact copies of earlier texts
        words = (found[i - 200] or "").split(" ")
        for _ in range(i % 4):
            words[dice.randrange(len(words))] = "changed"
        found[i] = " ".join(words)
    for i in range(380, 420):
        found[i] = f"{found[i - 250]} {_private(i)} {found[i - 240]}"
    for i in range(420, 440):
        found[i] = "same line here\n" * (i - 410) + "MIT  License\n" + f"{found[i - 300]}"
    return found


@pytest.fixture(scope="module")
def path(spark, rows, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs = [(i, t, "en" if i % 2 else None, f"src{i % 3}", len(t or "")) for i, t in rows.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, "word1 word2 word3"), (2, None)], "item_id long, text string"),
        "labels": ([(i, int(i < 420), 0) for i in rows if i % 2], "doc_id long, quality int, toxic int"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copy_groups(spark, path, rows):
    groups = defaultdict(list)
    for i, text in rows.items():
        groups[re.sub(SPACE, " ", text or "")].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), _sha(text)) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.exact_copy_groups(spark, path).collect()} == want


def test_near_copy_groups(spark, path, rows):
    sets = {}
    for i, text in rows.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_copy_groups(spark, path).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in ids}
    assert sum(not kept for _, _, kept in got.values()) > 40


def _by_form(text: str) -> list[tuple[int, int, str]]:
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        odd, even = digits[::-1][::2], digits[::-1][1::2]
        if 14 <= len(digits) <= 19 and (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    kinds = ["email", "ip", "card", "phone"]
    return sorted(found, key=lambda s: (s[0], kinds.index(s[2])))


def test_personal_data(spark, path, rows):
    got = {r.doc_id: r for r in queries.personal_data(spark, path).collect()}
    for i, text in rows.items():
        if text and len(text) > 100_000:
            continue  # the plain patterns take minutes on very long runs
        found = _by_form(text or "")
        counts = Counter(kind for _, _, kind in found)
        row = got[i]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert row.base_sha256 == _sha(",".join(f"{kind}:{a}:{b}" for a, b, kind in found))
        assert {f"{kind}:{a}:{b}" for a, b, kind in found} <= set(row.spans.split(","))
    assert got[400].n_card == 1 and got.keys() == rows.keys()


def test_quality_verdicts(spark, path, rows):
    got = {r.doc_id: r for r in queries.quality_verdicts(spark, path).collect()}
    for i, text in rows.items():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_token_digests_and_sequences(spark, path, rows):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in queries.token_digests(spark, path).collect():
        ids = own.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), _sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == _sha(own.decode(ids, skip_special_tokens=False))
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in queries.packed_sequences(spark, path).collect():
        ids = other.encode(rows[r.doc_id] or "", add_special_tokens=False).ids + [0]
        piece = b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(piece))


def test_every_document_has_its_row(spark, path, rows):
    for job in (queries.licenses, queries.benchmark_like, queries.likelihoods, queries.document_quality, queries.repeated_strings):
        assert sorted(r.doc_id for r in job(spark, path).select("doc_id").collect()) == sorted(rows), job.__name__
    found = {r.doc_id: (r.n_base, r.base_labels) for r in queries.licenses(spark, path).collect()}
    assert {i for i, (n, labels) in found.items() if n} == set(range(420, 440)) and found[430] == (1, "mit")


def test_pipeline_keeps_good_texts_once(spark, path, rows):
    packed = corpus_pipeline.run(spark, path).select("doc_id").distinct().collect()
    kept = {r.doc_id for r in packed}
    assert kept <= set(rows) and len(kept & set(range(100, 300))) > 150
    copies = defaultdict(set)
    for i in kept:
        copies[re.sub(SPACE, " ", rows[i] or "")].add(i)
    assert all(len(ids) == 1 for ids in copies.values())
