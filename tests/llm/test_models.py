"""Archives, personal data, the language model and the quality classifier."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import masked_lm
from fleetlens.llm.archives import arc_records, iso_date, read_arc, read_warc, write_warc
from fleetlens.llm.private_data import DISCLOSURE, LEAST_BITS, find, private_spans, sanitised
from fleetlens.llm.quality_classifier import drop_bad, quality_scores
from tests.llm.conftest import ODD


def _arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    fields = ["URL IP-address Archive-date Content-type", "Archive-length"]
    more, values = ("", "") if version == 1 else (" Result-code Checksum Location Offset Filename", " 200 - - 0 f")
    block = f"{version} 0 test\n{fields[0]}{more} {fields[1]}\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20200101 text/plain {len(block)}\n".encode() + block
    for url, body in records:
        out += f"\n{url} 192.0.2.1 20240229123456 text/html{values} {len(body)}\n".encode() + body
    return out


def test_arc_becomes_warc(spark, tmp_path):
    body = b"<html>\r\n\r\n\xff\xfe" + b"x" * 1000  # not UTF-8, and with the separator inside
    head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body)
    files = [
        ("a", _arc(1, [("http://a b/", head + body), ("http://small/", b"HTTP/1.1 200 OK\r\n\r\nhi"), ("dns:x", b"1.2.3.4")])),
        ("b", _arc(2, [("http://c/", head + body), ("http://small2/", b"HTTP/1.1 200 OK\r\n\r\nhi")])),
        ("c", b""),
    ]
    records = read_arc(spark.createDataFrame(files, "path string, content binary"))
    write_warc(records, str(tmp_path / "w"), newest=F.col("url"))
    got = {r.url: r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert {u: r.record_type for u, r in got.items() if not u.startswith("filedesc")} == {
        "http://a b/": "revisit", "http://c/": "response", "http://small/": "response", "http://small2/": "response", "dns:x": "resource",
    }
    assert got["http://a b/"].refers_to == got["http://c/"].record_id
    assert got["http://c/"].payload == body and all(r.intact for r in got.values())
    assert got["http://a b/"].payload_bytes == len(body) and got["http://a b/"].payload_digest == hashlib.sha1(body).hexdigest()
    assert got["dns:x"].date == "2024-02-29T12:34:56Z"


def test_arc_dates_and_broken_lines():
    assert [iso_date(x) for x in ("2020", "20200131", "nodate")] == ["2020-01-01T00:00:00Z", "2020-01-31T00:00:00Z", "1970-01-01T00:00:00Z"]
    with pytest.raises(ValueError, match="no ARC record line"):
        list(arc_records(_arc(1, []) + b"\nnot a record\n"))


# The personal data below is made up for the tests.
def test_personal_data_by_form():
    text = "x@@a.b+c@d-e.fr, 10.0.0.255 1.2.3.999 +49 (30) 1234-5678; 4111 1111 1111 1111 4111 1111 1111 1112"
    assert [(text[a:b], kind) for a, b, kind in find(text)] == [
        ("a.b+c@d-e.fr", "email"), ("10.0.0.255", "ip"), ("+49 (30) 1234-5678", "phone"),
    ]  # the two card numbers read as one of 32 digits
    assert [(a, b, k) for a, b, k in find("card 4111 1111 1111 1111.")] == [(5, 24, "card")]
    assert find("9" * 200_000 + "." * 10 + "a" * 200_000) == []


def test_words_that_reveal_an_entity_go_too(documents):
    rng = np.random.default_rng(1)
    filler = [" ".join(rng.choice([f"w{i}" for i in range(300)], 60)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(filler)]
    rows += [(1000 + i, f"{filler[i]} ask zorro at jo@ex.org today {filler[i + 1]}") for i in range(20)]
    spans = {r.doc_id: [s.kind for s in r.spans] for r in private_spans(documents([*rows, *[(2000 + i, t) for i, t in ODD]])).collect()}
    assert all(spans[i] == [] for i in range(300))
    clean = {r.doc_id: r for r in sanitised(documents(rows)).collect()}
    assert "zorro" not in clean[1003].text and "[EMAIL]" in clean[1003].text
    assert clean[5].text == filler[5] and clean[1003].n_chars == len(clean[1003].text)


def test_revealing_words_go_wherever_they_stand(documents):
    rng = np.random.default_rng(4)  # the address and the nickname are made up for the test
    filler = [" ".join(rng.choice([f"w{i}" for i in range(300)], 60)) for _ in range(300)]
    rows = [(i, f"{filler[i]} ask zorro at jo@ex.org today {filler[i + 1]}" + " Zorro, again" * (i < 4)) for i in range(20)]
    rows += [(100 + i, f"{t} zorro {t}" if i < 4 else t) for i, t in enumerate(filler)]
    clean = {r.doc_id: r.text for r in sanitised(documents(rows)).collect()}
    assert not [i for i, text in clean.items() if "zorro" in text.lower()]
    assert clean[100] == f"{filler[0]} [TERM] {filler[0]}" and clean[110] == filler[10]


def test_long_and_joined_words_reveal_an_entity_too(documents):
    rng = np.random.default_rng(6)  # the people below are made up for the test
    filler = [" ".join(rng.choice([f"w{i}" for i in range(300)], 60)) for _ in range(300)]
    url = "https://people.example/" + "profile/" * 12 + "jo"
    rows = [(i, f"{filler[i]} zorro {url} jo@ex.org M.\u00a0Dupont {filler[i + 1]}") for i in range(20)]
    clean = {r.doc_id: r.text for r in sanitised(documents([*rows, *[(100 + i, t) for i, t in enumerate(filler)]])).collect()}
    assert all(clean[i] == f"{filler[i]} [TERM] [TERM] [EMAIL] [TERM] {filler[i + 1]}" for i in range(20))


def test_address_parts_of_any_length():
    for text, held in (("10.0.0." + "0" * 20 + "7", True), ("1.2.3.0256", False), ("0.00.000.255", True), ("1.2.3.4444", False)):
        assert [kind for _, _, kind in find(text) if kind == "ip"] == ["ip"] * held


def test_revealing_terms_equal_a_plain_count(documents):
    # Made-up people: ids that only one of them has, a nickname, and words that others use too.
    dice = random.Random(12)
    common = [f"w{'x' * i}" for i in range(60)]
    rows = []
    for i in range(400):
        words = dice.choices(common, k=40)
        if i % 8 == 0:
            who = i // 8 % 10
            words[20:20] = [f"nick{'abcdefghij'[who]}", f"Id-{who}77", f"p{who}@ex.org", f"(no{i})", "often"]
        elif i % 100 == 1:
            words[3:3] = ["nicka", "often", "often"]
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, rows[8][1]) for i in range(30)]

    bare = [(i, [w.strip("()").lower() for w in t.split()]) for i, t in rows]
    forms = [(i, [{w, re.sub("[0-9]", "0", w)} if "@" not in w else w for w in words]) for i, words in bare]
    everywhere = Counter(term for _, words in forms for w in words if isinstance(w, set) for term in w)
    total = sum(isinstance(w, set) for _, words in forms for w in words)
    passages, uses = defaultdict(Counter), Counter()
    for _, words in forms:
        for at, entity in enumerate(words):
            if isinstance(entity, str):
                near = words[at - 5 : at] + words[at + 1 : at + 6]
                passages[entity][repr([sorted(w) for w in near])] += 1
                for term in {(j, t) for j, w in enumerate(near) for t in w}:
                    uses[entity, term[1], repr([sorted(w) for w in near])] += 1
    revealing = set()
    for entity, found in passages.items():
        for term in {t for e, t, _ in uses if e == entity}:
            own = {p: n for (e, t, p), n in uses.items() if (e, t) == (entity, term)}
            other = everywhere[term] - sum(own.values())
            share = math.log(len(own) * total / (len(found) * (len(own) + other)))
            if other < len(own) and share >= max(DISCLOSURE * math.log(total / len(found)), LEAST_BITS * math.log(2)):
                revealing.add(term)
    want = {i: [at for at, w in enumerate(words) if w in revealing] for i, words in bare}
    assert {"nicka", "nickb", "id-177"} <= revealing and not revealing & {"often", *common}

    got = {}
    for r in private_spans(documents(rows)).collect():
        text = dict(rows)[r.doc_id]
        got[r.doc_id] = [text[: s.start].count(" ") for s in r.spans if s.kind == "term"]
    assert got == want
    clean = {r.doc_id: r.text for r in sanitised(documents(rows)).collect()}
    assert "[TERM] Id-000 [EMAIL]" in clean[0] or "[TERM] [TERM] [EMAIL]" in clean[0]
    assert clean[3] == rows[3][1]


def test_sanitised_rows_stay_one_row_each(documents):
    rows = [(None, "write to jo@ex.org"), (1, "call +49 30 1234 5678"), (1, "call +49 30 1234 5678"), (2, None), (3, "")]
    got = [(r.doc_id, r.text) for r in sanitised(documents(rows)).collect()]
    assert sorted(got, key=repr) == sorted(
        [(None, "write to [EMAIL]"), (1, "call [PHONE]"), (1, "call [PHONE]"), (2, None), (3, "")], key=repr
    )


def test_ordered_text_is_likelier_than_shuffled(documents):
    rng = np.random.default_rng(2)
    cycle = [f"c{i}" for i in range(40)]
    rows = [(i, " ".join(np.roll(cycle, -int(rng.integers(40))).tolist() * 5)) for i in range(300)]
    model = masked_lm.train(documents(rows))
    mixed = [(i, " ".join(rng.permutation(t.split()))) for i, t in rows[:50]]
    own = {r.doc_id: r.log_likelihood for r in masked_lm.score(documents(rows[:50]), model).collect()}
    other = {r.doc_id: r.log_likelihood for r in masked_lm.score(documents(mixed), model).collect()}
    assert np.mean([own[i] > other[i] for i in own]) > 0.95
    odd = {r.doc_id: (r.n_words, r.per_word) for r in masked_lm.score(documents(ODD), model).collect()}
    assert odd[1] == (0, None) and odd[7][0] == 1
    assert masked_lm.score(documents([]), masked_lm.train(documents([]))).count() == 0


def test_likelihood_equals_plain_python_and_feels_every_swap(documents):
    dice = random.Random(4)
    names = [f"n{i}" for i in range(3000)]
    rows = [(i, " ".join(dice.choices(names, [1 / (k + 1) for k in range(3000)], k=30))) for i in range(300)]
    old, masked_lm.COMMON = masked_lm.COMMON, 500  # the other words are counted in the table
    try:
        model = masked_lm.train(documents(rows))
    finally:
        masked_lm.COMMON = old
    counts = Counter(w for _, t in rows for w in t.split())
    v, net = model.vocabulary, model.network
    assert 300 < len(v.word) - 1 <= 500
    assert sum(counts.values()) == v.others + sum(sorted(counts.values())[1 - len(v.word) :])

    def plain(text: str) -> float:
        total, found = 0.0, text.split()
        heard = [masked_lm.HEARD] * 2 + [int(h) % masked_lm.HEARD for h in masked_lm.words(text)] + [masked_lm.HEARD] * 2
        for i, word in enumerate(found):
            x = np.concatenate([net.embedded[heard[i + 2 + side]] for side in masked_lm.SIDES])
            hidden = np.tanh(x @ net.into + net.bias)
            bands = hidden @ net.band + net.band_bias
            at = np.flatnonzero(v.word == masked_lm.words(word)[0])
            band = v.band[at[0]] if len(at) else masked_lm.BANDS
            total += bands[band] - np.log(np.exp(bands).sum())
            if len(at):
                places = hidden @ net.place[band] + net.place_bias[band]
                total += places[v.place[at[0]]] - np.log(np.exp(places).sum()) + v.share[at[0]]
            else:
                total += np.log((counts[word] or 0.5) / v.others)
        return total

    texts = [t for _, t in rows[:40]] + ["n1 never n2 met", "n0 n1 n2 n3 n4 n5", "n0 n4 n2 n3 n1 n5"]
    got = {r.doc_id: r.log_likelihood for r in masked_lm.score(documents(list(enumerate(texts))), model).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], [plain(t) for t in texts], rtol=1e-4)
    assert abs(got[len(texts) - 1] - got[len(texts) - 2]) > 1e-3


def test_classifier_on_held_out_documents(spark, documents):
    rng = np.random.default_rng(3)

    def text(good: bool) -> str:
        words = [f"word{rng.integers(3000)}" for _ in range(rng.integers(30, 200))]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)

    good = rng.random(800) < 0.8
    rows = [(i, text(bool(g))) for i, g in enumerate(good)]
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_scores(documents(rows), labels).collect()}
    assert np.mean([kept[i] == good[i] for i in range(300, 800)]) > 0.97
    assert quality_scores(documents(ODD), labels.limit(0)).filter("kept").count() == len(ODD)
    assert quality_scores(documents([]), labels).count() == 0
    assert drop_bad(documents(ODD), labels).columns == documents(ODD).columns
    # Without an id no verdict can be matched, so the row stays.
    assert [r.text for r in drop_bad(documents([(None, text(False)), *rows]), labels).filter("doc_id is null").collect()]


def test_junk_that_differs_only_in_its_words(spark, documents):
    rng = np.random.default_rng(10)
    # Made-up words of equal lengths and letters; good and bad texts share most of them.
    words = ["".join(rng.permutation(list("abcdef"))) for _ in range(400)]
    good = rng.random(1000) < 0.5
    rows = [(i, " ".join(rng.choice(words[:300] if g else words[100:], 60)) + ".") for i, g in enumerate(good)]
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_scores(documents(rows), labels).collect()}
    assert np.mean([kept[i] == good[i] for i in range(400, 1000)]) > 0.95


def test_sources_with_similar_names_are_told_apart(spark, documents):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(f"word{rng.integers(3000)}" for _ in range(50))) for i in range(800)]
    docs = documents(rows).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "src12").otherwise("src21"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 790, F.col("source")).otherwise("unseen"))
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(300)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 0) for i in range(300, 790)]) > 0.97
    assert all(scores[1] < scores[i] < scores[0] for i in range(790, 800))


def test_each_different_word_is_hashed_once_for_a_batch(monkeypatch):
    rng, hashed = np.random.default_rng(5), []
    plain = masked_lm.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(masked_lm.xxhash, "xxh3_64_intdigest", lambda word: hashed.append(word) or plain(word))
    # Made-up texts with every kind of white space, and characters that only look like it.
    signs = list("aBÄb가") + ["x" * 80] + list(" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\0")
    texts = [None, "", " ", *["".join(rng.choice(signs, rng.integers(1, 30))) for _ in range(300)]]
    expected = [(t or "").encode().lower().split() for t in texts]
    found = masked_lm.Words.of(pa.array(texts, pa.string()))
    assert sorted(hashed) == sorted({word for text in expected for word in text})
    assert found.length.tolist() == [len(text) for text in expected]
    assert found.distinct[found.code].tolist() == [plain(word) - 2**63 for text in expected for word in text]
