"""License notices and target sampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from fleetlens.llm.license_scan import CONTAINED, NOTICES, PHRASES, license_labels
from fleetlens.llm.target_sampling import target_sample
from tests.llm.conftest import ODD


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


# Made-up documents that declare licenses.
LICENSED = [
    (20, "Released under the MIT License. mit, license? The Apache-License!"),
    (21, "filler " * 333 + NOTICES["mit"] + " trailing" * 5),
    (22, NOTICES["bsd"].upper()),
    (23, "GNU General\nPublic License general public LICENSE"),
    (24, "summit license, mit licensee, public license"),
    (25, NOTICES["mpl"].replace("Source", "Other").replace("Mozilla", "Our")),
    (26, "Licensed under CC BY-NC 4.0."),
    (26, "Licensed under CC BY-SA 4.0."),
    (None, "MIT License"),
]


def test_license_labels(documents):
    rows = [*ODD, *LICENSED]
    got = Counter((r.doc_id, r.n_words, tuple(r.base_places), tuple(r.base_labels), tuple(r.labels), r.score) for r in license_labels(documents(rows)).collect())
    half = 2 * max(len(text.split()) for text in NOTICES.values())
    want = Counter()
    for doc_id, text in rows:
        words = _words(text)
        at = {label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p, label in PHRASES.items()}
        share = {}
        for label, notice in NOTICES.items():
            needed = set(_words(notice))
            best = max((len(needed & set(words[i : i + 2 * half])) / len(needed) for i in range(0, len(words), half)), default=0)
            if best >= CONTAINED:
                share[label] = best
        base = sorted(label for label, found in at.items() if found)
        score = 1.0 if base else max(share.values(), default=0.0)
        want[doc_id, len(words), tuple(sorted(sum(at.values(), []))), tuple(base), tuple(sorted({*base, *share})), score] += 1
    assert got == want
    found = {(key[0], key[4]) for key in got}
    assert {(21, ("mit",)), (22, ("bsd",)), (24, ()), (25, ()), (26, ("cc-by-nc",)), (26, ("cc-by-sa",))} <= found
    assert license_labels(documents([])).collect() == []


def _expected_sample(rows, target, percent, longest, buckets, seed, least):
    def features(text):
        words = _words(text)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs]

    source, aim = Counter(), Counter()
    for _, text in rows:
        source.update(features(text))
    for text in target:
        aim.update(features(text))
    s_all, t_all, out = source.total(), aim.total(), []
    for doc_id, text in rows:
        own = features(text)
        gain = [math.floor(1000 * math.log((aim[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in own]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(_words(text))])
    able = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = place
    return Counter(tuple(r[:5]) for r in out)


def test_target_sample(spark, documents):
    vowels = "aeiou"
    rows = [*ODD, *[(i, " ".join(vowels[(i * k) % 5] + "Bc-É"[k % 4 :] for k in range(i % 60))) for i in range(100, 400)]]
    target = ["a b É one", None, "", "word ebc word"]
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (3, 37)):
        got = target_sample(documents(rows), aims, percent, longest, 97, 7, 5).collect()
        assert Counter(tuple(r) for r in got) == _expected_sample(rows, target, percent, longest, 97, 7, 5)
    assert target_sample(documents([]), aims).collect() == []
