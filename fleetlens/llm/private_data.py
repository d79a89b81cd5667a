"""Personal data, and the words that would give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Removing them is not enough when the words around them point to
the same person: a nickname that only ever stands beside one address reveals
it.  Co-occurrence over the whole corpus tells how much a word discloses about
an entity: the information the two share, as a part of what the entity itself
carries.  Words over the threshold are generalised in all texts, wherever they
stand: their digits become zeros.  A word without digits, or one whose general
form discloses as much, is removed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_documents, stored

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that count as near it.
REACH = 5
#: A word reveals an entity from this part of the entity's information on.
DISCLOSURE = 0.9
#: A word that narrows an entity down by fewer bits reveals nothing; any word would in a handful of texts.
LEAST_BITS = 8
#: Numbers of 64 bits in the filter that spares most words the join with the revealing ones.
FILTER = 2**20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs: a digit run is read once, however long it is.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

SPANS = "array<struct<start:int,end:int,kind:string,entity:long>>"
NEAR = "array<struct<entity:long,term:long,passage:long>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from each @ outwards, so that a long run without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at - (len(head := text[free:at]) - len(head.rstrip(_LOCAL)))
        host = _DOMAIN.match(text, at + 1) if begin < at else None
        if host:
            yield begin, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find(text: str) -> list[tuple[int, int, str]]:
    """Personal data of ``text`` by its form: (start, end, kind), in order of start, then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _blanked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with spaces in place of ``spans``, so that positions stay and only other words are left."""
    out, at = [], 0
    for start, end, _ in spans:
        if end > at:
            out += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*out, text[at:]])


def _term(word: str) -> int | None:
    """Key of a word without its case and the punctuation around it; None if nothing is left."""
    bare = word.strip(".,;:!?()[]\"'").lower()
    return xxhash.xxh3_64_intdigest(bare) - 2**63 if bare else None


def general(word: str) -> str | None:
    """``word`` with zeros for its digits; None for a word without other digits."""
    return form if (form := _DIGIT.sub("0", word)) != word else None


def _general_term(word: str) -> int | None:
    return None if (form := general(word)) is None else _term(form)


def _nearby(text: str, spans: list[tuple[int, int, str]]) -> tuple[list[dict], list[dict]]:
    """The spans with the key of their entity, and the words near them."""
    own, near = [], []
    words = [m.span() for m in _WORD.finditer(_blanked(text, spans))]
    starts = [a for a, _ in words]
    for start, end, kind in spans:
        value = text[start:end].lower() if kind == "email" else _NOT_DIGIT.sub("." if kind == "ip" else "", text[start:end])
        entity = xxhash.xxh3_64_intdigest(f"{kind}:{value}") - 2**63
        own.append({"start": start, "end": end, "kind": kind, "entity": entity})
        before, after = bisect_left(starts, start), bisect_left(starts, end)
        around = words[max(0, before - REACH) : before] + words[after : after + REACH]
        passage = xxhash.xxh3_64_intdigest(" ".join(text[a:b] for a, b in around)) - 2**63
        for a, b in around:
            for term in (_term(text[a:b]), _general_term(text[a:b])):
                if term is not None:
                    near.append({"entity": entity, "term": term, "passage": passage})
    return own, near


def _located(doc_ids: list, texts: list) -> list:
    pairs = [_nearby(text, spans) if (spans := find(text)) else ([], []) for text in (t or "" for t in texts)]
    return [doc_ids, [own for own, _ in pairs], [near for _, near in pairs]]


def _words(text: str | None) -> list[bytes]:
    """The words of a text that are not personal data, split where ``_WORD`` splits."""
    return _blanked(text, find(text)).encode().split() if text else []


def _word_counts(texts: list) -> list:
    """Terms and general forms of a batch with their counts, and the number of all words under null."""
    raw: Counter[bytes] = Counter()
    for text in texts:
        raw.update(_words(text))
    counts: Counter[int | None] = Counter()
    for word, n in raw.items():
        for term in (_term(word.decode()), _general_term(word.decode())):
            if term is not None:
                counts[term] += n
    counts[None] = sum(raw.values())
    return [list(counts), list(counts.values())]


class _Passing(dict):
    """Whether a word's term passes the filter, for every word met so far."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __missing__(self, word: bytes) -> bool:
        term = _term(word.decode())
        self[word] = passes = term is not None and bool(int(self.bits[term % FILTER]) >> (term >> 58 & 63) & 1)
        return passes


def _uses(terms: DataFrame, docs: DataFrame) -> DataFrame:
    """Every place in ``docs`` where one of ``terms`` (one column ``term``, distinct) stands.

    Columns: ``doc_id``, ``start``, ``end`` and ``removed``, true where the
    word's general form is one of ``terms`` too, or has none.  A filter of fixed
    size goes to the tasks.  The few other words that pass it are dropped by
    the join.
    """
    place = F.pmod("term", F.lit(FILTER)).alias("place")
    found = terms.groupBy(place).agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(term, 58) as int)))").alias("bits")).toPandas()
    bits = np.zeros(FILTER, np.int64)
    bits[found.place.to_numpy(np.int64)] = found.bits
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def work(doc_ids: list, texts: list) -> list:
        passing = _Passing(shared.value)
        out: list[tuple] = []
        for doc_id, text in zip(doc_ids, texts):
            if any(map(passing.__getitem__, set(_words(text)))):
                for m in _WORD.finditer(_blanked(text, find(text))):
                    if passing[m[0].encode()]:
                        out.append((doc_id, _term(m[0]), _general_term(m[0]), *m.span()))
        return list(zip(*out)) if out else [[]] * 5

    known = docs.filter("doc_id is not null")
    found = map_documents(known, ["doc_id", "text"], work, "doc_id long, term long, general long, start int, end int")
    forms = terms.select(F.col("term").alias("_form"))
    return found.join(terms, "term").join(forms, F.col("general") == F.col("_form"), "left").select(
        "doc_id", "start", "end", (F.col("general").isNull() | F.col("_form").isNotNull()).alias("removed")
    )


def revealing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs (``entity``, ``term``) over the disclosure threshold.

    ``near`` has one row per word near an entity.  Copies of one passage count
    once, so a document repeated a thousand times proves no more than one.  The
    part disclosed is log(p(entity, term) / (p(entity) p(term))) / -log p(entity).
    A term must also share ``LEAST_BITS`` with the entity and stand beside it
    more often than elsewhere, so one meeting says nothing about a word that
    others use.
    """
    together = near.groupBy("entity", "term", "passage").agg(F.count(F.lit(1)).alias("uses")).groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("both"), F.sum("uses").alias("uses")
    )
    mentions = near.select("entity", "passage").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("passages"))
    counts = map_documents(docs, ["text"], _word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    total = counts.filter("word is null").select(F.col("n").alias("total"))
    words = counts.filter("word is not null").toDF("term", "everywhere")
    elsewhere = F.greatest(F.col("everywhere") - F.col("uses"), F.lit(0))
    shared = F.log(F.col("both") * F.col("total") / (F.col("passages") * (F.col("both") + elsewhere)))
    return (
        together.join(mentions, "entity")
        .join(words, "term")
        .filter(elsewhere < F.col("both"))
        .join(F.broadcast(total))  # one row
        .filter(shared >= F.greatest(DISCLOSURE * F.log(F.col("total") / F.col("passages")), F.lit(LEAST_BITS * math.log(2))))
        .select("entity", "term")
    )


def _found(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans found by form for every row, and the places of revealing words in the documents that have some."""
    found = stored(
        map_documents(docs, ["doc_id", "text"], _located, f"doc_id long, spans {SPANS}, near {NEAR}"), "private-spans"
    )
    near = found.select(F.explode("near").alias("x")).select("x.*")
    revealing = stored(revealing_terms(docs, near).select("term").distinct(), "revealing-terms")
    terms = _uses(revealing, docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.struct("start", "end", F.lit("term").alias("kind"), "removed")).alias("_terms")
    )
    return found, terms


def private_spans(docs: DataFrame) -> DataFrame:
    """All spans to remove from every document: ``doc_id`` and ``spans`` (start, end, kind).

    Positions count code points, ends are exclusive, and spans are ordered by
    start, then kind.  Null texts are empty.  Rows that repeat a doc_id must
    repeat its text.  Rows without a doc_id get only the spans found by form.
    An empty table gives an empty result.
    """
    found, terms = _found(docs)
    def places(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    return found.join(terms, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", in_order(F.concat(places("spans"), F.coalesce(places("_terms"), F.array()))).alias("spans")
    )


def in_order(spans: Column) -> Column:
    """``spans`` by start, then by kind as listed in ``KINDS``."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("k"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def _without(text: str | None, terms: Sequence[dict] | None) -> str | None:
    """``text`` with personal data replaced by its kind, ``terms`` by their general forms or removed; the first of overlapping spans names them."""
    if not text:
        return text
    spans, forms = find(text), {}
    for t in terms if terms is not None else ():
        spans.append((t["start"], t["end"], t["kind"]))
        if not t["removed"]:
            forms[t["start"], t["end"], t["kind"]] = general(text[t["start"] : t["end"]])
    out, at = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))):
        if start >= at:
            out += [text[at:start], forms.get((start, end, kind)) or f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words replaced in ``text``; other columns stay.

    ``n_chars``, where present, follows the new text.  Only the revealing
    words travel to the documents; what is found by form is found again where
    the text is.  Every row stays one row, repeated or without a doc_id.
    """
    _, terms = _found(docs)

    @F.pandas_udf("string")
    def replace(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([_without(t, found) for t, found in zip(texts, terms)], dtype=object)

    text = replace(docs["text"], terms["_terms"])
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.join(terms, docs["doc_id"] == terms["_id"], "left").select(
        *[new[c].alias(c) if c in new else docs[c] for c in docs.columns]
    )
