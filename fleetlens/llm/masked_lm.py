"""Document scores from a masked language model over windows of words.

A small network reads the two words before and the two after a masked word and
predicts the word between them.  Common words lie in bands of about equal use
and have a place in their band; the network predicts the band, then the place,
and exact counts the word among the few that share a place.  Of all other words
it predicts that one of them stands here; which one, tells a table with the
exact count of every word, which grows with the corpus and is joined to the
words of the documents.  A document's score is the sum of the log-probabilities
of all its words, each seen from both sides.

Every word of every document is counted and trained on.  Each task trains its
own copy of the network on the documents it reads, and the copies are averaged
by the words they saw.  Only the averaged network and the counts of the common
words, both of fixed size, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

#: Words that the network itself predicts; the others are counted in a joined table.
COMMON = 2**17
BANDS = 32
PLACES = 32
#: Words are heard by hashed numbers, so that words of one place are still told apart as neighbours.
HEARD = 2048
EMBEDDED = 8
HIDDEN = 16
SIDES = (-2, -1, 1, 2)
_BATCH = 16_384


@dataclass
class Words:
    """The words of a batch of texts, A-Z in lower case, each different one hashed once."""

    distinct: np.ndarray  # 64-bit hashes
    code: np.ndarray  # for every word in order, its place in ``distinct``
    length: np.ndarray  # words of each text

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Words between white space; a null text has none."""
        parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        found = parts.flatten()
        # White space at an edge of a text leaves an empty part.
        filled = pc.greater(pc.binary_length(found), 0)
        before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
        ends = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))
        coded = found.filter(filled).dictionary_encode()
        each = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, each), np.uint64, len(each))
        return cls((hashes ^ np.uint64(2**63)).view(np.int64), coded.indices.to_numpy(), np.diff(before[ends]))


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case."""
    found = Words.of(pa.array([text], pa.string()))
    return found.distinct[found.code]


@dataclass
class Vocabulary:
    """Band, place and share of the common words; the last band stands for all others."""

    word: np.ndarray  # ascending, then one more entry for all others
    band: np.ndarray
    place: np.ndarray
    share: np.ndarray  # log-probability of the word among those of its place
    band_share: np.ndarray
    place_share: np.ndarray
    others: float  # how often words that are not common stand in the corpus

    @classmethod
    def from_counts(cls, word: np.ndarray, n: np.ndarray, others: float) -> Vocabulary:
        """Bands of about equal use, from the most common words down."""
        order = np.lexsort((word, -n))
        before = np.cumsum(n[order]) - n[order]
        band = np.minimum(before / max(n.sum(), 1) * BANDS, BANDS - 1).astype(np.int64)
        first = np.searchsorted(band, np.arange(BANDS))
        place = (np.arange(len(order)) - first[band]) % PLACES
        uses = np.bincount(band * PLACES + place, n[order], BANDS * PLACES)
        share = np.log(n[order] / uses[band * PLACES + place])
        by_band = uses.reshape(BANDS, PLACES)
        back = np.argsort(word[order])
        # One more entry stands for every word that is not common.
        return cls(
            np.append(word[order][back], np.int64(2**63 - 1)),
            *[np.append(x[back], other).astype(kind) for x, other, kind in ((band, BANDS, np.int16), (place, 0, np.int16), (share, 0, np.float32))],
            np.log(np.append(by_band.sum(1), others) + 0.5) - np.log(n.sum() + others + (BANDS + 1) / 2),
            np.log(by_band + 1e-3) - np.log(by_band.sum(1, keepdims=True) + PLACES * 1e-3),
            others,
        )

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Band, place and share of words."""
        at = np.searchsorted(self.word, found)
        at[self.word[at] != found] = len(self.word) - 1
        return self.band[at], self.place[at], self.share[at]


def _scores(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """One column of scores for each row of ``hidden``, less the column's largest."""
    scores = weights.T @ hidden.T
    scores += bias[:, None]
    scores -= scores.max(axis=0)
    return scores


def _chosen(scores: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log-probability of one choice in each column of ``scores``."""
    picked = scores[choice, np.arange(len(choice))]
    return picked - np.log(np.exp(scores, out=scores).sum(axis=0))


def _surprise(scores: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Probabilities in each column of ``scores``, less one for the word that stands there."""
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    scores[choice, np.arange(len(choice))] -= 1
    return scores


def _by_band(band: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts the words of each band together, and where each band's words then are."""
    order = np.argsort(band, kind="stable")
    edges = np.searchsorted(band[order], np.arange(BANDS + 1))
    return order, [(b, slice(edges[b], edges[b + 1])) for b in range(BANDS) if edges[b] < edges[b + 1]]


class Network:
    """Embeddings of heard words, a hidden layer, and the output layers of bands and places."""

    def __init__(self, parts: list[np.ndarray]) -> None:
        self.embedded, self.into, self.bias, self.band, self.band_bias, self.place, self.place_bias = self.parts = parts

    @classmethod
    def fresh(cls, vocabulary: Vocabulary) -> Network:
        """Small random weights; without context it predicts how common words are."""
        rng = np.random.default_rng(7)
        sizes = [(HEARD + 1, EMBEDDED), (len(SIDES) * EMBEDDED, HIDDEN), (HIDDEN,), (HIDDEN, BANDS + 1), (BANDS, HIDDEN, PLACES)]
        embedded, into, bias, band, place = (rng.normal(0, scale, size) for scale, size in zip((0.5, 0.2, 0, 0.1, 0.1), sizes))
        parts = [embedded, into, bias, band, vocabulary.band_share, place, vocabulary.place_share]
        return cls([x.astype(np.float32) for x in parts])

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts])

    def from_flat(self, values: np.ndarray) -> Network:
        """A network of this one's shape with other weights."""
        cuts = np.cumsum([x.size for x in self.parts])[:-1]
        return Network([v.reshape(x.shape).astype(np.float32) for v, x in zip(np.split(values, cuts), self.parts)])

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heard = self.embedded.take(around, axis=0).reshape(len(around), -1)
        return heard, np.tanh(heard @ self.into + self.bias)

    def likelihood(self, around: np.ndarray, band: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log-probability of each word's band and place, given the words heard around it."""
        order, bands = _by_band(band)
        place = place[order]
        _, hidden = self.hidden(around[order])
        value = _chosen(_scores(self.band, self.band_bias, hidden), band[order])
        for b, rows in bands:
            value[rows] += _chosen(_scores(self.place[b], self.place_bias[b], hidden[rows]), place[rows])
        back = np.empty_like(value)
        back[order] = value
        return back

    def learn(self, around: np.ndarray, band: np.ndarray, place: np.ndarray, past: list[np.ndarray], rate: float = 0.1) -> None:
        """One adaptive gradient step on a batch of words."""
        n = len(band)
        order, bands = _by_band(band)
        around, place = around[order], place[order]
        heard, hidden = self.hidden(around)
        off = _surprise(_scores(self.band, self.band_bias, hidden), band[order])
        back = off.T @ self.band.T
        places, place_biases = np.zeros_like(self.place), np.zeros_like(self.place_bias)
        for b, rows in bands:
            wrong = _surprise(_scores(self.place[b], self.place_bias[b], hidden[rows]), place[rows])
            places[b], place_biases[b] = (wrong @ hidden[rows]).T, wrong.sum(1)
            back[rows] += wrong.T @ self.place[b].T
        back *= 1 - hidden * hidden
        # Each heard word gets the sum over all places where it was heard.
        numbers = around.T.ravel().astype(np.int64)
        slope = (self.into @ back.T).reshape(len(SIDES), EMBEDDED, n)
        embedded = np.stack([np.bincount(numbers, slope[:, i].ravel(), HEARD + 1) for i in range(EMBEDDED)], axis=1)
        slopes = [embedded.astype(np.float32), heard.T @ back, back.sum(0), (off @ hidden).T, off.sum(1), places, place_biases]
        for weights, slope, seen in zip(self.parts, slopes, past):
            slope /= n
            seen += slope * slope
            weights -= rate * slope / np.sqrt(seen)


@dataclass
class MaskedModel:
    """The common words, the network, and the stored count of every word (``word``, ``n``)."""

    vocabulary: Vocabulary
    network: Network
    counts: DataFrame


def _windows(found: Words) -> np.ndarray:
    """Numbers of the words heard around every word of a batch; there is silence between texts."""
    gap, length = max(SIDES), found.length
    start = np.cumsum(length + gap) - length
    at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
    line = np.full(int((length + gap).sum()) + gap, HEARD, np.int16)
    line[at] = (found.distinct & (HEARD - 1)).astype(np.int16)[found.code]
    return line[at[:, None] + SIDES]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Words.of(batch.column(0))
        yield pa.RecordBatch.from_pydict({"word": found.distinct, "n": np.bincount(found.code, minlength=len(found.distinct))})


def _trained(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> Network:
    """The network after each task's training on its part of ``docs``, averaged by words trained on."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parts = shared.value
        own, seen = Network([x.copy() for x in parts]), 0
        past = [np.full_like(x, 0.01) for x in parts]
        for batch in batches:
            found = Words.of(batch.column(0))
            around = _windows(found)
            band, place, _ = (x[found.code] for x in vocabulary.look_up(found.distinct))
            # A fixed order that mixes texts, so a repeated task learns the same.
            mixed = np.random.default_rng(len(band)).permutation(len(band))
            for at in range(0, len(mixed), _BATCH):
                rows = mixed[at : at + _BATCH]
                own.learn(around[rows], band[rows], place[rows], past)
            seen += len(band)
        if seen:
            values = own.flat().astype(float) * seen
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(values) + 1), "value": np.append(values, float(seen))})

    sums = docs.select("text").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("place").value.to_numpy()
    return network.from_flat(found[:-1] / found[-1]) if len(found) else network


def common_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most ``COMMON``: all from some frequency on, found without sorting the words."""
    level = F.floor(F.log2("n") * 16)
    left, least = COMMON, None
    for at, n in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        if (left := left - n) < 0:
            break
        least = at
    return counts.filter(F.lit(False) if least is None else level >= least)


def train(docs: DataFrame) -> MaskedModel:
    """A model of all texts of ``docs`` (``text``)."""
    counts = docs.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    common = common_words(counts).toPandas()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n = common.n.to_numpy(float)
    vocabulary = Vocabulary.from_counts(common.word.to_numpy(np.int64), n, total - n.sum())
    return MaskedModel(vocabulary, _trained(docs, vocabulary, Network.fresh(vocabulary)), counts)


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Pseudo-likelihood of every document.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words)
    and ``per_word``.  A text without words, null included, has likelihood 0
    and no ``per_word``.  A word that the model never met counts as half a
    one.  Repeated rows are scored each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network.parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parts = shared.value
        network = Network(parts)
        for batch in batches:
            found = Words.of(batch.column(1))
            around = _windows(found)
            band, place, value = (x[found.code] for x in vocabulary.look_up(found.distinct))
            for at in range(0, len(band), _BATCH):
                rows = slice(at, at + _BATCH)
                value[rows] += network.likelihood(around[rows], band[rows], place[rows])
            text = np.repeat(np.arange(len(found.length)), found.length)
            other = band == BANDS
            ends = np.append(0, np.cumsum(np.bincount(text[other], minlength=len(found.length))))
            others = pa.ListArray.from_arrays(ends.astype(np.int32), found.distinct[found.code[other]])
            # Without any word the sums would be whole numbers.
            sums = np.bincount(text, value, len(found.length)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.length), pa.array(sums), others], names=["doc_id", "n_words", "value", "others"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, value double, others array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    uses = rows.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("uses"))
    share = F.log(F.coalesce("n", F.lit(0.5)) / F.lit(max(model.vocabulary.others, 1.0)))
    rare = uses.join(model.counts, "word", "left").groupBy("row").agg(F.sum(F.col("uses") * share).alias("rare"))
    total = F.col("value") + F.coalesce("rare", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )
