"""A quality classifier trained from two views of each document.

One model sees only the text: its words, and what it looks like.  The other
sees only what is known about the page: its length, and how documents of its
language and of its source were labelled.  Both start from a bounded sample of
the labelled documents.  In every round each model labels all unlabelled
documents that it is sure of, and the other model learns from them.  At the end
both are calibrated on labels they were not trained on, and a third, tiny model
weighs the two calibrated views into one score.

Unlabelled documents stay where they are: tasks send only the sums that a
training step needs, whose size is fixed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import drop_rejected, map_documents, stored
from fleetlens.llm.quality_rules import measure

#: Labelled documents used for training, at most.
LABELLED = 20_000
#: Hashed words whose use in good and bad documents is counted.
WORDS = 2**18
ROUNDS = 3
#: Newton steps over the unlabelled documents in each round.
STEPS = 2
SURE = 0.97
#: A labelled document is described by the labels of the other folds, never by its own.
FOLDS = 4
#: The overall share of good labels counts as so many labels of every language and source.
PRIOR = 4.0
#: Least scale of the features of each view; odds that differ by less say nothing.
LEAST_SCALE = (1e-6, 0.2)

VIEWS = "doc_id long, lang string, source string, content array<float>, size double"


def hashed_words(text: str | None) -> np.ndarray:
    """Numbers of the distinct lower-cased words of a text."""
    found = set((text or "").lower().encode().split())
    return np.fromiter((zlib.crc32(w) % WORDS for w in found), np.int64, len(found))


def word_odds(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """For each fold, the log-odds of every hashed word to stand in a good document, by the labels of the other folds.

    ``sample`` (``_id``, ``quality``) holds at most ``LABELLED`` documents.
    """
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).withColumn("fold", _fold())

    def count(folds: list, kinds: list, texts: list) -> list:
        places = [(fold * 2 + kind) * WORDS + hashed_words(text) for fold, kind, text in zip(folds, kinds, texts)]
        used, n = np.unique(np.concatenate(places), return_counts=True)
        return [used, n]

    found = map_documents(labelled, ["fold", "quality", "text"], count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = np.zeros(FOLDS * 2 * WORDS)
    for place, n in found.toLocalIterator():
        counts[place] = n
    counts = counts.reshape(FOLDS, 2, WORDS)
    others = counts.sum(axis=0) - counts + 0.5
    shares = np.log(others / others.sum(axis=2, keepdims=True))
    return (shares[:, 1] - shares[:, 0]).astype(np.float32)


def content_view(text: str | None, odds: np.ndarray) -> list[float]:
    """What a text looks like (lengths, repetition, kinds of characters), and the mean odds of its words."""
    text = text or ""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeated, n_lines, n_upper = measure(text)
    words, chars = max(n_words, 1), max(word_chars, 1)
    marks = [text.count(c) / words for c in ".,!?|:;"]
    return [
        np.log1p(n_words),
        word_chars / words,
        n_symbols / words,
        n_dup_lines / max(n_lines, 1),
        n_repeated / words,
        n_upper / chars,
        np.log1p(n_words / max(n_lines, 1)),
        sum(map(text.count, "0123456789")) / chars,
        len(set(text.split())) / words,
        *marks,
        odds[hashed_words(text)].mean() if n_words else 0.0,
    ]


def _fold() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")


def _views(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """Both views of every document, but for what labels say about its language and source."""
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def work(doc_ids: list, langs: list, sources: list, folds: list, texts: list) -> list:
        content = [content_view(t, shared.value[fold]) for t, fold in zip(texts, folds)]
        return [doc_ids, langs, sources, content, [np.log1p(len(t or "")) for t in texts]]

    return map_documents(docs.withColumn("_fold", _fold()), ["doc_id", "lang", "source", "_fold", "text"], work, VIEWS)


def _odds(pool: DataFrame, name: str, good: float) -> DataFrame:
    """``pool`` with ``{name}_odds``: log-odds of a good label among the documents with the same ``name``.

    ``good`` is the overall share of good labels, which also stands for names
    without labels.
    """
    fold = _fold()
    # One count without each fold, then the count of all.
    counts = pool.filter("quality is not null").groupBy(F.col(name).alias("_name")).agg(
        *[
            F.array(*[F.count_if((fold != k) & (F.col("quality") == kind)) for k in range(FOLDS + 1)]).alias(f"_{kind}")
            for kind in (0, 1)
        ]
    )
    place = F.when(F.col("quality").isNotNull(), fold).otherwise(FOLDS)
    n_bad, n_good = (F.coalesce(F.get(F.col(f"_{kind}"), place), F.lit(0)) for kind in (0, 1))
    odds = F.log((n_good + PRIOR * good) / (n_bad + PRIOR * (1 - good)))
    return pool.join(counts, F.col(name).eqNullSafe(F.col("_name")), "left").select(*pool.columns, odds.alias(f"{name}_odds"))


def _known(labels: DataFrame) -> DataFrame:
    return labels.filter("quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").cast("int").alias("quality"))


def _described(views: DataFrame, known: DataFrame) -> DataFrame | None:
    """``doc_id``, both views and the label of every document; None without labels of both kinds."""
    pool = views.join(known, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    good = pool.agg(F.avg("quality")).first()[0]
    if good is None or not 0 < good < 1:
        return None
    for name in ("lang", "source"):
        pool = _odds(pool, name, good)
    page = F.array("size", F.col("size") * F.col("size") / 10, "lang_odds", "source_odds").cast("array<float>")
    return stored(pool.select("doc_id", "content", page.alias("page"), "quality"), "described-documents")


@dataclass
class Logistic:
    """A regularised logistic model over standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _expand(x: np.ndarray) -> np.ndarray:
        x = np.clip(x, -6, 6)
        return np.hstack([np.ones((len(x), 1)), x, x * x])

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, least_scale: float = 1e-6) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + least_scale
        model = cls(mean, scale, np.zeros(1 + 2 * x.shape[1]))
        for _ in range(25):
            model, size = model.step(*model.sums(x, y))
            if size < 1e-4:
                break
        return model

    def sums(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and curvature of the loss over rows ``x`` with labels ``y``; those of several parts add up."""
        full = self._expand((x - self.mean) / self.scale)
        p = 1 / (1 + np.exp(-np.clip(full @ self.weights, -30, 30)))
        return full.T @ (p - y), (full * (p * (1 - p))[:, None]).T @ full

    def step(self, slope: np.ndarray, curve: np.ndarray, penalty: float = 1.0) -> tuple[Logistic, float]:
        """The model after one Newton step, and the step's size."""
        move = np.linalg.solve(curve + penalty * np.eye(len(slope)), slope + penalty * self.weights)
        size = float(np.abs(move).max())
        return Logistic(self.mean, self.scale, self.weights - move * min(1.0, 5 / (size + 1e-9))), size

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._expand((x - self.mean) / self.scale) @ self.weights, -30, 30)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


@dataclass
class CoTrained:
    """Both views' models, what their logits are worth, and the model that combines them."""

    views: list[Logistic]
    calibrated: list[Logistic]
    combined: Logistic

    @classmethod
    def judged(cls, views: list[Logistic], labelled: list[np.ndarray], y: np.ndarray) -> CoTrained:
        """Calibrate and combine ``views`` on labelled rows that did not train them."""
        logits = [v.logit(x) for v, x in zip(views, labelled)]
        return cls(views, [Logistic.fit(z[:, None], y) for z in logits], Logistic.fit(np.column_stack(logits), y))

    def lessons(self, views: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each view, the rows that the other view is sure of, and their labels."""
        odds = [c.predict(v.logit(x)[:, None]) for v, c, x in zip(self.views, self.calibrated, views)]
        return [(np.flatnonzero((p > SURE) | (p < 1 - SURE)), p > 0.5) for p in reversed(odds)]

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality."""
        return self.combined.predict(np.column_stack([v.logit(x) for v, x in zip(self.views, views)]))


def _matrix(rows: list) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), -1)


def _sample(rows: DataFrame, size: int) -> pd.DataFrame:
    """Up to ``size`` rows, those whose id has the lowest hash."""
    # A little more than needed passes the filter, so no task sends its own ``size`` rows.
    part = min(1.0, (1.2 * size + 1000) / max(rows.count(), 1))
    low = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    return rows.filter(low < int(part * (1 << 30))).orderBy(low, "doc_id").limit(size).toPandas()


def _taught(pool: DataFrame, teacher: CoTrained, pupils: list[Logistic]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Slope, curvature and number of rows for each of ``pupils`` over all documents of ``pool`` that ``teacher`` is sure of."""
    shared = pool.sparkSession.sparkContext.broadcast((teacher, pupils))
    sizes = [len(p.weights) for p in pupils]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        teacher, pupils = shared.value
        total = np.zeros(sum(n + n * n + 1 for n in sizes))
        for batch in batches:
            views = [_matrix(column.to_pylist()) for column in batch.columns]
            if batch.num_rows:
                parts = []
                for pupil, x, (rows, labels) in zip(pupils, views, teacher.lessons(views)):
                    slope, curve = pupil.sums(x[rows], labels[rows].astype(float))
                    parts += [slope, curve.ravel(), [len(rows)]]
                total += np.concatenate(parts)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = pool.select("content", "page").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("place").value.to_numpy()
    out = []
    for n in sizes:
        part, found = found[: n + n * n + 1], found[n + n * n + 1 :]
        out.append((part[:n], part[n:-1].reshape(n, n), part[-1]))
    return out


def train(pool: DataFrame, rounds: int = ROUNDS) -> CoTrained | None:
    """Fit on a bounded sample of the labelled documents and all unlabelled ones; None if it lacks labels of a kind."""
    sample = _sample(pool.filter("quality is not null"), LABELLED)
    y = sample.quality.to_numpy(float)
    if len(np.unique(y)) < 2:
        return None
    labelled = [_matrix(sample[c].tolist()) for c in ("content", "page")]
    held = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[held])) < 2 or len(np.unique(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    judge = held if held.any() else ~held
    own = [x[~held] for x in labelled]

    def judged(views: list[Logistic]) -> CoTrained:
        return CoTrained.judged(views, [x[judge] for x in labelled], y[judge])

    model = judged([Logistic.fit(x, y[~held], least) for x, least in zip(own, LEAST_SCALE)])
    others = pool.filter("quality is null")
    if others.isEmpty():
        return model
    for _ in range(rounds):
        views = model.views
        for _ in range(STEPS):
            stepped = []
            for view, x, (slope, curve, n) in zip(views, own, _taught(others, model, views)):
                # All lessons together weigh no more than the real labels.
                weight = min(1.0, len(x) / max(n, 1.0))
                real = view.sums(x, y[~held])
                stepped.append(view.step(real[0] + weight * slope, real[1] + weight * curve)[0])
            views = stepped
        model = judged(views)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score`` and ``kept`` (score of ``least`` or more).

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).  Null texts are
    scored as empty ones.  Without labels of both kinds there is nothing to
    learn: scores are null and everything is kept.  Repeated rows are scored
    each; an empty table gives an empty result.
    """
    known = _known(labels)
    sample = known.join(docs.select("doc_id"), F.col("_id") == F.col("doc_id"), "left_semi").orderBy(F.xxhash64("_id"), "_id").limit(LABELLED)
    views = stored(_views(docs, word_odds(docs, sample)), "document-views")
    described = _described(views, known)
    model = None if described is None else train(described)
    if model is None:
        return views.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))

    @F.pandas_udf("double")
    def score(content: pd.Series, page: pd.Series) -> pd.Series:
        return pd.Series(model.score([_matrix(content.tolist()), _matrix(page.tolist())]) if len(content) else [], dtype=float)

    return described.select("doc_id", score("content", "page").alias("score")).withColumn("kept", F.col("score") >= least)


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; rows without a doc_id stay."""
    return drop_rejected(docs, quality_scores(docs, labels))
