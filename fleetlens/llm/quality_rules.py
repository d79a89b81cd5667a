"""Quality rules whose thresholds follow each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures are
kept per language and source and merged per language, so thresholds come from
all documents without sorting them.  A document fails when a measure lies far
above the middle half of its own group.  Two fixed base rules (too short, too
repetitive) hold everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_documents, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """A share that marks bad text when it lies far above its group's usual range.

    The threshold is the third quartile plus ``reach`` times the distance
    between the quartiles, or times ``least_spread`` where the group hardly
    varies.
    """

    name: str
    share: str
    least_spread: float
    reach: float = 4.0


RULES = (
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", 0.01),
    Rule("dup_lines", "n_dup_lines / greatest(n_lines, 1)", 0.05),
    Rule("repeats", "n_repeat_words / greatest(n_words, 1)", 0.05),
    Rule("capitals", "n_upper / greatest(word_chars, 1)", 0.04),
    Rule("word_length", "word_chars / greatest(n_words, 1)", 1.0),
)
#: With so many documents a group's own quartiles weigh as much as those of its whole language.
EVEN_GROUP = 200

MEASURES = (
    "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, n_lines long, n_upper long"
)


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of three words found twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # three numbers would overflow 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        twice[starts + shift] = True
    return int(twice.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """Counts of one text, in the order of ``MEASURES`` from ``n_words`` on."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text.encode().translate(None, _NOT_UPPER)),
    )


_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)


def measures(docs: DataFrame) -> DataFrame:
    """One row of counts per document (``doc_id``, ``text``, ``lang``, ``source``)."""
    return map_documents(
        docs,
        ["doc_id", "lang", "source", "text"],
        lambda ids, langs, sources, texts: [ids, langs, sources, *zip(*map(measure, texts))],
        MEASURES,
    )


def base_failed() -> Column:
    """The fixed rules: under 50 words, or over half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper limit of every rule per ``lang`` and ``source``, from mergeable sketches.

    The sketches leave out documents that fail the base rules.  Those of one
    language merge into the language's own.  Every limit blends the quartiles
    of both, and the group's weigh more the more documents it has, so no
    single document moves a limit by a jump.
    """
    groups = measured.filter(~base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.expr(r.share).cast("double")).alias(r.name) for r in RULES],
    )
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(r.name).alias(f"_{r.name}") for r in RULES]
    )
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))

    def limit(rule: Rule) -> Column:
        own = F.col("n") / (F.col("n") + EVEN_GROUP)

        def quartile(q: float) -> Column:
            group, language = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (rule.name, f"_{rule.name}"))
            return own * group + (1 - own) * language

        low, high = quartile(0.25), quartile(0.75)
        return high + rule.reach * F.greatest(high - low, F.lit(rule.least_spread))

    return both.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[limit(r).alias(f"max_{r.name}") for r in RULES]
    )


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    Columns: ``doc_id``, the counts, ``base_failed``, ``failed_rules`` (names
    of the group rules it breaks) and ``kept``.  A null text counts as
    without words and fails.  Null languages and sources form groups of their
    own; repeated rows are judged each; an empty table gives an empty result.
    """
    measured = stored(measures(docs), "text-measures")
    # Sketches are randomised, so the limits are stored once: repeated tasks and later actions judge alike.
    joined = measured.join(
        stored(thresholds(measured), "quality-limits"),
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    broken = F.filter(
        F.array(*[F.when(F.expr(r.share) > F.col(f"max_{r.name}"), F.lit(r.name)) for r in RULES]),
        lambda name: name.isNotNull(),
    )
    return joined.select(
        "doc_id",
        *[c for c in measured.columns if c not in ("doc_id", "lang", "source")],
        base_failed().alias("base_failed"),
        broken.alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
