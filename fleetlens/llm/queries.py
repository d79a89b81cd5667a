"""Jobs over the corpus tables: each reads its table under ``path`` and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import corpus_table, tokenizer_file
from fleetlens.llm.exact_dedup import exact_copies
from fleetlens.llm.license_scan import license_labels
from fleetlens.llm.masked_lm import score, train
from fleetlens.llm.near_dedup import near_copies
from fleetlens.llm.packing import pack
from fleetlens.llm.private_data import KINDS, private_spans
from fleetlens.llm.quality_classifier import quality_scores
from fleetlens.llm.quality_rules import judge
from fleetlens.llm.repeated_text import without_repeats
from fleetlens.llm.target_sampling import target_sample
from fleetlens.llm.word_bpe import encode_and_decode


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(corpus_table(spark, path, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    tokens = encode_and_decode(corpus_table(spark, path, "documents"), tokenizer_file("word_bpe_49k.json"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, path: str) -> DataFrame:
    """The document that stays for every document's text, and how many share it."""
    return exact_copies(corpus_table(spark, path, "documents"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Text measures and quality verdict of every document."""
    return judge(corpus_table(spark, path, "documents"))


def near_copy_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 % or more."""
    return near_copies(corpus_table(spark, path, "documents"), size=2)


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data of every document: counts per kind, the spans, and a digest of those found by form."""
    found = private_spans(corpus_table(spark, path, "documents"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(of, KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document from the two-view classifier."""
    return quality_scores(corpus_table(spark, path, "documents"), corpus_table(spark, path, "labels"))


def likelihoods(spark: SparkSession, path: str) -> DataFrame:
    """Score of every document from a masked language model trained on all of them."""
    docs = corpus_table(spark, path, "documents")
    return score(docs, train(docs))


def repeated_strings(spark: SparkSession, path: str) -> DataFrame:
    """What stays of every document when strings of 100 bytes that occur earlier are removed."""
    cut = without_repeats(corpus_table(spark, path, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licenses that every document names by phrase or notice, and where the phrases stand."""
    found = license_labels(corpus_table(spark, path, "documents"))
    at = F.col("base_places")
    return found.select(
        "doc_id",
        "n_words",
        F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        *[F.array_join(labels, ",").alias(labels) for labels in ("base_labels", "labels")],
        "score",
    )


def benchmark_like(spark: SparkSession, path: str) -> DataFrame:
    """The tenth of the documents drawn for sharing words with the benchmark texts."""
    return target_sample(corpus_table(spark, path, "documents"), corpus_table(spark, path, "benchmark"), longest=1)
