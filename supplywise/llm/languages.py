"""The language of a text, from several kinds of evidence.

The likelihood of the text's letter triples is combined, by Bayes' rule, with
the language that the markup or record declares and with a prior for the
host.  Host priors lean on those of the address suffix, and these on the
whole corpus, as far as a host or suffix has few texts of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import free_name, let, python_ready, settle
from supplywise.llm.url_rules import split_url
from supplywise.sources.erp import table_path

# Different labelled texts that train the letter model, at most about this many per language, chosen by a hash of their text.
TRAIN_TEXTS = 1_000
BUCKETS = 1 << 16
# Triples of one text depend on each other: no text counts for more than this many independent ones.
EVIDENCE = 60.0
# How often a declared language is right.
DECLARED_RIGHT = 0.9
# Texts' worth of the wider prior in a host's or suffix's own.
PRIOR_WEIGHT = 20.0
# The share of texts in no known language.
UNKNOWN_SHARE = 0.01
UNKNOWN = "und"


def _triples(text: str) -> np.ndarray:
    """Hashed runs of three bytes of the lower-cased text, with a space at both ends."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    runs = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities of triples per language, from columns language and text.

    Every labelled language is trained, however rare it is.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for text in rows["text"]:
            totals += np.bincount(_triples(text), minlength=BUCKETS)
        return pd.DataFrame({"language": [rows["language"].iloc[0]], "counts": [totals.tobytes()]})

    python_ready(labelled.sparkSession)
    usable = labelled.where("language <> '' and trim(text) <> ''")
    sizes = usable.groupBy("language").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    drawn = F.pmod(F.xxhash64("text"), F.greatest("texts", F.lit(1))) < TRAIN_TEXTS
    chosen = usable.join(F.broadcast(sizes), "language").where(drawn).select("language", "text").distinct()  # one row per language
    found = sorted(chosen.groupBy("language").applyInPandas(count, "language string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, dtype=np.int64) for r in found], dtype=float).reshape(len(found), BUCKETS)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Triples that training has not met count as evenly spread.
    return [r.language for r in found], np.log(0.9 * shares + 0.1 / BUCKETS).T.astype(np.float32)


def _text_scores(table: np.ndarray) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """Log likelihoods per language, then that of no known language; empty for texts without letters."""

    def score(text: str | None) -> list[float]:
        if not text or not any(map(str.isalpha, text)):
            return []
        runs = _triples(text)
        mean = np.append(table[runs].mean(axis=0, dtype=float), -np.log(BUCKETS))
        return (mean * (EVIDENCE * len(runs) / (EVIDENCE + len(runs)))).tolist()

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(score)

    return scores


def _priors(best: DataFrame, languages: int) -> DataFrame:
    """Smoothed shares of each language per host, from columns host, suffix and the text's best language."""
    counts = settle(best.groupBy("host", "suffix", "best").count())
    own = F.array(*[F.sum(F.when(F.col("best") == k, F.col("count")).otherwise(0)) for k in range(languages)])

    def smooth(wider: Column) -> Column:
        total = F.aggregate("own", F.lit(0).cast("long"), lambda s, n: s + n)
        return F.zip_with("own", wider, lambda n, w: (n + PRIOR_WEIGHT * w) / (total + PRIOR_WEIGHT))

    even = F.array(*[F.lit(1.0 / languages)] * languages)
    corpus = counts.agg(own.alias("own")).select(smooth(even)).first()[0] if not counts.isEmpty() else [1.0 / languages] * languages
    corpus_prior = F.array(*[F.lit(p) for p in corpus])
    suffixes = counts.groupBy("suffix").agg(own.alias("own")).select("suffix", smooth(corpus_prior).alias("suffix_prior"))
    hosts = counts.groupBy("host", "suffix").agg(own.alias("own")).join(suffixes, "suffix")
    return settle(hosts.select("host", "suffix", smooth(F.col("suffix_prior")).alias("prior")))


def identify_languages(
    docs: DataFrame, trained: tuple[list[str], np.ndarray], out: str,
    text: Column, declared: Column, host: Column, suffix: Column,
) -> DataFrame:
    """Add the struct ``out``: language, confidence and kept.

    ``declared``, ``host`` and ``suffix`` may be null.  A text without letters
    (null and empty ones too), or one more likely in no known language, is
    ``UNKNOWN`` and not kept.  If training had no labelled text, nothing can
    be told: all texts are unknown and kept.
    """
    languages, table = trained
    if not languages:
        return docs.withColumn(out, F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(True).alias("kept")))
    python_ready(docs.sparkSession)
    scores = F.pandas_udf(_text_scores(table), "array<double>")
    evidence = F.struct(
        scores(text).alias("scores"), F.regexp_extract(F.lower(declared), "^[a-z]+", 0).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"))
    scored = docs.withColumn(out, evidence)
    known = F.slice(f"{out}.scores", 1, len(languages))
    best = scored.where(F.size(f"{out}.scores") > 0).select(f"{out}.host", f"{out}.suffix", (F.array_position(known, F.array_max(known)) - 1).alias("best"))
    prior = free_name(docs, out + "_prior")
    priors = _priors(best, len(languages)).select(F.struct("host", "suffix", "prior").alias(prior))
    same = (F.col(f"{out}.host") == F.col(f"{prior}.host")) & (F.col(f"{out}.suffix") == F.col(f"{prior}.suffix"))
    names = F.array(*[F.lit(n) for n in [*languages, UNKNOWN]])
    told = F.col(f"{out}.declared")
    wrong = (1 - DECLARED_RIGHT) / max(len(languages) - 1, 1)

    def weigh(score: Column, k: Column) -> Column:
        # Declarations of languages that the model does not know tell nothing.
        says = F.when(~F.array_contains(names, F.coalesce(told, F.lit(""))), 1.0).when(told == names[k], DECLARED_RIGHT).otherwise(wrong)
        share = F.when(k == len(languages), UNKNOWN_SHARE).otherwise((1 - UNKNOWN_SHARE) * F.get(F.col(f"{prior}.prior"), k))
        return score + F.log(says) + F.log(share)

    def decide(weights: Column) -> Column:
        top = F.array_max(weights)
        language = F.coalesce(F.get(names, (F.array_position(weights, top) - 1).cast("int")), F.lit(UNKNOWN))
        total = F.aggregate(weights, F.lit(0.0), lambda s, w: s + F.exp(w - top))
        confidence = F.when(F.size(weights) > 0, 1 / total).otherwise(0.0)
        return F.struct(language.alias("language"), confidence.alias("confidence"), (language != UNKNOWN).alias("kept"))

    return scored.join(priors, same, "left").withColumn(out, let(F.transform(f"{out}.scores", weigh), decide)).drop(prior)


def document_evidence(docs: DataFrame, out: str) -> DataFrame:
    """Languages of documents: ``lang`` is what they declare, ``source`` stands for the host."""
    trained = train(docs.select(F.regexp_extract(F.lower("lang"), "^[a-z]+", 0).alias("language"), "text"))
    none = F.lit(None).cast("string")
    return identify_languages(docs, trained, out, F.col("text"), F.col("lang"), F.col("source"), none)


def page_evidence(pages: DataFrame, trained: tuple[list[str], np.ndarray], out: str, text: Column) -> DataFrame:
    """Languages of web pages with url and html, from their text, markup language, host and address suffix."""
    host = split_url(F.col("url"))[0]
    markup = F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    return identify_languages(pages, trained, out, text, markup, host, F.regexp_extract(host, r"\.([^.:]+)(?::\d*)?$", 1))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the labelled rows have."""
    out = free_name(docs, "found")
    return document_evidence(docs, out).where(f"{out}.kept").select(docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every row of ``documents``, and whether the row is kept for training."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang", "source")
    return document_evidence(docs, "found").select("doc_id", F.col("lang").alias("declared"), "found.*")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every row of ``pages``, from text, markup, host and address; ``documents`` are the labelled texts."""
    docs = spark.read.parquet(table_path(root, "documents"))
    trained = train(docs.select(F.regexp_extract(F.lower("lang"), "^[a-z]+", 0).alias("language"), "text"))
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return page_evidence(pages, trained, "found", plain).select("page_id", "found.*")
