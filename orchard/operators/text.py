"""Text operators: tokens, term counts, top terms, TF-IDF and naive Bayes.

Documents are rows keyed by id columns.  Terms are exploded into
(doc, term, n) rows and every statistic is a grouped aggregation or an
equi-join on the term, so work spreads by document and by term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.operators.relational import small_side
from orchard.session import stored

# Two or more Unicode letters, digits or underscores: accented words stay whole.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
#: Documents, and labels, that are scored together, and labels whose words are spread out in memory at a time.
BLOCK, LABELS_SPREAD = 2048, 256


def english_stop_words() -> list[str]:
    """Spark's standard English stop list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(df: DataFrame, text: str, out: str = "tokens", stop_words: Sequence[str] | None = None) -> DataFrame:
    """Lower-case word tokens in text order, less stop words (a JVM-side set lookup)."""
    raw = df.withColumn("_raw_tokens", F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0))
    words = english_stop_words() if stop_words is None else list(stop_words)
    remover = StopWordsRemover(inputCol="_raw_tokens", outputCol=out, stopWords=words, caseSensitive=False)
    return remover.transform(raw).drop("_raw_tokens")


def term_counts(df: DataFrame, ids: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """(ids..., term, n): occurrences of each distinct term per document."""
    return (
        df.select(*ids, F.explode(tokens).alias("term"))
        .groupBy(*ids, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_terms(counts: DataFrame, label: str, k: int = 100) -> DataFrame:
    """The k most frequent terms per label; ties broken by term ascending."""
    per = counts.groupBy(label, "term").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(label).orderBy(F.col("n").desc(), F.col("term").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(label, F.col("rank").cast("int").alias("rank"), "term", F.col("n").cast("long").alias("n"))
    )


def idf_table(counts: DataFrame, ids: Sequence[str], n_docs) -> DataFrame:
    """(term, idf) with idf = ln((1 + N) / (1 + df)) + 1; ``n_docs`` is a 1-row frame with column N."""
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return dfreq.crossJoin(F.broadcast(n_docs)).select(
        "term", (F.log((F.lit(1.0) + F.col("N")) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)).alias("idf")
    )


def tfidf(counts: DataFrame, ids: Sequence[str], idf: DataFrame) -> DataFrame:
    """(ids..., term, weight): n·idf scaled to unit length per document; unknown terms dropped."""
    raw = counts.join(small_side(idf), "term", "inner").withColumn("_raw", F.col("n") * F.col("idf"))
    doc = Window.partitionBy(*ids)
    return raw.withColumn("weight", F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(doc))).select(
        *ids, "term", "weight"
    )


def naive_bayes_fit(
    weights: DataFrame, docs: DataFrame, label: str, alpha: float = 1.0, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Multinomial naive Bayes: (label, term, log_prob, log_prior) for every label × vocabulary term.

    log_prob = ln((w + α) / (W + α·V)); log_prior = ln(documents of the label / all documents).
    ``docs`` holds one row per document with its label.
    """
    vocab = (vocabulary if vocabulary is not None else weights.select("term")).distinct()
    V = vocab.agg(F.count(F.lit(1)).alias("_vocab"))
    w_ct = weights.groupBy(label, "term").agg(F.sum("weight").alias("_wct"))
    W_c = weights.groupBy(label).agg(F.sum("weight").alias("_wtot"))
    priors = docs.groupBy(label).agg(F.count(F.lit(1)).alias("_nc")).crossJoin(
        F.broadcast(docs.agg(F.count(F.lit(1)).alias("_n")))
    )
    labels = small_side(
        priors.join(W_c, label, "left").crossJoin(F.broadcast(V)).select(
            label, F.coalesce("_wtot", F.lit(0.0)).alias("_wtot"), "_vocab",
            F.log(F.col("_nc") / F.col("_n")).alias("log_prior"),
        )
    )
    grid = vocab.crossJoin(labels)
    return grid.join(w_ct, [label, "term"], "left").select(
        label, "term",
        F.log((F.coalesce("_wct", F.lit(0.0)) + F.lit(alpha)) / (F.col("_wtot") + F.lit(alpha) * F.col("_vocab"))).alias("log_prob"),
        "log_prior",
    )


class SparseBayes(NamedTuple):
    """Multinomial naive Bayes as what differs from an unseen word: no row for words that a label never uses."""

    labels: DataFrame  # label, start: its log prior, slope: what a word that it doesn't use adds per unit of weight
    gains: DataFrame  # label, term, gain: what a word that it uses adds beyond that


def sparse_bayes_fit(weights: DataFrame, docs: DataFrame, label: str, n_terms: int, alpha: float = 1.0) -> SparseBayes:
    """The model of `naive_bayes_fit` over a vocabulary of `n_terms`, in rows that grow with the words in use."""
    used = weights.groupBy(label, "term").agg(F.sum("weight").alias("w"))
    total, n = weights.groupBy(label).agg(F.sum("weight").alias("w")), docs.count()
    labels = docs.groupBy(label).count().join(total, label, "left").select(
        label, F.log(F.col("count") / n).alias("start"), (math.log(alpha) - F.log(F.coalesce("w", F.lit(0.0)) + alpha * n_terms)).alias("slope")
    )
    return SparseBayes(labels, used.select(label, "term", (F.log(F.col("w") + alpha) - math.log(alpha)).alias("gain")))


def _least_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each document of a block the label of the other block with the least cost, the alphabetically first of equals."""
    for batch in batches:
        for r in batch.itertuples():
            docs, doc = np.unique(r.doc, return_inverse=True)
            words, word = np.unique(r.word, return_inverse=True)
            by_doc = np.argsort(doc, kind="stable")
            word, weight, ends = word[by_doc], r.weight[by_doc], np.cumsum(np.bincount(doc))
            starts = ends - np.bincount(doc)
            total = np.add.reduceat(weight, starts)
            order = sorted(range(len(r.name)), key=lambda k: (r.name[k] is not None, r.name[k]))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            by_number = np.argsort(r.number)
            at = np.minimum(np.searchsorted(words, r.term), len(words) - 1)
            known = words[at] == r.term
            at, gain = at[known], r.gain[known]
            of = rank[by_number[np.searchsorted(r.number, r.of[known], sorter=by_number)]]
            least, best = np.full(len(docs), np.inf), np.zeros(len(docs), np.int64)
            for low in range(0, len(order), LABELS_SPREAD):
                some = order[low : low + LABELS_SPREAD]
                here = (of >= low) & (of < low + LABELS_SPREAD)
                gains = np.zeros((len(words), len(some)))
                gains[at[here], of[here] - low] = gain[here]
                scores = r.start[some] + r.slope[some] * total[:, None]
                for k, (a, b) in enumerate(zip(starts, ends, strict=True)):
                    scores[k] += weight[a:b] @ gains[word[a:b]]
                costs = np.round(-scores, 9)  # sums of equal numbers may differ in their last digits
                first = costs.argmin(axis=1)
                cost = costs[np.arange(len(docs)), first]
                best, least = np.where(cost < least, np.asarray(some)[first], best), np.minimum(cost, least)
            yield pd.DataFrame({"doc": docs, "cost": least, "name": [r.name[k] for k in best]})


def _in_blocks(rows: DataFrame, number: str, blocks: int) -> DataFrame:
    """One row per block of numbers, with an array for each column."""
    block = F.pmod(F.xxhash64(number), F.lit(blocks)).alias("block")
    packed = rows.groupBy(block).agg(F.collect_list(F.struct(*rows.columns)).alias("_all"))
    return packed.select("block", *[F.col("_all")[c].alias(c) for c in rows.columns])


def sparse_bayes_predict(weights: DataFrame, docs: DataFrame, model: SparseBayes, ids: Sequence[str], label: str) -> DataFrame:
    """Most likely label per document of `docs`; ties go to the alphabetically first.

    Every document is scored for every label, a block of documents against a
    block of labels at a time, so no row is made for a document and a label that
    share a word.  Documents without known words get the most frequent label.
    """
    texts = stored(docs.select(*ids).distinct().withColumn("doc", F.monotonically_increasing_id()), "numbered-texts")
    labels = stored(model.labels.select(F.col(label).alias("name"), "start", "slope", F.monotonically_increasing_id().alias("number")), "numbered-labels")
    words = texts.join(weights, [*ids], "left").select("doc", F.xxhash64("term").alias("word"), F.coalesce("weight", F.lit(0.0)).alias("weight"))
    gains = labels.join(model.gains, F.col("name") == F.col(label), "left").select(
        F.col("number").alias("of"), F.xxhash64("term").alias("term"), F.coalesce("gain", F.lit(0.0)).alias("gain")
    )
    n_texts, n_labels = (math.ceil(max(1, numbered.count()) / BLOCK) for numbered in (texts, labels))
    sides = _in_blocks(labels, "number", n_labels).join(_in_blocks(gains, "of", n_labels), "block").repartition(n_labels, "block").drop("block")
    pairs = _in_blocks(words, "doc", n_texts).repartition(n_texts, "block").drop("block").join(sides.hint("shuffle_replicate_nl"))
    found = pairs.mapInPandas(_least_costs, T.StructType([T.StructField("doc", T.LongType()), T.StructField("cost", T.DoubleType()), T.StructField("name", labels.schema["name"].dataType)]))
    best = found.groupBy("doc").agg(F.min(F.struct("cost", "name"))["name"].alias(f"predicted_{label}"))
    return texts.join(best, "doc").drop("doc")
