"""Prepare a training corpus from a table of documents.

`STAGES` are applied in turn; each takes the documents that the stage before
kept.  `run` writes what a stage returns to the shared scratch folder and reads
it again, so a lost executor costs no more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.llm.exact_dedup import drop_copies
from orchard.llm.language import keep_documents_in_a_language
from orchard.llm.mixing import write_out_mix
from orchard.llm.piece_codec import default_model, encode_texts
from orchard.llm.simhash import drop_near_duplicates
from orchard.session import stored
from orchard.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text is in no language."""
    return keep_documents_in_a_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the largest doc_id."""
    return drop_copies(docs, keep="max")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return write_out_mix(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix: (doc_id, ids)."""
    return encode_texts(docs, default_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix", mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
