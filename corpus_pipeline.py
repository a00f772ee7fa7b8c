"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``, whatever further ones it has. Null
and empty texts are dropped by the first stage. Repeated rows are one group of
near-duplicates and all stay if they share the smallest id; ties elsewhere are
settled as the operators say. An empty table stays empty. ``run`` writes what
each stage returns as Parquet to the shared work folder and hands it to the
next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import language, mixing, packing, secret_scan, simhash
from footfall.llm.queries import table, tokenizer_path
from footfall.llm.storage import scratch


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the labelled ones."""
    found = language.identify(docs.select("text", F.struct("*").alias("doc")), language.fit(docs))
    return found.where(~F.col("rejected")).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    with scratch(spark) as space:
        groups = simhash.near_duplicates(docs, space)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_id"]), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a marker."""
    name = "secrets"
    while name in docs.columns:
        name += "_found"
    found = secret_scan.scan(docs, name=name)
    text = secret_scan.redacted(F.col("text"), F.col(name))
    return found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target, some of them more than once."""
    with scratch(spark) as space:
        return mixing.mixed_documents(docs, mixing.mix(docs, space))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of power-of-two lengths."""
    return packing.as_sequences(packing.binary_pieces(docs, tokenizer_path()))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    with scratch(spark) as space:
        before = None
        for name, stage in STAGES:
            docs = space.keep(stage(spark, docs, sf_dir), name)
            if before:
                space.drop(before)
            before = name
    return docs
