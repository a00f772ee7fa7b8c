"""Each operator applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    language,
    line_quality,
    mixing,
    neighbours,
    packing,
    personal_data,
    ranked_search,
    repeats,
    secret_scan,
    simhash,
    token_totals,
)
from footfall.llm.storage import scratch
from footfall.plans.session import new_folder

WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sequences of at most 2048 tokens, with a checksum of each one's ids."""
    pieces = packing.binary_pieces(table(spark, folder, "documents"), tokenizer_path())
    digest = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.as_sequences(digest)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near-duplicates."""
    with scratch(spark) as space:
        groups = simhash.near_duplicates(table(spark, folder, "documents"), space)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 5, 2, 1 in turn."""
    with scratch(spark) as space:
        plan = mixing.mix(table(spark, folder, "documents"), space)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.orderBy("finish").select("doc_id", "size", "source_size", "target", taken)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether its share of content lines keeps it."""
    docs = table(spark, folder, "documents")
    labeller = line_quality.train(docs, table(spark, folder, "labels"))
    return line_quality.judge(docs, labeller)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds what looks like a password, key or token."""
    found = secret_scan.scan(table(spark, folder, "documents").select("doc_id", "text"))
    general = [rule.kind for rule in secret_scan.RULES[:3]]
    base = F.filter("secrets", lambda s: s["kind"].isin(general))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in general],
        F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
        secret_scan.written(F.col("secrets")).alias("spans"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that start earlier too are removed."""
    left = repeats.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    with scratch(spark) as space:
        return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, space)


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, after those whose text occurs before have been withdrawn."""
    ledger = new_folder(spark, "token-totals")
    with scratch(spark) as space:
        documents = space.keep(token_totals.counted(table(spark, folder, "documents"), tokenizer_path()), "counted")
        token_totals.commit(ledger, "load", token_totals.changes(added=documents))
        copies = token_totals.later_copies(documents, space)
        token_totals.commit(ledger, "copies", token_totals.changes(withdrawn=copies))
        space.drop("counted", "first-copies")
    return token_totals.totals(spark, ledger)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, by its form or by its context."""
    with scratch(spark) as space:
        found = personal_data.scan(table(spark, folder, "documents"), space)
    seeds = F.filter("spans", lambda s: s["order"] < len(personal_data.KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(secret_scan.written(seeds), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    with scratch(spark) as space:
        return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), space)
