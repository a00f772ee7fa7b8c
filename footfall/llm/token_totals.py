"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is reduced to one row per group, with signs, and added to
a table of such rows; totals are their sums. A document that is withdrawn
counts with a minus, and a revised one counts as its old version withdrawn
and its new one added, so no document is ever counted again. A batch takes
effect once, however often it is committed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrow import text_slices
from footfall.llm.groups import join_groups
from footfall.llm.storage import Scratch
from footfall.llm.tokens import word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
CHANGES = "source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string"
COMMITS = "batch string, attempt string"


def counted(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens, text_hash`` of every row of ``docs``.

    ``tokenizer`` is the name of the tokenizer file, ``text_hash`` the
    SHA-256 of the text. Null texts count as empty, with 0 tokens.
    """
    version = os.path.basename(tokenizer_path).removesuffix(".json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch, texts in text_slices(batches):
            tokens = tokenizer.texts(texts)[1].astype(np.int64)
            columns = [batch.column(c) for c in ("doc_id", "source", "lang", "text_hash")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens)], names=["doc_id", "source", "lang", "text_hash", "tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), "source", "lang", F.sha2(text, 256).alias("text_hash"), text.alias("text"))
    found = rows.mapInArrow(count, "doc_id bigint, source string, lang string, text_hash string, tokens bigint")
    return found.withColumn("tokenizer", F.lit(version))


def changes(added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Signed rows for documents that are new and documents that go.

    Both have the columns of ``counted``. For revised documents, pass the new
    versions as ``added`` and the old ones as ``withdrawn``.
    """
    sides = [(df, sign) for df, sign in ((added, 1), (withdrawn, -1)) if df is not None]
    if not sides:
        raise ValueError("pass added or withdrawn documents")
    signed = [df.select(*GROUP, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens")) for df, sign in sides]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def commit(table: str, batch: str, signed: DataFrame) -> None:
    """Add a batch of changes to the table at path ``table``; nothing happens if it is there already.

    Each attempt writes its rows to a folder of its own and then a file with
    one row that names the batch. Rows count once that file is there, so an
    attempt that breaks off has no effect and can be repeated. If two writers
    commit one batch at the same time, one of them counts.
    """
    spark = signed.sparkSession
    if not committed(spark, table).where(F.col("batch") == batch).isEmpty():
        return
    attempt = f"a{uuid.uuid4().hex}"
    sums = signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{table}/changes/attempt={attempt}")
    confirm(spark, table, batch, attempt)


def confirm(spark: SparkSession, table: str, batch: str, attempt: str) -> None:
    """Let the rows that ``attempt`` has written count as the changes of ``batch``."""
    named = spark.range(1).select(F.lit(batch).alias("batch"))
    named.coalesce(1).write.parquet(f"{table}/commits/attempt={attempt}")


def committed(spark: SparkSession, table: str) -> DataFrame:
    """``batch, attempt`` of every committed batch."""
    if not exists(spark, f"{table}/commits"):
        return spark.createDataFrame([], COMMITS)
    found = spark.read.schema(COMMITS).parquet(f"{table}/commits")
    return found.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def totals(spark: SparkSession, table: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches.

    Groups whose documents have all gone are left out. Null sources and
    languages form groups of their own. Without a committed batch the result
    is empty.
    """
    batches = committed(spark, table)
    if exists(spark, f"{table}/changes"):
        rows = spark.read.schema(CHANGES).parquet(f"{table}/changes").join(batches, "attempt", "left_semi")
    else:
        rows = spark.createDataFrame([], CHANGES)
    sums = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0")


def exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def later_copies(documents: DataFrame, space: Scratch) -> DataFrame:
    """The rows of ``counted`` documents whose text a smaller ``doc_id`` has too."""
    first = documents.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
    first = space.keep(first, "first-copies")
    found = join_groups(documents, first, "text_hash", first.agg(F.sum("members")).first()[0] or 0)
    return found.where(F.col("doc_id") > F.col("first")).select(*documents.columns)
