"""Fixity audit of web archives by Merkle trees.

Every WARC record is hashed, then the ordered records of each range of
offsets, then ranges of ranges, up to one root per archive. Two replicas
with equal roots are equal. Where roots differ, only branches that differ
are followed down, and only the records of the ranges at their ends are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import Scratch

RANGE_BYTES = 1 << 18
FANOUT = 16
ARCHIVE_BYTES = 32 << 20


def warc_records(pages: DataFrame, captured: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Lay pages (``page_id, url, html``) out as WARC records in archives of about ``archive_bytes``.

    Returns ``archive, offset, record``: the record's bytes, and where they
    start in the archive. ``captured`` is the date that the records carry. A
    null ``html`` gives an empty body and a null ``url`` no target. Pages
    with equal ids get records of their own.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    name = F.sha2(F.concat_ws("|", F.col("page_id").cast("string"), "url"), 256)
    lines = [
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:sha256:"), name, F.lit(">")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    record = F.concat(F.encode(F.concat_ws("\r\n", *lines), "UTF-8"), end, body, end)
    size = pages.agg(F.sum(F.octet_length("html")).alias("n")).first()["n"] or 0
    archive = F.pmod(F.xxhash64("page_id", "url"), F.lit(size // archive_bytes + 1)).cast("int")
    laid = pages.select(archive.alias("archive"), "page_id", "url", record.alias("record"))
    length = F.octet_length("record").cast("bigint")
    before = Window.partitionBy("archive").orderBy("page_id", "url", F.sha2("record", 256))
    offset = F.sum(length).over(before.rowsBetween(Window.unboundedPreceding, 0)) - length
    return laid.select("archive", offset.alias("offset"), "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive, offset, hash`` of every record (``archive, offset, record``); a null record counts as empty."""
    return records.select("archive", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))


def _joined_hash(place: str) -> Column:
    """One hash over the places and hashes of a group, in order."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct(place, "hash"))), lambda x: F.concat_ws(":", x[place], x["hash"]))
    return F.sha2(F.array_join(parts, ","), 256)


def tree(hashes: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """``archive, level, node, hash``: level 0 covers ranges of offsets, each further one ``fanout`` nodes.

    A node's group is bounded by its range of bytes or by ``fanout``,
    whatever the size of the archive.
    """
    spans = hashes.groupBy("archive", F.floor(F.col("offset") / range_bytes).alias("node"))
    level = spans.agg(_joined_hash("offset").alias("hash"))
    whole = level.withColumn("level", F.lit(0))
    for i in range(1, levels):
        level = level.withColumn("above", F.floor(F.col("node") / fanout)).groupBy("archive", "above")
        level = level.agg(_joined_hash("node").alias("hash")).withColumnRenamed("above", "node")
        whole = whole.unionByName(level.withColumn("level", F.lit(i)))
    return whole


def _differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """``archive, place, here, there``: entries whose hashes differ or that one side lacks."""
    both = left.select("archive", place, F.col("hash").alias("here")).join(
        right.select("archive", place, F.col("hash").alias("there")), ["archive", place], "full"
    )
    return both.where(~F.col("here").eqNullSafe(F.col("there")))


def audit(
    original: DataFrame, replica: DataFrame, space: Scratch, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT
) -> DataFrame:
    """Locate the records in which a replica differs from the original.

    Both have ``archive, offset, record`` with no nulls in the first two.
    Returns ``archive, offset, fault``: ``changed``, ``missing`` (from the
    replica) or ``added`` (in the replica only). Equal replicas, empty ones
    included, give no rows.
    """
    sides = [space.keep(record_hashes(df), name) for df, name in ((original, "original"), (replica, "replica"))]
    last = max(df.agg(F.max("offset")).first()[0] or 0 for df in sides)
    levels, width = 1, range_bytes
    while width <= last:
        levels, width = levels + 1, width * fanout
    trees = [space.keep(tree(df, levels, range_bytes, fanout), f"tree-{i}") for i, df in enumerate(sides)]
    branches = None
    for level in reversed(range(levels)):
        nodes = [t.where(F.col("level") == level) for t in trees]
        if branches is not None:
            above = branches.select("archive", F.col("node").alias("_above"))
            nodes = [
                n.withColumn("_above", F.floor(F.col("node") / fanout)).join(above, ["archive", "_above"], "left_semi")
                for n in nodes
            ]
        branches = _differing(*nodes, "node")
    ends = branches.select("archive", F.col("node").alias("_range"))
    records = [
        s.withColumn("_range", F.floor(F.col("offset") / range_bytes)).join(ends, ["archive", "_range"], "left_semi")
        for s in sides
    ]
    fault = F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "added").otherwise("changed")
    return _differing(*records, "offset").select("archive", "offset", fault.alias("fault"))
