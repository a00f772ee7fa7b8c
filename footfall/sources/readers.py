"""Scans with fixed schemas.

Every reader passes an explicit schema, so no pass is spent on inference and
Parquet scans prune to the columns a query uses. JSON numbers may arrive
quoted or bare: reading them into string fields accepts both, and the typed
columns are parsed afterwards with ``whole_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall import schemas
from footfall.functions.parse import whole_number

# Strict JSON: no single quotes, no NaN or Infinity, no leading zeros.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def read_probes(spark: SparkSession, path) -> DataFrame:
    """Read JSON-lines probe records with the all-string probe schema.

    Lines that are not one JSON object give rows of nulls, which
    ``clean_probes`` drops; blank lines are skipped.
    """
    lines = spark.read.text(path).toDF("line").where(F.trim(F.col("line"), F.lit(" \t\r\n")) != "")
    return parse_upload_lines(lines).select(
        *[F.when(F.col("is_object"), F.col(f.name)).alias(f.name) for f in schemas.RAW_PROBES.fields]
    )


def read_probe_log(spark: SparkSession, path) -> DataFrame:
    """Read the collection server's stored probe log (Parquet, all-string fields)."""
    return spark.read.schema(schemas.PROBE_LOG).parquet(path)


def read_upload_lines(spark: SparkSession, path) -> DataFrame:
    """Read uploaded text lines (Parquet: line_id, file, line)."""
    return spark.read.schema(schemas.UPLOAD_LINES).parquet(path)


def read_visit_log(spark: SparkSession, path) -> DataFrame:
    """Read a stored visit table (Parquet) with all four fields as text."""
    return spark.read.schema(schemas.RAW_VISITS).parquet(path)


def typed_visits(raw: DataFrame) -> DataFrame:
    """Parse the three numbers of raw visit rows; unparsable values become null.

    One row per input row: repeated rows and bad values are kept.
    """
    return raw.select(
        F.col("mac"),
        whole_number("in_time").alias("in_time"),
        whole_number("out_time").alias("out_time"),
        whole_number("stay_time").alias("stay_time"),
    )


def read_visits(spark: SparkSession, path, fmt: str = "json") -> DataFrame:
    """Read a visit file with typed numbers, accepting quoted or bare values.

    ``fmt`` is ``"json"`` for JSON lines (as the extraction job writes them)
    or ``"parquet"`` for a stored table of strings.
    """
    if fmt == "json":
        raw = spark.read.schema(schemas.RAW_VISITS).options(**JSON_READ_OPTIONS).json(path)
    elif fmt == "parquet":
        raw = read_visit_log(spark, path)
    else:
        raise ValueError(f"unsupported visit format: {fmt}")
    return typed_visits(raw)


def read_flow(spark: SparkSession, path, fmt: str = "json") -> DataFrame:
    """Read a ``time, num`` flow series: JSON lines, or with ``"parquet"`` a stored table of strings.

    Unparsable values become null.
    """
    if fmt == "json":
        raw = spark.read.schema(schemas.RAW_FLOW).options(**JSON_READ_OPTIONS).json(path)
    elif fmt == "parquet":
        raw = spark.read.schema(schemas.RAW_FLOW).parquet(path)
    else:
        raise ValueError(f"unsupported flow format: {fmt}")
    return raw.select(whole_number("time").alias("time"), whole_number("num").alias("num"))


def read_probe_sites(spark: SparkSession, path) -> DataFrame:
    """Read where each probe hangs (Parquet: tanzhen_id, zone)."""
    return spark.read.schema(schemas.PROBE_SITES).parquet(path)


_UPLOAD_RECORD = StructType(
    [StructField("record", schemas.RAW_PROBES), StructField("_bad_record", StringType())]
)


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Parse each uploaded line as a JSON probe record with all-string fields.

    Adds ``is_object`` (the line, without surrounding white space, is one
    JSON object and nothing else), ``mac_is_text`` (``mac`` is a JSON string)
    and the five probe fields: a JSON string gives its value, a bare number
    its JSON text, a missing field or JSON null gives null. Extra fields are
    ignored.
    """
    opts = dict(JSON_READ_OPTIONS, columnNameOfCorruptRecord="_bad_record")
    trimmed = F.trim(F.col("line"), F.lit(" \t\r\n"))
    # The parser ignores what follows a complete value. Inside an object,
    # only a comma or a brace may follow the line; inside an array, a comma
    # would start a second element.
    rec = F.from_json(F.concat(F.lit('{"record":'), trimmed, F.lit("}")), _UPLOAD_RECORD, opts)
    alone = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1
    shaped = trimmed.startswith("{") & trimmed.endswith("}") & alone
    mac_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(trimmed), "$.mac", "variant"))
    # Parse once per line: the one-element explode keeps later filters on
    # the parsed fields above the parse instead of repeating it below them.
    parsed = lines.select(
        "*",
        shaped.alias("_shaped"),
        F.coalesce(mac_type == "STRING", F.lit(True)).alias("mac_is_text"),
        F.explode(F.array(rec)).alias("_rec"),
    )
    valid = F.col("_rec.record").isNotNull() & F.col("_rec._bad_record").isNull()
    return parsed.select(
        *lines.columns,
        (valid & F.coalesce("_shaped", F.lit(False))).alias("is_object"),
        "mac_is_text",
        *[F.col(f"_rec.record.{f.name}").alias(f.name) for f in schemas.RAW_PROBES.fields],
    )
