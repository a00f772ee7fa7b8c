"""Fixed schemas of every table the package reads or writes.

Column names and their order are the public surface of the reports, so each
operator that produces one of these tables selects exactly these columns.
"""

from pyspark.sql import types as T

# Probe records as the probes upload them: every value is text.
RAW_PROBES = T.StructType(
    [
        T.StructField("tanzhen_id", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("rssi", T.StringType()),
        T.StructField("range", T.StringType()),
    ]
)

# The collection server's stored probe log: the raw record plus arrival time.
PROBE_LOG = T.StructType(RAW_PROBES.fields + [T.StructField("received_at", T.TimestampType())])

# Probes after cleaning.
PROBES = T.StructType(
    [
        T.StructField("tanzhen_id", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField("range", T.IntegerType()),
    ]
)

# Uploaded text lines, one JSON record each when well formed.
UPLOAD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Visit records as written to disk: numbers may be quoted or bare.
RAW_VISITS = T.StructType(
    [
        T.StructField("mac", T.StringType()),
        T.StructField("in_time", T.StringType()),
        T.StructField("out_time", T.StringType()),
        T.StructField("stay_time", T.StringType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("mac", T.StringType()),
        T.StructField("in_time", T.LongType()),
        T.StructField("out_time", T.LongType()),
        T.StructField("stay_time", T.LongType()),
    ]
)

RAW_FLOW = T.StructType([T.StructField("time", T.StringType()), T.StructField("num", T.StringType())])

# Where each probe hangs.
PROBE_SITES = T.StructType([T.StructField("tanzhen_id", T.StringType()), T.StructField("zone", T.StringType())])

# Visits after an update, with the number of stored visits that a new or changed one replaces.
UPDATED_VISITS = T.StructType(VISITS.fields + [T.StructField("replaced_num", T.LongType())])

# A count per time bucket: people flow, entries, departures.
SERIES = T.StructType([T.StructField("time", T.LongType()), T.StructField("num", T.LongType())])

ENTRY_RATE = T.StructType(SERIES.fields + [T.StructField("in_rate", T.DoubleType())])

BOUNCE = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("jump_rate", T.DoubleType()),
        T.StructField("jump_num", T.LongType()),
        T.StructField("visit_num", T.LongType()),
    ]
)

DAILY_SUMMARY = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("jump_out_rate", T.DoubleType()),
        T.StructField("deep_in_rate", T.DoubleType()),
        T.StructField("avg_stay_time", T.LongType()),
        T.StructField("new_num", T.LongType()),
        T.StructField("old_num", T.LongType()),
        T.StructField("customer_num", T.LongType()),
    ]
)

VISIT_COLUMNS = [f.name for f in VISITS.fields]
