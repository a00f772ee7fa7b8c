"""Structured Streaming: ingestion, live visits, live foot traffic and late pings."""

from footfall.streaming.ingest import (
    UploadIngest,
    clean_probe_stream,
    read_batches,
    run_probe_ingest,
    run_upload_ingest,
    stream_probes,
    stream_upload_lines,
    with_event_time,
    write_batch,
)
from footfall.streaming.sessions import ProbeSessions, mark_late, run_probe_sessions

__all__ = [
    "UploadIngest",
    "clean_probe_stream",
    "read_batches",
    "run_probe_ingest",
    "run_upload_ingest",
    "stream_probes",
    "stream_upload_lines",
    "with_event_time",
    "write_batch",
    "ProbeSessions",
    "mark_late",
    "run_probe_sessions",
]
