"""Readers and writers: probe logs, uploaded lines, visit files, flow series."""

from footfall.sources.readers import (
    JSON_READ_OPTIONS,
    parse_upload_lines,
    read_flow,
    read_probe_log,
    read_probes,
    read_upload_lines,
    read_visit_log,
    read_visits,
    typed_visits,
)
from footfall.sources.sinks import read_jsonl, write_jsonl

__all__ = [
    "JSON_READ_OPTIONS",
    "parse_upload_lines",
    "read_flow",
    "read_probe_log",
    "read_probes",
    "read_upload_lines",
    "read_visit_log",
    "read_visits",
    "typed_visits",
    "read_jsonl",
    "write_jsonl",
]
