"""Column expressions shared by the operators: parsing, buckets, rates, JSON."""

from footfall.functions.buckets import bucket_start, on_closed_edge
from footfall.functions.parse import int32, is_whole_number, whole_number
from footfall.functions.rates import json_records, json_value, rate

__all__ = [
    "bucket_start",
    "on_closed_edge",
    "int32",
    "is_whole_number",
    "whole_number",
    "json_records",
    "json_value",
    "rate",
]
