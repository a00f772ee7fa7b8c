"""DataFrame -> DataFrame operators; compose them with ``DataFrame.transform``."""

from footfall.operators.buckets import bucket, bucket_spine, fill_buckets, ordered_series, origin_of, with_origin
from footfall.operators.customers import customer_activity, visit_cycle, visitor_retention
from footfall.operators.daily import (
    cumulative_visitors,
    daily_summary,
    deep_visit_rate,
    dense_visits,
    dwell,
    new_vs_returning,
    peak_occupancy,
    unique_visitors,
    stay_histogram,
    unique_visitors_approx,
)
from footfall.operators.metrics import (
    bounce_rate,
    departures,
    entries,
    entry_rate,
    entry_rate_from,
    entry_rate_from_flow,
    estimated_flow,
    people_flow,
    people_flow_approx,
    traffic_profile,
)
from footfall.operators.probes import (
    clean_probes,
    device_timeline,
    devices,
    distinct_pings,
    ping_gaps,
    probe_quarantine,
)
from footfall.operators.visits import (
    build_visits,
    flag_visits,
    merge_intervals,
    time_bounds,
    update_visits,
    visit_log_quarantine,
    visits_between,
    visits_from_log,
)

__all__ = [
    "bucket",
    "bucket_spine",
    "fill_buckets",
    "ordered_series",
    "origin_of",
    "with_origin",
    "customer_activity",
    "visit_cycle",
    "cumulative_visitors",
    "daily_summary",
    "deep_visit_rate",
    "dense_visits",
    "dwell",
    "new_vs_returning",
    "unique_visitors",
    "unique_visitors_approx",
    "bounce_rate",
    "departures",
    "entries",
    "entry_rate",
    "entry_rate_from",
    "estimated_flow",
    "people_flow",
    "people_flow_approx",
    "traffic_profile",
    "stay_histogram",
    "clean_probes",
    "device_timeline",
    "devices",
    "distinct_pings",
    "ping_gaps",
    "probe_quarantine",
    "build_visits",
    "flag_visits",
    "time_bounds",
    "visit_log_quarantine",
    "visits_between",
    "visits_from_log",
    "visitor_retention",
    "peak_occupancy",
    "entry_rate_from_flow",
    "merge_intervals",
    "update_visits",
]
