"""Command line: ``python -m footfall <job> ...`` (or through ``spark-submit``).

Batch jobs read a probe log or a visit file and write JSON-lines reports;
stream jobs watch a folder for new files and run until stopped (or, with
``--available-now``, until the files present are processed).
"""

from __future__ import annotations

import argparse

from footfall.plans import jobs
from footfall.plans.session import get_session
from footfall.streaming import run_probe_ingest, run_probe_sessions, run_upload_ingest

PROBE_JOBS = {
    "pipeline": jobs.run_pipeline,
    "visits": jobs.visit_extraction_job,
    "people-flow": jobs.people_flow_job,
    "entry-rate": jobs.entry_rate_job,
}
VISIT_JOBS = {
    "bounce": jobs.bounce_rate_job,
    "departures": jobs.departures_job,
    "daily": jobs.daily_summary_job,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="footfall", description="Shop foot-traffic reports from Wi-Fi probe logs.")
    sub = p.add_subparsers(dest="job", required=True)
    for name in PROBE_JOBS:
        s = sub.add_parser(name, help=f"{name} report(s) from a probe log")
        s.add_argument("probes", help="probe log: JSON lines, or the server's Parquet log with --format parquet")
        s.add_argument("out", help="output folder (replaced)")
        s.add_argument("--format", default="json", choices=("json", "parquet"))
    for name in VISIT_JOBS:
        s = sub.add_parser(name, help=f"{name} report from a visit file")
        s.add_argument("visits", help="visit file: JSON lines, or a Parquet table of strings with --format parquet")
        s.add_argument("out", help="output folder (replaced)")
        s.add_argument("--format", default="json", choices=("json", "parquet"))
    s = sub.add_parser("estimated-flow", help="foot traffic estimated from the entries of a visit file")
    s.add_argument("visits", help="visit file")
    s.add_argument("out", help="output folder (replaced)")
    s.add_argument("--factor", type=int, required=True, help="passers-by for each visit that entered")
    s.add_argument("--format", default="json", choices=("json", "parquet"))
    s = sub.add_parser("stored-entry-rate", help="entry rate from a visit file and a flow file")
    s.add_argument("visits", help="visit file")
    s.add_argument("flow", help="flow file, as people-flow or estimated-flow write it")
    s.add_argument("out", help="output folder (replaced)")
    s.add_argument("--format", default="json", choices=("json", "parquet"))
    for name, what in (
        ("ingest-stream", "append cleaned pings from new probe files"),
        ("live-stream", "live visits, foot traffic and late pings from new probe files"),
        ("upload-stream", "typed pings and a quarantine from new uploaded-line files"),
    ):
        s = sub.add_parser(name, help=what)
        s.add_argument("source", help="folder the files arrive in")
        s.add_argument("out", help="output folder")
        s.add_argument("checkpoint", help="checkpoint folder (keep it to restart without loss or duplicates)")
        s.add_argument("--format", default="parquet", choices=("json", "parquet"))
        s.add_argument("--available-now", action="store_true", help="process the files present, then stop")
        s.add_argument("--finish", action="store_true", help="live-stream: close open visits after stopping")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = get_session()
    if args.job in PROBE_JOBS:
        PROBE_JOBS[args.job](spark, args.probes, args.out, fmt=args.format)
    elif args.job in VISIT_JOBS:
        VISIT_JOBS[args.job](spark, args.visits, args.out, fmt=args.format)
    elif args.job == "estimated-flow":
        jobs.estimated_flow_job(spark, args.visits, args.out, args.factor, fmt=args.format)
    elif args.job == "stored-entry-rate":
        jobs.stored_entry_rate_job(spark, args.visits, args.flow, args.out, fmt=args.format)
    elif args.job == "ingest-stream":
        run_probe_ingest(spark, args.source, args.out, args.checkpoint, args.format, None, args.available_now).awaitTermination()
    elif args.job == "upload-stream":
        out = args.out.rstrip("/")
        run_upload_ingest(
            spark, args.source, f"{out}/pings", f"{out}/quarantine", args.checkpoint, None, args.available_now
        ).awaitTermination()
    else:
        query, job = run_probe_sessions(
            spark, args.source, args.out, args.checkpoint, args.format, None, args.available_now
        )
        query.awaitTermination()
        if args.finish:
            job.finish(spark)


if __name__ == "__main__":
    main()
