"""Command line: run a named report over a table folder and export it.

    python -m schedlens list
    python -m schedlens run course_demand --tables /data/registrar --out /reports/demand
    python -m schedlens show busiest_lecture_slot --tables /data/registrar
    python -m schedlens stream course_demand --landing /landing/classes \
        --result /results/demand --checkpoint /checkpoints/demand --every "5 minutes"

``run`` writes headerless tab-separated text ordered by the report's key and
refuses to replace an existing output folder. Row-level tables (parsed
exports, quarantined rows) are written as Parquet instead, unsorted, since they
are as large as the input. ``stream`` keeps a report current as export files
land (``--once`` reads what has landed and stops). Submit it with ``spark-submit``
to run on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from schedlens.catalog import REPORTS
from schedlens.streaming import jobs as stream_jobs
from schedlens.session import build_session
from schedlens.sources.sinks import write_lines, write_report


# Reports that can be kept current as export files land.
STREAMS = {
    "lecture_slot_counts": stream_jobs.start_lecture_slot_counts,
    "exam_slots_by_building": stream_jobs.start_exam_slots,
    "course_demand": stream_jobs.start_course_demand,
    "building_vacancy": stream_jobs.start_building_vacancy,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="schedlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    for name in ("run", "show"):
        cmd = sub.add_parser(name, help=f"{name} a report")
        cmd.add_argument("report", choices=sorted(REPORTS))
        cmd.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        cmd.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
        if name == "run":
            cmd.add_argument("--out", required=True, help="output folder (must not exist)")
        else:
            cmd.add_argument("--rows", type=int, default=20, help="rows to print")
    stream = sub.add_parser("stream", help="keep a report current as export files land")
    stream.add_argument("report", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="folder the export files land in")
    stream.add_argument("--format", default="parquet", choices=("parquet", "text"))
    stream.add_argument("--result", required=True, help="folder of the result table")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    stream.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    when = stream.add_mutually_exclusive_group(required=True)
    when.add_argument("--once", action="store_true", help="read what has landed, then stop")
    when.add_argument("--every", help="trigger interval, e.g. '5 minutes'")
    args = parser.parse_args(argv)

    if args.command == "stream":
        spark = build_session(master=args.master)
        start = STREAMS[args.report]
        query = start(spark, args.landing, args.result, args.checkpoint, fmt=args.format,
                      max_files_per_trigger=args.max_files, available_now=args.once,
                      processing_time=args.every)
        query.awaitTermination()
        return 0 if query.exception() is None else 1

    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].query.__doc__ or "").strip().splitlines()
            streamable = " (also as a stream)" if name in STREAMS else ""
            print(f"{name}\t{doc[0] if doc else ''}{streamable}")
        return 0

    spark = build_session(master=args.master)
    report = REPORTS[args.report]
    df = report.query(spark, args.tables)
    if args.command == "run" and report.row_level:
        writer = df.write.mode("errorifexists")
        if report.partition_by:
            writer = writer.partitionBy(*report.partition_by)
        writer.parquet(args.out)
    elif args.command == "run" and report.lines_export is not None:
        write_lines(report.lines_export(spark, args.tables), args.out, report.order_by)
    elif args.command == "run":
        write_report(df, args.out, report.order_by)
    else:
        shown = report.lines_export(spark, args.tables) if report.lines_export else df
        shown.orderBy(*report.order_by).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
