"""Command line: run one job over a source folder and store its result.

    python -m railpulse list
    python -m railpulse <job> <source_dir> <output_dir> [--master local[8]]

The output is written as Parquet (overwriting ``output_dir``).  Jobs that
store tables themselves also write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from railpulse.plans import core, ingest, loads, refresh
from railpulse.plans import reports as report_jobs

JOBS = {
    "silver_stops": core.build_silver_stops,
    "silver_stations": core.build_silver_stations,
    "dim_date": core.build_dim_date,
    "dim_station": core.build_dim_station,
    "fact_stops": core.build_fact_stops,
    "daily_station_performance": core.build_daily_station_performance,
    "stop_rule_report": core.stop_rule_report,
    "duplicate_station_codes": core.duplicate_station_codes,
    "full_refresh": refresh.full_refresh,
    "partition_backfill": loads.partition_backfill,
    "malformed_feed_lines": ingest.malformed_feed_lines,
    "header_drift_report": ingest.header_drift_report,
}
JOBS.update({name: getattr(report_jobs, name) for name in dir(report_jobs)
             if not name.startswith("_") and callable(getattr(report_jobs, name))
             and getattr(getattr(report_jobs, name), "__module__", "") == report_jobs.__name__})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="railpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder with the delivered Parquet tables")
    parser.add_argument("output_dir", nargs="?", help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir or not args.output_dir:
        parser.error("give a known job, a source folder and an output folder")
    from pyspark.sql import SparkSession
    from railpulse.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
