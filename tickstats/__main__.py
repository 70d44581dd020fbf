"""Run a named job: ``python -m tickstats JOB TABLE_FOLDER [--output PATH]``.

Also usable with ``spark-submit``; the job's result is written as Parquet to
``--output`` or, without it, shown on the console.
"""

from __future__ import annotations

import argparse
import sys

from tickstats.plans import capture_jobs, feed_jobs, report_jobs, text_jobs, topic_jobs

JOB_MODULES = (capture_jobs, feed_jobs, topic_jobs, report_jobs, text_jobs)
HELPERS = {"valid_ticks", "tick_stats", "active_level2_products", "print_run_timing",
           "write_chart_series", "write_word_count"}


def jobs() -> dict:
    """Every named job of ``tickstats.plans`` by name."""
    out = {}
    for m in JOB_MODULES:
        for name, fn in vars(m).items():
            if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_") \
                    and name not in HELPERS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    p = argparse.ArgumentParser(prog="tickstats", description="Run a tickstats job over a folder of tables.")
    p.add_argument("job", choices=sorted(available))
    p.add_argument("tables", help="folder holding <table>.parquet files")
    p.add_argument("--output", help="write the result here as Parquet; print it when absent")
    p.add_argument("--master", default=None, help="Spark master; spark-submit sets it otherwise")
    p.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = p.parse_args(argv)
    from tickstats.session import build_session
    spark = build_session(args.master)
    df = available[args.job](spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
