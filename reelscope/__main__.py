"""Run one job over a landing folder and write its result.

    python -m reelscope --list
    python -m reelscope channel_benchmark /data/landing /data/out/channel_benchmark
    python -m reelscope kpi_cards /data/landing /data/out/kpi --format csv
    python -m reelscope slicer_measures /data/landing /data/out/measures --bucket Short --from 2026-01-01
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from dataclasses import replace
from functools import partial

from reelscope.plans.catalog import JOBS
from reelscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("landing", nargs="?", help="folder holding the landed record sets")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    slicers = parser.add_argument_group("dashboard jobs", "slicers to set instead of the job's own selection")
    slicers.add_argument("--channel", action="append", dest="channel_names", help="channel name (repeatable)")
    slicers.add_argument("--bucket", action="append", dest="buckets", help="duration bucket (repeatable)")
    slicers.add_argument("--label", action="append", dest="labels", help="sentiment label (repeatable)")
    slicers.add_argument("--from", type=dt.date.fromisoformat, dest="date_from", help="first publication date")
    slicers.add_argument("--to", type=dt.date.fromisoformat, dest="date_to", help="last publication date")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.landing and args.output):
        parser.error("job, landing and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = JOBS[args.job]
    chosen = {name: tuple(value) if isinstance(value, list) else value for name, value in vars(args).items()
              if name in ("channel_names", "buckets", "labels", "date_from", "date_to") and value is not None}
    if chosen:
        selection = inspect.signature(job).parameters.get("s")
        if selection is None:
            parser.error(f"job {args.job!r} takes no slicers")
        job = partial(job, s=replace(selection.default, **chosen))
    spark = build_session(app_name=f"reelscope-{args.job}")
    writer = job(spark, args.landing).write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
