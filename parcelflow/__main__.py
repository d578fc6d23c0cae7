"""Run one job over a folder of input tables.

    python -m parcelflow quality_report /data/pricepaid --show 29
    python -m parcelflow fact_transactions /data/pricepaid --out /data/out/fact
    python -m parcelflow --list
"""

from __future__ import annotations

import argparse
import inspect

from parcelflow import jobs
from parcelflow.session import build_session


def available_jobs() -> dict:
    """Public functions of ``parcelflow.jobs`` taking (spark, data_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelflow", description="Run a property-sales job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding price_paid.parquet, change_feed.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]", help="Spark master")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(args.master)
    df = found[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
