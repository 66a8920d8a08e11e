"""Run one job from the command line.

    python -m haat <job> <tables-folder> [--out <folder>] [--show N]

``<job>`` is any function of :mod:`haat.entrypoints`.  With ``--out`` the result is
written there as Parquet; otherwise the first rows are printed."""

from __future__ import annotations

import argparse

from haat import entrypoints
from haat.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="haat")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    job = getattr(entrypoints, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(f"haat-{args.job}", args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
