"""Run one storylens job from the command line.

    python -m storylens JOB TABLES_FOLDER [--out PATH] [--show N]

Writes the job's result as Parquet to ``--out`` (a new folder), or prints
its first ``--show`` rows. ``python -m storylens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from storylens.plans import annotate, batch, collect, stream

MODULES = (batch, collect, stream, annotate)


def jobs() -> dict:
    """Every job function of (spark, tables_folder) in the plans modules."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    from storylens.session import build_session

    spark = build_session(f"storylens-{args.job}", master=args.master)
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
