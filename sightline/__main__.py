"""Command line: run one job over a folder of raw tables.

    python -m sightline list
    python -m sightline run NAME ROOT [--out DIR] [--show N]

``--out`` writes the result as Parquet; ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse

from sightline.catalog import JOBS
from sightline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sightline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding the raw <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet into this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the cluster")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(f"sightline-{args.name}", master=args.master)
    df = JOBS[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count(), "rows")


if __name__ == "__main__":
    main()
