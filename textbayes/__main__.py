"""Run one job from the shell: ``python -m textbayes <job> <tables_dir> [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from textbayes.jobs import JOBS
from textbayes.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="textbayes", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <name>.parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    args = parser.parse_args()
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
