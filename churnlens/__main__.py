"""Run one job from the command line.

    python -m churnlens segment_churn /data/retention --out /data/reports/segment_churn
    python -m churnlens --list

Without ``--out`` the first rows are printed. ``spark.checkpoint.dir`` must
name a folder every executor can reach (``--checkpoint-dir`` sets it when
the session has none).
"""

from __future__ import annotations

import argparse

from churnlens.catalog import JOBS
from churnlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnlens")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and outputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = JOBS[args.job](spark, args.source_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
