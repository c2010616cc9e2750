"""Run a named job over a folder of tables: ``python -m marquee JOB TABLES_DIR [--out DIR] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written
as parquet.  ``python -m marquee --list`` names every job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marquee.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Run a film-data job with Spark.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding wiki_infobox, film_catalog, film_ratings")
    parser.add_argument("--out", help="write the result here as parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
