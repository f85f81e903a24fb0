"""Run one job from the command line (or under ``spark-submit``).

    python -m boxwise revenue_by_brand /data/folder --output /results/revenue_by_brand
    python -m boxwise churn_summary /data/folder --cutoff 30 --horizon 4
    spark-submit --master yarn boxwise/__main__.py churn_model_report /data/folder

Without ``--output`` the first rows are shown.  With it the whole result is
written as Parquet; an existing output folder is refused, never replaced.
"""

from __future__ import annotations

import argparse
import inspect

from boxwise import jobs
from boxwise.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="boxwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder with one <table>.parquet per source table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    for option in ("cutoff", "horizon", "sample_size", "seed"):
        parser.add_argument("--" + option.replace("_", "-"), type=int, help="for jobs that take it")
    parser.add_argument("--text", help="SQL over subscribers and box_orders, for run_sql")
    args = parser.parse_args(argv)
    given = {k: v for k in ("cutoff", "horizon", "sample_size", "seed", "text") if (v := getattr(args, k)) is not None}
    job = getattr(jobs, args.job)
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(f"boxwise-{args.job}", shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.folder, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
