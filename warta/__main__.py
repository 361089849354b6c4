"""Command line: run one job over a table folder.

    python -m warta list
    python -m warta run sentiment_share /data/news --show 20
    python -m warta run preprocess_articles /data/news --out /data/out/preprocessed

``--out`` writes the result as Parquet; ``--show`` prints rows.  Jobs that
keep state (stores, quarantines, checkpoints) use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from warta.jobs import analysis, articles, crawl, streams, text_stages

JOB_MODULES = (crawl, articles, text_stages, analysis, streams)


def available_jobs() -> dict:
    """Public functions of the job modules taking ``(spark, tables_dir)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m warta")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from warta.session import build_session
    spark = build_session(args.master, f"warta-{args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
