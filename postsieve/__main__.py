"""Run one job over a folder of landed tables.

    python -m postsieve JOB TABLES_FOLDER [--state FOLDER] [--output PATH] [--master URL] [--show N]

With ``--output`` the result is written as Parquet; otherwise the first rows
are printed. Jobs that can resume keep their checkpoints and cursors in the
``--state`` folder. ``python -m postsieve --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from postsieve.plans import account_jobs, ingest_jobs, labelling_jobs, model_jobs, record_jobs, stored_jobs, stream_jobs, text_jobs
from postsieve.session import build_session


def jobs() -> dict:
    found = {}
    for module in (ingest_jobs, text_jobs, record_jobs, model_jobs, labelling_jobs, stream_jobs, stored_jobs, account_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="postsieve", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--state")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(available))}")
    job, options = available[args.job], {}
    if args.state:
        if "state" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no state")
        options["state"] = args.state
    spark = build_session(f"postsieve-{args.job}", master=args.master)
    result = job(spark, args.tables, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
