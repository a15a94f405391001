"""Command line: ``python -m triagekit list`` or
``python -m triagekit run JOB ROOT [--param NAME=VALUE ...] [--out PATH] [--show N]``.

ROOT is the folder holding the tables as ``{name}.parquet``. ``--param``
sets a job parameter such as ``run_id`` or ``offset``; the value takes the
type of the parameter's default. ``--out`` writes the job's result as
Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from triagekit.plans.catalog import jobs


def job_params(job, pairs: list[str]) -> dict:
    """``NAME=VALUE`` strings as keyword arguments of ``job``, typed like the defaults."""
    signature = inspect.signature(job).parameters
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in signature or name in ("spark", "root"):
            raise ValueError(f"unknown parameter {pair!r} for this job")
        default = signature[name].default
        if isinstance(default, bool):
            params[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            params[name] = type(default)(value)
        else:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="triagekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--cores", type=int)
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    job = catalog[args.job]
    try:
        params = job_params(job, args.param)
    except ValueError as exc:
        print(exc, file=sys.stderr)
        return 2
    from triagekit.session import local_session

    spark = local_session(cores=args.cores)
    result = job(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
