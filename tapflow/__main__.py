"""Run one job from the command line.

    python -m tapflow JOB TABLES_DIR [name=value ...] [--out PATH] [--show N]

Parameters are passed to the job as keyword arguments.  Lists are given with commas,
also a list of one value; pairs as 1:2,3:4; days and times as ISO text; durations in hours.  The result is written as Parquet
to ``--out``, which must not exist yet, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tapflow import streaming
from tapflow.plans import activity, corrections, denylist, logs, lookups, monitors, oversight, reconciliation, reports
from tapflow.session import build_session

JOB_MODULES = (reports, lookups, reconciliation, monitors, corrections, activity, logs, denylist, oversight, streaming)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def parse_value(text: str):
    """An integer where the text is one, else the text."""
    try:
        return int(text)
    except ValueError:
        return text


def parse_parameter(job, name: str, text: str):
    """The value of a job's parameter: a list, day, time or duration where the job takes one."""
    parameters = inspect.signature(job).parameters
    if name not in parameters:
        raise SystemExit(f"{job.__name__} has no parameter {name}")
    default, kind = parameters[name].default, str(parameters[name].annotation)
    if isinstance(default, tuple) and default and isinstance(default[0], tuple):
        return tuple(tuple(map(parse_value, part.split(":"))) for part in text.split(",") if part)
    if isinstance(default, tuple) or kind.startswith(("tuple", "list")) or "," in text:
        return tuple(parse_value(part) for part in text.split(",") if part != "")
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, dt.timedelta):
        return dt.timedelta(hours=float(text))
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, str) or kind.startswith("str"):
        return text
    return parse_value(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tapflow")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job, kwargs = find_job(args.job), {}
    for item in args.params:
        key, _, value = item.partition("=")
        kwargs[key] = parse_parameter(job, key, value)
    spark = build_session(args.master)
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
