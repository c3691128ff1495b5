"""Run one job from the command line (or with spark-submit).

    python -m tagmart JOB SOURCE_DIR [--output PATH] [--show N] [--param NAME=VALUE ...]

JOB is the name of any job in ``tagmart.jobs`` (for example ``fact_tag_daily``
or ``metrics_top_tags``). The result is shown, or written as Parquet to a new
folder when ``--output`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json

from tagmart.session import create_session

JOB_MODULES = ("models", "analyses", "metrics", "quality", "refresh", "insights", "streams",
               "build")


def find_job(name: str):
    """The job function of that name in ``tagmart.jobs``."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"tagmart.jobs.{module_name}")
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ \
                and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, then show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tagmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--param", action="append", default=[],
                        help="job parameter NAME=VALUE; VALUE is read as JSON when it parses")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        try:
            params[key] = json.loads(value)
        except json.JSONDecodeError:
            params[key] = value
    job = find_job(args.job)
    spark = create_session(app_name=f"tagmart-{args.job}")
    result = job(spark, args.source_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
