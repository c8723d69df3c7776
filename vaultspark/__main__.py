"""Run one job by name: ``python -m vaultspark JOB FOLDER [--out PATH] [--show N]``.

JOB is any function of ``(spark, data_dir)`` in ``vaultspark.plans``;
``python -m vaultspark --list`` prints them.  With ``--out`` the result is
written as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import vaultspark.plans as plans
from vaultspark.session import build_session


def available_jobs() -> dict[str, object]:
    """Every public function of the plan modules taking ``spark, data_dir`` (other parameters optional)."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                jobs[name] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m vaultspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
