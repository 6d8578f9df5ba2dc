"""Run one job over a folder of stored tables and write its result as Parquet.

    python -m larder item_forecast /data/tables /data/out/item_forecast --param horizon=14
    python -m larder --list

Parameters are passed as ``name=value``; values that look like numbers or ISO dates are converted.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from larder.operators import accounts as accounts_ops
from larder.operators import features as feature_ops
from larder.operators import files as file_ops
from larder.operators import forecasts as forecast_ops
from larder.operators import inventory as inventory_ops
from larder.operators import items as item_ops
from larder.operators import ledger as ledger_ops
from larder.operators import models as model_ops
from larder.operators import sales as sales_ops
from larder.plans import accounts, dashboard, features, forecasting, inventory, models, nightly, reports, upkeep

MODULES = (forecasting, features, inventory, dashboard, accounts, models, nightly, reports, upkeep)
OPERATOR_MODULES = (item_ops, feature_ops, inventory_ops, forecast_ops, sales_ops, file_ops, accounts_ops,
                    ledger_ops, model_ops)


def describe(name: str, job) -> str:
    """First docstring line of the job, else of the operator it runs."""
    for fn in [job] + [getattr(m, name) for m in OPERATOR_MODULES if hasattr(m, name)]:
        doc = (fn.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def available_jobs() -> dict:
    """Every ``<name>_job`` function of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def _value(text: str):
    for convert in (int, float, dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return convert(text)
        except ValueError:
            continue
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:28s} {describe(name, jobs[name])}")
        return
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a job name from --list, a tables folder and an output path")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    from larder.session import DEFAULT_CONF, local_session

    if args.master:
        inner = args.master[args.master.find("[") + 1: args.master.rfind("]")] if "[" in args.master else ""
        spark = local_session(cores=int(inner) if inner.isdigit() else (os.cpu_count() or 8))
    else:
        builder = SparkSession.builder.appName(f"larder-{args.job}")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
