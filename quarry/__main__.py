"""Run one job from the command line.

    python -m quarry plans.access_log.hourly_hits /data/tables --show 30
    python -m quarry plans.orders.enrich_orders_broadcast /data/tables --out /shared/out/enriched
    python -m quarry streaming.jobs.streaming_word_count /data/tables --out /shared/wc --checkpoint /shared/wc-ckpt

The job is named by its module path below ``quarry`` and its function name.
``--result`` writes the returned rows as Parquet to a folder; ``--show``
prints the first rows instead.  ``--out`` and ``--checkpoint`` are passed to
jobs that take them.  Spark settings come from the usual places
(``spark-submit --conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from quarry.session import build_session


def resolve(name: str):
    module_name, _, func_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as module.function, e.g. plans.access_log.hourly_hits, not {name!r}")
    module = importlib.import_module(f"quarry.{module_name}")
    job = getattr(module, func_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {func_name!r} in quarry.{module_name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", help="module.function below quarry, e.g. plans.access_log.hourly_hits")
    parser.add_argument("tables_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--checkpoint", help="progress folder for streaming jobs")
    parser.add_argument("--result", help="write the returned rows as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --result is not given")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    accepted = inspect.signature(job).parameters
    kwargs = {k: v for k, v in (("out", args.out), ("checkpoint", args.checkpoint)) if v and k in accepted}
    spark = build_session(app_name=f"quarry {args.job}")
    result = job(spark, args.tables_dir, **kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
