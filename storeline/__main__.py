"""Run one job from the command line and write its result.

    python -m storeline daily_sales_stats /data/exports --out /data/reports/daily --format parquet
    spark-submit storeline_main.py ap_site_status /data/exports --out ...

The job names are the functions of ``storeline.plans`` and
``storeline.streaming.jobs`` that take ``(spark, data_dir)``.  Without
``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from pathlib import Path

from pyspark.sql import SparkSession

from storeline.plans import documents, network, sales, wlan
from storeline.session import SESSION_SETTINGS
from storeline.streaming import changes, jobs

MODULES = (sales, documents, wlan, network, jobs, changes)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="storeline", description="Run one storeline job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input")
    parser.add_argument("--out", help="where to write the result (omit to print a preview)")
    parser.add_argument("--format", default="parquet", help="output data source (parquet, json, csv, ...)")
    parser.add_argument("--target", help="folder of the stored table that the job replaces or extends")
    parser.add_argument("--collection", help="folder of the stored documents that the report reads")
    parser.add_argument("--state", help="folder of a stream's progress; a later run with the same one goes on from there")
    parser.add_argument("--models", help="folder of the forecast's trained models; those that fit are used, new ones stored there")
    parser.add_argument("--secret-file", help="file whose text keys the pseudonyms of a shared export")
    parser.add_argument("--every", help="keep the stream running and look for new files this often, e.g. '10 minutes'")
    args = parser.parse_args(argv)
    options = {"target": args.target, "collection": args.collection, "state": args.state, "processing_time": args.every,
               "models": args.models, "secret": args.secret_file and Path(args.secret_file).read_text(encoding="utf-8").strip()}
    options = {name: value for name, value in options.items() if value is not None}
    takes = inspect.signature(registry[args.job]).parameters
    if unknown := [o for o in options if o not in takes and not (o == "processing_time" and "stream_options" in takes)]:
        parser.error(f"{args.job} does not take {', '.join('every' if o == 'processing_time' else o for o in unknown)}")
    builder = SparkSession.builder.appName(f"storeline-{args.job}")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
