"""Run one job from the command line.

    python -m cellar feature_summary /data/tables --show 20
    spark-submit --py-files cellar.zip cellar/__main__.py weighted_f1 s3a://bucket/wine \
        --output s3a://bucket/reports/weighted_f1

The job is looked up by name in the job modules; its result is shown, or
written as Parquet to ``--output`` (failing if that location exists unless
``--overwrite``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cellar.plans import (
    confidence,
    curation,
    day_summaries,
    exports,
    model_insight,
    model_quality,
    model_selection,
    sample_profile,
    sample_versions,
    stored_models,
    training,
)
from cellar.sources.storage import write_table
from cellar.streaming import jobs as streaming
from cellar.streaming import quality_alarm

JOB_MODULES = [
    model_quality, sample_profile, curation, exports, stored_models, training, sample_versions, model_insight,
    model_selection, confidence, day_summaries, streaming, quality_alarm,
]


# Jobs whose function name differs from the job name (the plain name is taken
# by the building block the job is made of).
RENAMED = {"feature_pipeline": "feature_pipeline_fit"}


def find_job(name: str):
    """The job function of that name defined in one of the job modules."""
    attr = RENAMED.get(name, name)
    for module in JOB_MODULES:
        job = getattr(module, attr, None)
        if callable(job) and not attr.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. weighted_f1 or train_and_evaluate")
    parser.add_argument("tables_dir", help="folder (any Hadoop URI) holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--show", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cellar-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.output:
        write_table(result, args.output, overwrite=args.overwrite)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
