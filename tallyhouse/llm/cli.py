"""Command-line interface for the corpus jobs: `python -m tallyhouse.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.page_articles,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.document_fingerprints,
    queries.near_duplicate_classes,
    queries.repeated_spans,
    queries.source_mix,
    queries.token_round_trip,
    queries.shuffled_shards,
)


def main(argv: Sequence[str] | None = None, job: Job | None = None) -> None:
    """Run `job` on a data directory. If `job` is omitted, the first CLI argument selects it."""
    parser = argparse.ArgumentParser(
        description=job.__doc__ if job else queries.__doc__
    )
    if job:
        _add_options(parser, job)
    else:
        subparsers = parser.add_subparsers(required=True, metavar="JOB")
        for job_fn in JOBS:
            _add_options(
                subparsers.add_parser(job_fn.__name__, help=job_fn.__doc__), job_fn
            )
    args = parser.parse_args(argv)
    result = args.job(SparkSession.getActiveSession() or build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    parser.set_defaults(job=job)
