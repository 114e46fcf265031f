"""Run a corpus job over a folder of Parquet tables, and store its result under the job's name."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coverlake.llm import queries
from coverlake.session import build_session
from coverlake.sources.locations import publish

JOBS = (
    queries.quality_scores,
    queries.rule_verdicts,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.language_model_scores,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.sequence_packing,
    queries.chat_formatting,
    queries.top_k_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m coverlake.llm", description=__doc__
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.add_argument("--source", required=True, help="holds <table>.parquet")
        command.add_argument("--output", required=True, help="folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    publish(options.job(spark, options.source), options.name, options.output)


if __name__ == "__main__":
    main()
