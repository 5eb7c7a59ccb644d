"""Command-line interface: ``python -m panelwatch.llm <job> --input DIR --output DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelwatch.llm import queries
from panelwatch.session import build_session

JOBS = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "duplicates": queries.near_duplicate_classes,
    "contamination": queries.benchmark_overlap,
    "secrets": queries.secret_spans,
    "licenses": queries.license_findings,
    "fingerprints": queries.document_fingerprints,
    "round-trip": queries.piece_round_trip,
    "pack": queries.packed_sequences,
    "shards": queries.balanced_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job on the input documents and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="panelwatch.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(args.master), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
