"""Command-line interface for the corpus jobs: ``python -m tillwork.llm JOB SOURCE [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from tillwork.llm import queries
from tillwork.session import build_session

JOBS = (
    queries.quality_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.pseudonymized_documents,
    queries.document_secrets,
    queries.document_licences,
    queries.tokenized_documents,
    queries.formatted_conversations,
    queries.shuffled_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print or write its result."""
    parser = argparse.ArgumentParser(
        prog="tillwork.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder with the corpus tables")
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result as Parquet into this new folder",
        )
        if job is queries.shuffled_shards:
            subparser.add_argument(
                "--target", required=True, help="the new folder for the shards"
            )
            subparser.add_argument("--shards", type=int, default=queries.NUM_SHARDS)
        if job is queries.tokenized_documents:
            subparser.add_argument(
                "--model-file", help="a SentencePiece model with byte fallback"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
