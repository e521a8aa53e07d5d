"""Run a corpus job on a directory of Parquet tables, and show or write its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from gridtriage.jobs import get_job_description
from gridtriage.llm import queries
from gridtriage.session import session_builder

JOBS = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.source_mixture,
    queries.sharded_documents,
)
FILE_OUTPUT_JOBS = (queries.archived_pages, queries.sharded_documents)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("gridtriage.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__,
            help=get_job_description(job),
            description=get_job_description(job),
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of <table>.parquet")
        subparser.add_argument(
            "--output", help="new folder for the result; else show its first rows"
        )
        if job in FILE_OUTPUT_JOBS:
            subparser.add_argument(
                "--folder", help="new folder for the files; else a scratch folder"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(session_builder().getOrCreate(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
