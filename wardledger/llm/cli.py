"""Run one corpus job on a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from wardledger.llm import jobs
from wardledger.session import build_session

JOBS = (
    jobs.judge_page_urls,
    jobs.archive_pages,
    jobs.extract_articles,
    jobs.judge_document_quality,
    jobs.score_document_quality,
    jobs.classify_near_duplicates,
    jobs.flag_benchmark_leaks,
    jobs.report_personal_data,
    jobs.count_document_tokens,
    jobs.pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv` (default: the command line). Raise if the result path exists."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    job(build_session(), **options).write.parquet(result_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m wardledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    job_parsers = {}
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        job_parsers[job] = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        job_parsers[job].set_defaults(job=job)
        job_parsers[job].add_argument("data_dir", help="the folder of the input tables")
        job_parsers[job].add_argument("result", help="a new folder for the result")
    job_parsers[jobs.archive_pages].add_argument(
        "output", help="a new folder for the archive"
    )
    for job in (jobs.count_document_tokens, jobs.pack_documents):
        job_parsers[job].add_argument(
            "--tokenizer-dir", help=f"the folder of {jobs.TOKENIZER_FILE}"
        )
    return parser
