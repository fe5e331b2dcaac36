"""The command line of the corpus jobs, for running one of them from a scheduler."""

import argparse
from collections.abc import Sequence

from spendloom.llm import queries
from spendloom.session import build_session
from spendloom.sources.files import write_parquet
from spendloom.sources.scratch import temporary_stages

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_sequences,
        queries.balanced_shards,
        queries.archived_pages,
        queries.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m spendloom.llm",
        description=__doc__,
        epilog="\n".join(f"{name:20}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--sources", required=True, help="folder with a <table>.parquet per source"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    with temporary_stages():
        row_count, _ = write_parquet(
            JOBS[args.job](build_session(), args.sources), args.output
        )
    print(f"{row_count} rows in {args.output}")
