"""Run a text job over a folder of tables, and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from linkloom.llm import queries
from linkloom.session import build_session
from linkloom.sources.tables import write_table

JOBS = (
    queries.document_languages,
    queries.exact_copies,
    queries.near_copies,
    queries.exact_repeats_cut,
    queries.near_repeats_cut,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.license_labels,
    queries.quality_scores,
    queries.piece_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Fail without overwriting if the output exists."""
    parser = argparse.ArgumentParser(prog="python -m linkloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "tables", help="the folder of documents, benchmark and labels"
        )
        command.add_argument("output", help="the folder to create")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    write_table(options.job(build_session(), options.tables), options.output)


if __name__ == "__main__":
    main()
