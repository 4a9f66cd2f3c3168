"""``python -m cabstand.llm REPORT CORPUS OUTPUT`` writes a corpus report as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from cabstand.llm import queries
from cabstand.session import build_session

_REPORTS = (
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.license_labels,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = ArgumentParser(
        prog="python -m cabstand.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        subparser.add_argument("corpus", help="the folder with the Parquet tables")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    options.report(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
