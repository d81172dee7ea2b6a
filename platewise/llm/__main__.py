"""Run one operator on a Parquet folder. ``python -m platewise.llm --help`` lists them."""

import argparse
from collections.abc import Sequence

from platewise.llm import queries
from platewise.session import build_session

_QUERIES = (
    queries.benchmark_contamination,
    queries.language_predictions,
    queries.packing_layout,
    queries.deduplicated_lines,
    queries.quality_verdicts,
    queries.quality_rule_ablations,
    queries.deduplicated_passages,
    queries.token_length_histogram,
    queries.near_duplicates,
    queries.secret_spans,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="platewise.llm", description="Training-data operators."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", metavar="DATA_DIR")
        command.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the Parquet result"
        )
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
