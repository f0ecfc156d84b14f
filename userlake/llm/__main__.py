"""Command-line interface for the corpus operators: run a predefined query and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from userlake.llm import queries
from userlake.session import build_session
from userlake.sources.lake import Lake

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv`` and write the result to a stage of the same name."""
    parser = argparse.ArgumentParser(
        prog="userlake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:<24}{function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those below"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds the input tables as <table>.parquet",
    )
    parser.add_argument(
        "--destination",
        required=True,
        metavar="FOLDER",
        help="root under which the job writes",
    )
    args = parser.parse_args(argv)
    spark = build_session(f"userlake.llm {args.query}")
    Lake(spark, args.destination).replace(
        args.query, QUERIES[args.query](spark, args.data)
    )


if __name__ == "__main__":
    main()
