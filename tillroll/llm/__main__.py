"""``python -m tillroll.llm QUERY DATA_DIR OUTPUT`` runs one corpus query and writes its result."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session
from tillroll.sources.parquet import write_flat

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line and write its result as Parquet."""
    parser = ArgumentParser(
        prog="tillroll.llm",
        epilog="\n".join(
            f"{name:20}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "output", help="the Parquet table to write, in place of an earlier one"
    )
    args = parser.parse_args(argv)
    write_flat(QUERIES[args.query](build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
