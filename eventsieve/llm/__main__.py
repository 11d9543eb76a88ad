"""``python -m eventsieve.llm <query> --tables DIR``: run a corpus query on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from eventsieve.llm import queries
from eventsieve.plans.catalog import discover_queries
from eventsieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    catalog = discover_queries(queries)
    epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in catalog.items()
    )
    parser = argparse.ArgumentParser(
        "eventsieve.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "query", choices=catalog, metavar="query", help="one of those listed below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder with documents, benchmark and pages"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else the first rows are shown",
    )
    args = parser.parse_args(argv)
    result = catalog[args.query](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
