"""Run one corpus query from the command line: ``python -m skyledger.llm QUERY DATASET OUTPUT``."""

import argparse
import inspect

from skyledger.llm import queries
from skyledger.session import build_session


def main() -> None:
    """Write the result of the named query as Parquet."""
    available_queries = dict(
        inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
    )
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm",
        description="Apply a corpus operator to a dataset folder.",
        epilog="\n".join(
            f"{name}\n    {function.__doc__}"
            for name, function in available_queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=available_queries,
        metavar="QUERY",
        help="one of the queries below",
    )
    parser.add_argument("dataset", help="the folder with the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with build_session(args.query) as spark:
        available_queries[args.query](spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
