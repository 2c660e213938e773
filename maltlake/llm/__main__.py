"""Run a training-data query on a directory of tables and publish the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from maltlake.catalog import get_query_summary
from maltlake.llm import queries
from maltlake.session import start_session
from maltlake.sinks.tables import publish_table

_QUERIES = (
    queries.page_articles,
    queries.quality_scores,
    queries.secret_spans,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.benchmark_overlap,
    queries.packing_plan,
    queries.sharded_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m maltlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=get_query_summary(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables", help="folder that holds the tables as NAME.parquet"
        )
        subparser.add_argument("output", help="path or URI of the result")
    options = parser.parse_args(argv)
    publish_table(
        options.query(start_session(options.name), options.tables), options.output
    )


if __name__ == "__main__":
    main()
