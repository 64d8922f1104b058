"""Command-line interface: ``python -m cinelake.llm <query> --corpus ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cinelake.llm import queries
from cinelake.session import build_session
from cinelake.sources.tables import TableFolder

QUERIES = [
    value for value in vars(queries).values() if inspect.getmodule(value) is queries
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m cinelake.llm",
        description="Apply an operator to a whole corpus.",
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__,
            help=query.__doc__.replace("%", "%%"),
            description=query.__doc__,
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--corpus",
            required=True,
            help="folder of the tables documents, labels and embeddings",
        )
        command.add_argument(
            "--output",
            required=True,
            help="folder in which the result gets the query's name",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    TableFolder(spark, args.output).write(
        args.query.__name__, args.query(spark, args.corpus)
    ).show(truncate=60)
