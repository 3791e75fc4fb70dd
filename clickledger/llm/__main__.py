"""Applies one corpus operator to a corpus folder and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from clickledger.llm.queries import QUERIES
from clickledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickledger.llm", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in QUERIES.items():
        command = commands.add_parser(name, help=query.__doc__.replace("%", "%%"))
        command.add_argument(
            "--input", required=True, help="the folder that holds the corpus tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
