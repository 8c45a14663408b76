"""``python -m daybook.llm QUERY DATA_DIR OUTPUT`` writes the result of one corpus query."""

from argparse import ArgumentParser
from collections.abc import Sequence

from daybook.llm.queries import get_queries_by_name
from daybook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m daybook.llm", description="Run one corpus operator."
    )
    parser.add_argument("query", choices=get_queries_by_name())
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and embeddings"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    get_queries_by_name()[args.query](
        build_session(args.query), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
