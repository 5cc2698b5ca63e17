"""Run a single corpus operator: `python -m orderlake.llm tables/ quality_scores out/`."""

import argparse
from collections.abc import Sequence

from orderlake.llm import queries
from orderlake.queries.catalog import get_description
from orderlake.session import build_session
from orderlake.sources.parquet import create_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.document_likelihoods,
        queries.license_findings,
        queries.deduplicated_lines,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.mixed_corpus,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name:22}{get_description(query)}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m orderlake.llm",
        description="Apply one corpus operator to a folder of Parquet tables.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("output_path", help="a new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"orderlake {args.name}", args.local)
    create_table(QUERIES[args.name](spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
