"""Run one operator on the stored documents of a folder, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from faremill.llm import queries
from faremill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.license_matches,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.token_counts,
        queries.byte_bpe_round_trip,
        queries.token_files_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    query_help = "\n".join(
        f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "faremill.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=formatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)
