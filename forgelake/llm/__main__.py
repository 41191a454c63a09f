"""Run a corpus operator on a directory of tables and write the full result as Parquet."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forgelake.llm import queries
from forgelake.session import build_session

_QUERIES = (
    queries.main_text,
    queries.personal_data,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_spans,
    queries.benchmark_contamination,
    queries.domain_mixture,
    queries.token_ids,
    queries.similar_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, creating a Spark session if none is provided."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of the names below"
    )
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("forgelake").setLevel(logging.INFO)
    queries_by_name[args.query](
        spark or build_session(args.master), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
