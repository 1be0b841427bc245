"""Run one corpus operator, with its production parameters, on a folder of input tables."""

import argparse

from viewlake.llm import queries
from viewlake.scratch import cleanup_scratch
from viewlake.session import get_spark_session

OPERATORS = {
    "extract-pages": queries.page_texts,
    "score-toxicity": queries.toxicity_scores,
    "score-fluency": queries.language_model_scores,
    "dedup-lines": queries.texts_without_repeated_lines,
    "dedup-passages": queries.repeated_passage_digests,
    "dedup-documents": queries.near_duplicate_classes,
    "dedup-embeddings": queries.near_duplicate_embeddings,
    "find-contamination": queries.benchmark_contamination,
    "count-tokens": queries.token_counts,
    "pack": queries.packed_pieces,
}


def main() -> None:
    """Run the selected operator, write its result as Parquet and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(prog="viewlake.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument(
        "--data", required=True, help="folder of the input tables, each <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet location for the result"
    )
    args = parser.parse_args()
    with get_spark_session(f"viewlake {args.operator}") as spark:
        try:
            OPERATORS[args.operator](spark, args.data).write.parquet(args.output)
        finally:
            cleanup_scratch(spark)


if __name__ == "__main__":
    main()
