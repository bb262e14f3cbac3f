"""Run one corpus tool over a folder of Parquet tables and write its whole result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import plans
from skyledger.session import build_session

TOKENIZER_PLANS = (plans.byte_bpe_round_trip, plans.piece_token_counts)
TOOLS = (
    plans.license_matches,
    plans.document_languages,
    plans.toxicity_scores,
    plans.benchmark_overlap,
    plans.trigram_scores,
    plans.secret_spans,
    plans.near_duplicate_documents,
    plans.near_duplicate_embeddings,
    *TOKENIZER_PLANS,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the tool specified in `argv`. Fails without overwriting if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    tool = options.pop("tool")
    output = options.pop("output")
    tool(spark or build_session(tool.__name__), **options).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="TOOL")
    for tool in TOOLS:
        subparser = subparsers.add_parser(
            tool.__name__, help=tool.__doc__, description=tool.__doc__
        )
        subparser.add_argument(
            "data_dir", metavar="TABLES", help="the folder of the input tables"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result"
        )
        if tool in TOKENIZER_PLANS:
            subparser.add_argument(
                "--tokenizer-dir",
                help="the folder of the vocabularies; by default TOKENIZER_DIR",
            )
        subparser.set_defaults(tool=tool)
    return parser
