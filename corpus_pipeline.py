"""Convert raw documents to token ids for training: `spark-submit corpus_pipeline.py TABLES OUTPUT`.

TABLES is a directory containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import stages
from skyledger.llm.plans import read_table
from skyledger.llm.tables import ScratchSpace
from skyledger.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secrets", stages.mask_secrets),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result as Parquet in the shared scratch directory."""
    scratch = ScratchSpace(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
        scratch.drop(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
