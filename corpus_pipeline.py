"""Pipeline that converts raw documents into token IDs for a training mixture.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the ``documents`` schema. Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shopsift.llm import exact_dedup, mixing, near_dedup, pieces, queries, toxicity
from shopsift.llm.frames import stored
from shopsift.llm.piece_model import load_piece_model
from shopsift.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the first occurrence."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the mixture weights. A document sampled in two epochs appears twice."""
    return mixing.mix_sources(docs, queries.DEFAULT_MIXTURE).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and verify that they decode to the original text."""
    return pieces.encode_documents(docs, load_piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run_pipeline(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
