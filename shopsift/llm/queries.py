"""Queries that run each operator with production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and ``pages``
(page_id, url, html). Queries expressible in plain SQL have a DuckDB equivalent in ``sql/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from shopsift.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    pieces,
    quality,
    toxicity,
    warc,
)
from shopsift.llm.capture_index import build_capture_index
from shopsift.llm.piece_model import load_piece_model
from shopsift.llm.repeated_spans import remove_repeated_spans
from shopsift.llm.training import in_fold
from shopsift.sources.scratch import scratch_path
from shopsift.sources.tables import table_path

# Folds held out from training, as (number of folds, fold index).
LABEL_HOLDOUT_FOLD = (5, 0)
LANGUAGE_HOLDOUT_FOLD = (4, 2)

DEFAULT_MIXTURE = mixing.MixtureConfig(
    domains={
        "editorial": ["src1", "src2", "src3", "src4"],
        "reviews": ["src5", "src6", "src7", "src8", "src9"],
    },
    other_domain="web",
    domain_weights={"web": 5, "editorial": 3, "reviews": 2},
    lang_weights={"en": 3},
    source_weights={"src0": 3, "src1": 2},
    corpus_share=0.8,
    max_epochs=2,
    seed=17,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout fold."""
    return toxicity.fit_toxicity_model(
        read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and the SHA-256 of the deduplicated text."""
    return remove_repeated_spans(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the canonical document among its exact duplicates, their count and the text's SHA-256."""
    duplicates = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the minimum id in its near-duplicate cluster."""
    return near_dedup.find_near_copies(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC files, read them back, and return each record with its merged index position."""
    archives = warc.write_archives(
        read(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    index = warc.resolve_revisits(
        build_capture_index(warc.read_archives(archives, payloads=False))
    )
    history_cols = ["url_key", "position", "capture_no", "changed"]
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *history_cols,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    scores = toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _with_predictions(scores, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and highest-attention passage."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, _read_training_labels(spark, data_dir))
    return _with_predictions(quality.score_quality(docs, model), quality.THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected language, the runner-up and whether the prediction is ambiguous."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return pieces.encode_documents(
        read(spark, data_dir, "documents"), load_piece_model(model_file)
    )


def source_mixture(
    spark: SparkSession, data_dir: str, config: mixing.MixtureConfig = DEFAULT_MIXTURE
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its domain, language, source, epoch and token count."""
    sampled = mixing.mix_sources(read(spark, data_dir, "documents"), config)
    n_tokens = mixing.token_count("row.text").alias("n_tokens")
    return sampled.select(
        "row.doc_id", "domain", "row.lang", "row.source", "epoch", "draw", n_tokens
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~in_fold(*LABEL_HOLDOUT_FOLD))


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(*LABEL_HOLDOUT_FOLD).alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )
