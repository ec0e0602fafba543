"""The corpus operators applied to a folder that holds ``documents.parquet`` and ``labels.parquet``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    packing,
    personal_data,
    quality,
    secret_scan,
    suffix_dedup,
    toxicity,
)
from quayside.runtime import repartition_small_input

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, which has ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the rest."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.remove_duplicate_substrings(
        read_documents(spark, folder)
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    return jaccard_join.find_near_duplicate_groups(read_documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the size of its exact-duplicate group and the document retained from that group."""
    return exact_dedup.mark_exact_duplicates(read_documents(spark, folder))


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and its decoded text."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    return bpe.encode_and_decode(
        _read_repartitioned_documents(spark, folder), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(_read_repartitioned_documents(spark, folder))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` and return each piece's position with a checksum of its token ids."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    pieces = packing.tokenize_and_split(
        documents, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    return span_report(
        secret_scan.find_secrets(_read_repartitioned_documents(spark, folder)),
        secret_scan.PATTERN_KINDS,
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data spans detected in each document."""
    return span_report(
        personal_data.find_personal_data(_read_repartitioned_documents(spark, folder)),
        personal_data.PATTERN_KINDS,
    )


def span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return a count per kind in ``kinds``, a hash of those spans, and all spans formatted as ``kind:start:end``."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the documents from training."""
    documents = read_documents(spark, folder)
    is_holdout = _in_fold(2, folds=4)
    model = toxicity.fit_toxicity(
        documents, _read_training_labels(spark, folder, "toxic", is_holdout)
    )
    return _select_predictions(
        toxicity.score_toxicity(documents, model), is_holdout, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, holding out a third of the documents from training."""
    documents = read_documents(spark, folder)
    scored = quality.score_quality(documents, train_quality_model(documents, folder))
    return _select_predictions(scored, _is_quality_holdout(), QUALITY_THRESHOLD)


def train_quality_model(documents: DataFrame, folder: str) -> quality.TreeEnsemble:
    """Train the quality classifier on ``documents`` using the labels in ``folder``, excluding the holdout set."""
    return quality.fit_quality(
        documents,
        _read_training_labels(
            documents.sparkSession, folder, "quality", _is_quality_holdout()
        ),
    )


def _read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus for expensive per-row work, repartitioning a single small file so it does not run as one task."""
    documents = read_documents(spark, folder)
    return (
        repartition_small_input(documents)
        if len(documents.inputFiles()) == 1
        else documents
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        spark.read.parquet(f"{folder}/labels.parquet")
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def _resolve_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
