"""Queries that run each operator with production parameters on a folder's `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from eventmart.llm.documents import read_documents
from eventmart.llm.jaccard import jaccard_components
from eventmart.llm.language import fit_language_filter, identify_language
from eventmart.llm.licenses import scan_licenses
from eventmart.llm.lines import drop_repeated_lines
from eventmart.llm.packing import tokenize_and_split, pack_pieces
from eventmart.llm.pieces import encode_pieces
from eventmart.llm.pii import find_pii, fit_pii_detector
from eventmart.llm.pii_examples import generate_synthetic_examples
from eventmart.llm.quality import assess_quality
from eventmart.llm.segments import get_vocabulary_path
from eventmart.llm.substrings import remove_repeated_substrings

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    components = jaccard_components(
        read_documents(spark, folder), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long or widely shared runs of lines that already occur earlier in the corpus."""
    return drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, failed rules and host-level result."""
    return assess_quality(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a `held_out` quarter of them from training.

    A document with a null ID has no fold, so it is in neither the training nor the holdout set.
    """
    docs = read_documents(spark, folder)
    fold = crc32(col("doc_id").cast("string")) % 4
    predictions = identify_language(docs, fit_language_filter(docs.filter(fold != 2)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def detected_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses (full texts or notices) and the most restrictive one."""
    licenses = scan_licenses(read_documents(spark, folder))
    return licenses.withColumn("license_ids", array_join("license_ids", ","))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each text's repeated substrings of at least 400 bytes and hash the remaining text.

    Also measure repeated passages of over 50 words, regardless of byte length, and hash the text
    with both kinds of repeat removed.
    """
    deduplicated = remove_repeated_substrings(
        read_documents(spark, folder), min_bytes=400, min_words=51
    )

    def sum_span_bytes(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )

    return deduplicated.select(
        "doc_id",
        "n_bytes",
        sum_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        sum_span_bytes("passages").alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
        sha2("cleaned", 256).alias("cleaned_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of the base rule spans."""
    detections = find_pii(
        read_documents(spark, folder),
        fit_pii_detector(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to the original text."""
    return encode_pieces(
        read_documents(spark, folder), get_vocabulary_path(PIECE_MODEL)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    docs = read_documents(spark, folder)
    tokenizer_path = get_vocabulary_path(PACKING_TOKENIZER)
    return pack_pieces(tokenize_and_split(docs, tokenizer_path, with_ids=False))
