"""Tests for the predefined queries with production parameters, on realistic data with edge cases."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit
from sentencepiece import SentencePieceProcessor

from eventmart.llm import queries
from eventmart.llm.segments import get_vocabulary_path
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

METADATA_COLUMN_TYPES = {"lang": "string", "source": "string", "n_chars": "long"}


def write_documents(docs, output_dir) -> str:
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in METADATA_COLUMN_TYPES.items()
    }
    docs.withColumns(null_columns).write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def docs(data_root):
    table = pq.read_table(
        data_root / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    )
    article = "\n".join(generate_text(seed, 30) for seed in range(10))
    # The contact details are synthetic test data.
    pii_text = "😀 ann@example.org, +1 202 555 0143, 192.0.2.1, 4111 1111 1111 1111"
    license_notices = "SPDX-License-Identifier: MIT\nLicense: GPL-3.0"
    synthetic_texts = [
        article,
        article,
        apply_random_edits(article, 1, 2),
        pii_text,
        license_notices,
    ]
    return [
        *collect_sorted_rows(table),
        *enumerate(synthetic_texts, start=-99),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[:4],
    ]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    return write_documents(make_corpus(spark, docs), tmp_path_factory.mktemp("corpus"))


def test_near_duplicate_components(spark, docs, folder):
    result_df = queries.near_duplicate_components(spark, folder).drop("component_size")
    assert_same_rows(result_df, brute_force.find_jaccard_components(docs, 4, "0.85"))


def test_deduplicated_lines(spark, docs, folder):
    result_df = queries.deduplicated_lines(spark, folder)
    assert_same_rows(result_df, brute_force.remove_repeated_lines(docs, 3))


def test_quality_verdicts(spark, docs, folder):
    result_df = queries.quality_verdicts(spark, folder)
    signals = [
        (doc_id, *brute_force.compute_text_signals(text)) for doc_id, text in docs
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in signals]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert (
        result_df.filter("kept").count()
        > 0.9 * result_df.filter("NOT base_failed").count()
    )


def test_detected_licenses(spark, docs, folder):
    actual = collect_sorted_rows(queries.detected_licenses(spark, folder))
    assert (
        len(actual) == len(docs)
        and (-95, "GPL-3.0,MIT", "GPL-3.0", "copyleft", "line") in actual
    )


def test_repeated_substrings(spark, docs, folder):
    reference_rows = brute_force.remove_repeated_passages(docs, 400, 51)
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        + (
            sum(end - start for start, end in passages),
            len(passages),
            sha256(cleaned).hexdigest(),
        )
        for doc_id, size, spans, retained, passages, cleaned in reference_rows
    ]
    assert_same_rows(queries.repeated_substrings(spark, folder), expected)


def test_removes_shared_passage_over_50_words_but_under_400_bytes(spark, tmp_path):
    long_passage, short_passage = (
        " ".join(f"{n_words}w{n}" for n in range(n_words)) for n_words in (51, 50)
    )
    texts = [
        f"a {long_passage} b",
        f"c {long_passage} d",
        f"e {short_passage} f",
        f"g {short_passage} h",
    ]
    folder = write_documents(make_corpus(spark, enumerate(texts)), tmp_path)
    result_df = queries.repeated_substrings(spark, folder)
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_passage_bytes", "cleaned_sha256"),
        [
            (
                doc_id,
                0,
                len(texts[doc_id]) - len(cleaned),
                sha256(cleaned.encode()).hexdigest(),
            )
            for doc_id, cleaned in enumerate(["a  b", "c  d", *texts[2:]])
        ],
    )


def test_personal_data(spark, docs, folder):
    def summarize_spans(spans):
        counts = (
            sum(span["kind"] == kind for span in spans)
            for kind in brute_force.BASE_PII_RULES
        )
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        return *counts, sha256(serialized.encode()).hexdigest()

    expected = [
        (doc_id, *summarize_spans(brute_force.find_base_pii_spans(text or "")))
        for doc_id, text in docs
    ]
    assert_same_rows(queries.personal_data(spark, folder).drop("spans"), expected)


def test_encoded_pieces(spark, docs, folder):
    model = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(queries.PIECE_MODEL))
    )
    encoded = [(doc_id, model.encode(text or "")) for doc_id, text in docs]
    expected = [
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded
    ]
    assert_same_rows(queries.encoded_pieces(spark, folder), expected)


def test_packed_pieces(spark, docs, folder):
    result_df = queries.packed_pieces(spark, folder)
    pieces = brute_force.tokenize_into_pieces(
        docs, get_vocabulary_path(queries.PACKING_TOKENIZER), 2048
    )
    assert_same_rows(
        result_df.drop("sequence_id", "offset"), [piece[:-1] for piece in pieces]
    )
    sequence_lengths = [
        n_tokens
        for _, n_tokens in collect_sorted_rows(
            result_df.groupBy("sequence_id").sum("length")
        )
    ]
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) < sum(sequence_lengths) / 2048 + 2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.deduplicated_lines,
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.detected_licenses,
        queries.repeated_substrings,
        queries.personal_data,
        queries.encoded_pieces,
        queries.packed_pieces,
    ],
)
def test_returns_one_row_per_document_with_invalid_utf8(spark, tmp_path, query):
    # The corrupted bytes are synthetic test data.
    invalid_utf8 = lit(b"\xff a@example.org \xed\xa0\x80\n\xe4\xb8").cast("string")
    docs = make_corpus(
        spark, enumerate([generate_text(1, 90), generate_text(1, 91), ""])
    )
    folder = write_documents(
        docs.withColumn("text", concat(invalid_utf8, "text", invalid_utf8)), tmp_path
    )
    assert sorted(row.doc_id for row in query(spark, folder).collect()) == [0, 1, 2]
