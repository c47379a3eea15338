import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventmart.llm.arrays import to_code_points, hash_ngrams
from eventmart.llm.syncmers import (
    Syncmers,
    compare,
    fingerprint_texts,
    fingerprint_similarity,
    find_shared_passages,
)
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
)
from tests.support import collect_sorted_rows


def compute_similarity(left: str, right: str) -> float:
    return compare(*Syncmers().fingerprints([left, right]))


def test_anchors_are_kmers_with_minimum_smer_at_either_end():
    texts = [generate_text(1, 80), "", "short", "a" * 30, "😀" + generate_text(2, 40)]
    expected = []
    for text_index, text in enumerate(texts):
        for offset in range(len(text) - 11):
            smer_hashes = hash_ngrams(
                to_code_points([text[offset : offset + 12]])[0], 3
            )
            expected += [(text_index, offset)] * (
                smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])
            )
    text, positions, _ = Syncmers(12, 3).anchors(texts)
    assert list(zip(text, positions)) == expected
    assert np.diff(positions[text == 0]).max() <= 12 - 3


def test_similarity_tracks_overlap_fraction_regardless_of_position():
    text = generate_text(1, 2000)
    unrelated_text = generate_text(2, 2000)
    split_index = len(text) * 3 // 4
    assert compute_similarity(
        text, text[:split_index] + unrelated_text[split_index:]
    ) == pytest.approx(0.75, abs=0.03)
    assert 0.98 < compute_similarity(text, text[split_index:] + text[:split_index]) < 1
    assert 0.99 < compute_similarity(text, text + ".") < 1
    assert compute_similarity(text, unrelated_text) == 0
    assert compute_similarity("ab" * 4000, "ab" * 2000) == pytest.approx(
        2 / 3, abs=0.01
    )


def test_identical_texts_have_same_fingerprint_regardless_of_adjacent_rows(spark):
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, *reversed(EDGE_CASE_ROWS)])
    docs_df = docs_df.withColumns(
        dict.fromkeys(("twin", "original", "fingerprint"), col("text"))
    )
    result_df = fingerprint_texts(docs_df, against=["twin"])
    added_columns = ["fingerprint", "twin_fingerprint", "near_twin"]
    assert result_df.columns == [
        "doc_id",
        *COLLIDING_COLUMNS,
        "original",
        *added_columns,
    ]
    similarity_columns = [
        fingerprint_similarity("fingerprint", other)
        for other in (added_columns[1], lit(None).cast("string"))
    ]
    for text, *actual in collect_sorted_rows(
        result_df.select("original", *added_columns, *similarity_columns)
    ):
        assert actual == [*Syncmers().fingerprints([text or ""] * 2), 1.0, 1.0, None]
    assert fingerprint_texts(make_corpus(spark, [])).collect() == []


def test_locates_shared_passage_in_both_documents(spark):
    source_prefix = generate_text(1, 50) + "|"
    passage = generate_text(2, 200)
    copy_prefix = generate_text(3, 120) + "/"
    copy_doc = (2, copy_prefix + passage + "?" + generate_text(4, 30))
    docs = [(1, source_prefix + passage), copy_doc, copy_doc, *EDGE_CASE_ROWS[:5]]
    [(doc_id, start, end, source_id, source_start, _)] = collect_sorted_rows(
        find_shared_passages(make_corpus(spark, docs))
    )
    assert (doc_id, source_id, start - source_start) == (
        2,
        1,
        len(copy_prefix) - len(source_prefix),
    )
    assert (
        0 <= start - len(copy_prefix) < 20
        and 0 <= len(copy_prefix + passage) - end < 20
    )
    assert find_shared_passages(make_corpus(spark, [])).collect() == []
