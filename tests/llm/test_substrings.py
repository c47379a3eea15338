import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import array, transform

from eventmart.llm.blocks import BLOCK_BYTES
from eventmart.llm.substrings import remove_repeated_substrings
from eventmart.llm.suffix_sort import _BlindTries, sort_suffixes
from eventmart.session import session_conf
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("depth", [8, 13, 24, 90])
def test_deep_shallow_sort_matches_lexicographic_order(depth):
    rng = random.Random(depth)
    data = b"".join(
        rng.choices([b"\xff\x00", b"a" * 30, b"ab" * 20, "é".encode()], k=150)
    )
    starts = np.arange(len(data) - depth + 1)
    suffixes, ties = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 3, depth
    )
    sort_keys = [(start % 3, data[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(ties) == [
        False,
        *(previous == current for previous, current in zip(sort_keys, sort_keys[1:])),
    ]


def test_large_near_duplicate_bucket_sorts_in_fewer_trie_steps_than_suffixes():
    rng, depth = random.Random(1), 400
    base = rng.randbytes(depth)
    edit_offsets = rng.choices(range(30, depth), k=600)
    data = b"".join(
        base[:offset] + rng.choice([b"\x00", b"\xff"]) + base[offset + 1 :]
        for offset in edit_offsets
    )
    starts = np.arange(0, len(data), depth)
    buckets = starts // (595 * depth)
    with patch.object(
        _BlindTries, "_side", autospec=True, side_effect=_BlindTries._side
    ) as side_spy:
        suffixes, ties = sort_suffixes(
            np.frombuffer(data, np.uint8), starts, buckets, depth
        )
    assert 0 < side_spy.call_count < len(starts)
    sort_keys = [
        (buckets[start // depth], data[start : start + depth]) for start in suffixes
    ]
    assert sorted(suffixes) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(ties) == [
        False,
        *(previous == current for previous, current in zip(sort_keys, sort_keys[1:])),
    ]


@pytest.mark.parametrize(("width", "max_crowd"), [(400, 2000), (50, 3), (9, 2000)])
def test_repeated_substring_removal_matches_brute_force(spark, width, max_crowd):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 90)
    boundary_text = generate_text(3, 400, tuple("xyzw"))
    texts = [
        *(apply_random_edits(base_text, seed, seed % 4) for seed in range(25)),
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(90 + n, n % 5)}"
            for n in range(40)
        ),
        *(
            f"1{boundary_text[:width]}1",
            f"2{boundary_text[:width]}2",
            f"3{boundary_text[1 - width :]}",
            boundary_text[1 - width :],
        ),
        *("z" * width, "y" * (width + 1), "abc" * 3000, generate_text(4, 100) * 2),
    ]
    docs = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[-3:],
        (3, generate_text(5, 100)),
    ]
    with session_conf(spark, {BLOCK_BYTES: "20000"}):
        result_df = remove_repeated_substrings(
            make_corpus(spark, docs), width, max_crowd
        )
    span_bounds = transform("spans", lambda span: array(span["start"], span["end"]))
    expected = brute_force.without_repeated_substrings(docs, width)
    assert_same_rows(
        result_df.withColumn("spans", span_bounds),
        [
            (doc_id, size, list(map(list, spans)), retained)
            for doc_id, size, spans, retained in expected
        ],
    )


@pytest.mark.parametrize(("width", "max_crowd"), [(51, 2000), (51, 3), (2, 3)])
def test_repeated_passage_removal_matches_brute_force(spark, width, max_crowd):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 55, tuple("aéi"))
    boundary_text = generate_text(3, width, tuple("xyz"))
    too_short = generate_text(4, width - 1)
    fragments = generate_text(5, width).split(" ", 1)
    texts = [
        *(apply_random_edits(base_text, seed, seed % 4) for seed in range(25)),
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(90 + n, n % 5)}"
            for n in range(40)
        ),
        *(
            boundary_text,
            f"\n{boundary_text.replace(' ', brute_force.WHITESPACE)} ",
            boundary_text.upper(),
            f"{boundary_text}s",
        ),
        *(
            too_short,
            too_short,
            *fragments,
            " ".join(fragments),
            *[f" {generate_text(6, width)}\n"] * 2,
        ),
        *(
            "z " * width,
            "y " * (width + 1),
            "a b c " * 1000,
            f"{generate_text(7, 100)} " * 2,
        ),
    ]
    docs = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[:5],
        *EDGE_CASE_ROWS[-3:],
        (3, generate_text(8, 100)),
    ]
    with session_conf(spark, {BLOCK_BYTES: "20000"}):
        result_df = remove_repeated_substrings(
            make_corpus(spark, docs), 400, max_crowd, min_words=width
        )
    assert_same_rows(
        [
            (
                doc_id,
                size,
                list(map(tuple, spans)),
                retained,
                list(map(tuple, passages)),
                cleaned,
            )
            for doc_id, size, spans, retained, passages, cleaned in result_df.collect()
        ],
        brute_force.remove_repeated_passages(docs, 400, width),
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, " " * 60), (2, " " * 60)]])
def test_corpus_without_words_has_no_passages(spark, docs):
    result_df = remove_repeated_substrings(make_corpus(spark, docs), min_words=51)
    assert_same_rows(result_df, brute_force.remove_repeated_passages(docs, 400, 51))


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_substrings(make_corpus(spark, [])).collect() == []
