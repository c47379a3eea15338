import random

import pytest

from eventmart.llm.lines import drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines_removed")


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c", "d", "", " "]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(150)]
    long_text = "\n".join(str(number % 30_000) for number in range(50_000))
    docs += [*EDGE_CASE_ROWS, (500, long_text)]
    result_df = drop_repeated_lines(make_corpus(spark, docs), min_lines)
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.remove_repeated_lines(docs, min_lines),
    )

    # These lines all have a high document frequency, which would mask a run missed by winnowing.
    line_only_options = {"min_lines": min_lines, "min_words": 10**9, "min_docs": 10**9}
    result_df = drop_repeated_lines(
        make_corpus(spark, docs), **line_only_options
    ).select(*RESULT_COLUMNS)
    assert_same_rows(
        result_df, brute_force.remove_repeated_lines(docs, **line_only_options)
    )


def test_removes_long_repeated_passages_of_one_or_two_lines(spark):
    long_line = generate_text(1, 60)
    line_pair = f"{generate_text(2, 12)}\n\n{generate_text(3, 8)}"
    short_passage = f"{generate_text(4, 12)}\n{generate_text(5, 7)}".replace(
        " ", " \t "
    )
    repeated_line = generate_text(6, 20)
    docs = [
        (1, f"one\n{long_line}\ntwo\n{line_pair}\nthree\n{short_passage}"),
        (2, f"four\n {long_line}\r\nfive"),
        (3, f"six\n{line_pair}\nseven\n{short_passage}"),
        (4, f"{repeated_line}\neight\n{repeated_line}"),
        (None, long_line),
    ]
    assert_same_rows(
        drop_repeated_lines(make_corpus(spark, [*docs, docs[0]])).select(
            *RESULT_COLUMNS
        ),
        [
            *[(*docs[0], 0)] * 2,
            (2, "four\nfive", 1),
            (3, f"six\nseven\n{short_passage}", 3),
            (4, f"{repeated_line}\neight", 1),
            (None, "", 1),
        ],
    )


def test_removes_short_line_shared_by_ten_documents(spark, as_if_huge):
    at_threshold = [(n, f"Subscribe\npage {n}") for n in range(10)]
    below_threshold = [(n, f"Thanks\npage {n}\nThanks") for n in range(10, 19)] * 2
    assert_same_rows(
        drop_repeated_lines(make_corpus(spark, at_threshold + below_threshold)).select(
            *RESULT_COLUMNS
        ),
        [(*doc, 0) for doc in (at_threshold[0], *below_threshold)]
        + [(n, f"page {n}", 1) for n in range(1, 10)],
    )


@pytest.mark.parametrize("limits", [(3, 20, 10), (5, 30, 40)])
def test_combined_line_word_and_document_thresholds_match_brute_force(spark, limits):
    rng = random.Random(0)
    lines = [
        generate_text(seed, rng.choice([0, 1, 3, 9, 11, 19, 20, 35]))
        for seed in range(600)
    ]
    starts = [rng.randrange(rng.choice([30, 600])) for _ in range(300)]
    docs = [
        (n, "\n".join(lines[start : start + rng.randrange(7)]))
        for n, start in enumerate(starts)
    ]
    result_df = drop_repeated_lines(make_corpus(spark, docs), *limits)
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.remove_repeated_lines(docs, *limits),
    )


def test_keeps_first_occurrence_and_treats_duplicate_rows_as_one_document(
    spark, as_if_huge
):
    first = (1, "menu\nabout\ncontact\nhello")
    second = (2, "bye\nmenu\n\nabout\ncontact\n")
    result_df = drop_repeated_lines(
        make_corpus(spark, [first, first, *[second] * 50, (3, "menu\nabout")])
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "n_lines_removed",
    ]
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        [*[(*first, 0)] * 2, *[(2, "bye\n", 4)] * 50, (3, "menu\nabout", 0)],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).collect() == []
