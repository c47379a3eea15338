import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventmart.llm.quality import assess_quality, drop_low_quality, assess_hosts
from tests.llm import brute_force
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SOURCE_COLUMN_DDL = ", source string"
SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b\t", "#é<"], k=n)) for n in range(90)
    ]
    docs = [
        *enumerate(
            [
                *random_texts,
                "la " * 40_000,
                f"{generate_text(1, 8)} x {generate_text(1, 8)}",
            ]
        ),
        *EDGE_CASE_ROWS * 2,
    ]
    result_df = assess_quality(
        make_corpus(spark, [(*doc, None) for doc in docs], SOURCE_COLUMN_DDL)
    )
    expected = [
        (doc_id, *brute_force.compute_text_signals(text)) for doc_id, text in docs
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected]
    assert_same_rows(
        result_df.select("doc_id", *SIGNAL_COLUMNS, "base_failed"), expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_drops_all_pages_of_low_quality_host_unless_host_is_small(spark, as_if_huge):
    page_counts = {f"site{n}.example": (38 - n % 3, 2 + n % 3) for n in range(40)}
    page_counts |= {
        "https://WWW.Spam.example:80/a?b": (3, 27),
        "small.example": (1, 2),
        None: (1, 30),
    }
    pages = [
        (text, source)
        for source, (n_good, n_bad) in page_counts.items()
        for text in [generate_text(1, 40)] * n_good + ["buy$$$ now### " * 3] * n_bad
    ]
    filtered_df = drop_low_quality(
        make_corpus(
            spark,
            [(doc_id, *row) for doc_id, row in enumerate(pages)],
            SOURCE_COLUMN_DDL,
        )
    )
    assert filtered_df.columns == ["doc_id", "text", "source", *COLLIDING_COLUMNS]
    expected = [
        (source, n_good)
        for source, (n_good, _) in page_counts.items()
        if "Spam" not in str(source)
    ]
    assert_same_rows(filtered_df.groupBy("source").count(), expected)


def test_fitted_prior_recovers_generating_beta_distribution(spark):
    rng = np.random.default_rng(1)
    failure_counts = rng.binomial(10, rng.beta(2, 8, size=3000)).tolist()
    rows = [
        (str(host_id), ["symbols"] * (n < n_failed))
        for host_id, n_failed in enumerate(failure_counts)
        for n in range(10)
    ]
    hosts_df = assess_hosts(
        make_df(spark, "host string, failed_rules array<string>", rows)
    )
    rates = collect_sorted_rows(
        hosts_df.select(col("host").cast("int"), "host_failure_rate", "symbols_rate")
    )
    posterior_means = pytest.approx(
        [(n_failed + 2) / (10 + 10) for n_failed in failure_counts], abs=0.02
    )
    assert [row[1] for row in rates] == [row[2] for row in rates] == posterior_means


def test_empty_corpus_returns_no_rows(spark):
    assert drop_low_quality(make_corpus(spark, [], SOURCE_COLUMN_DDL)).collect() == []
