import random

import pytest

from eventmart.llm.language import fit_language_filter, identify_language
from eventmart.llm.queries import predicted_languages
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

LANG_COLUMN_DDL = ", lang string"


def generate_syllables(language_id: int) -> tuple[str, ...]:
    rng = random.Random(language_id)
    return tuple(rng.choice("bdgklmnprstvж") + rng.choice("aeiouy") for _ in range(14))


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a training corpus of 11 synthetic languages, more than fit in one byte of a slot.

    Each text also contains a short quote in the next language.
    """
    quotes = [generate_text(n, 20, generate_syllables((n + 1) % 11)) for n in range(56)]
    rows = [
        (
            n,
            f"{generate_text(n, 400, generate_syllables(n % 11))} {quotes[n]}",
            f"l{n % 11}",
        )
        for n in range(56)
    ]
    return make_corpus(
        spark,
        [*rows, (70, None, "l1"), (71, "123", "digits"), (72, "abc", None)],
        LANG_COLUMN_DDL,
    )


@pytest.mark.parametrize("max_bytes", [64 << 20, 1 << 12], ids=["roomy", "crowded"])
def test_classifies_unseen_texts_even_with_high_false_positive_rate(
    spark, labelled, max_bytes
):
    model = fit_language_filter(labelled, max_bytes=max_bytes)
    assert model.slices.nbytes <= max_bytes
    assert (model.false_positive_rates.min() > 0.1) == (max_bytes == 1 << 12)
    unseen = [
        (n, generate_text(n, 30, generate_syllables(n % 11)).upper())
        for n in range(100, 300)
    ]
    greek_text = generate_text(1, 3000, tuple("αβγδεζηθικλμνξοπρστυφχψω"))
    *predictions, greek_prediction = collect_sorted_rows(
        identify_language(make_corpus(spark, [*unseen, (999, greek_text)]), model)
    )
    assert [row[1] for row in predictions] == [f"l{n % 11}" for n, _ in unseen]
    assert greek_prediction[2] < 0.1 < min(row[2] for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, labelled):
    docs = [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS, (1, "12 + 3 😀"), (2, "中")]
    predictions = collect_sorted_rows(
        identify_language(make_corpus(spark, docs), fit_language_filter(labelled))
    )
    assert len(predictions) == len(docs) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert {doc_id for doc_id, language, _ in predictions if language == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert (2, "l0", 0.0) in predictions


def test_all_texts_are_undetermined_without_training_data(spark):
    model = fit_language_filter(make_corpus(spark, [], LANG_COLUMN_DDL))
    assert_same_rows(
        identify_language(make_corpus(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )
    assert identify_language(make_corpus(spark, []), model).collect() == []


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out_df = (
        predicted_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98
