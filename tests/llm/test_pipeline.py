from pathlib import Path

import corpus_pipeline
from eventmart.llm.documents import COLUMNS
from eventmart.scratch import materialize, get_scratch_dir
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, list_subfolders, collect_sorted_rows

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    footer = "\n".join(generate_text(seed, 9) for seed in (11, 12, 13))
    article = generate_text(1, 200)
    other_article = generate_text(2, 60)
    letter = generate_text(3, 40)
    texts = {
        1: f"{other_article}\n{footer}",
        2: f"{article}\n{footer}",
        3: footer,
        4: f"{article} indeed",
        5: "spam " * 50,
        # The email address is synthetic test data.
        6: f"{letter} ann@example.org",
        **dict(EDGE_CASE_ROWS),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df, doc_ids_by_stage = (
        make_corpus(spark, [*rows, rows[0]], EXTRA_COLUMNS_DDL),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == list(COLUMNS)
        doc_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
                if doc_id in range(9)
            ]
        )
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, 6],
        [1, 1, 2, 4, 6],
        [1, 2, 6],
        [1, 2, 6],
    ]

    expected_texts = {
        1: texts[1],
        2: article,
        6: f"{letter} [EMAIL]",
        **dict(EDGE_CASE_ROWS[5:]),
    }
    assert_same_rows(
        docs_df,
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in expected_texts.items()
        ],
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert_same_rows(
        pieces_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_texts],
    )


def test_deduplicates_long_or_frequent_passages_of_one_or_two_lines(spark):
    long_line = generate_text(21, 60)
    line_pair = f"{generate_text(22, 15)}\n{generate_text(23, 15)}"
    banner = generate_text(24, 5)
    shared_passages = [long_line] * 2 + [line_pair] * 2 + [banner] * 10
    texts = {
        doc_id: f"{generate_text(doc_id, 80)}\n{passage}"
        for doc_id, passage in enumerate(shared_passages)
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in {**texts, 99: long_line}.items()
    ]
    docs_df = make_corpus(spark, rows, EXTRA_COLUMNS_DDL)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialize(stage(spark, docs_df, ""))

    expected_texts = {
        doc_id: text if doc_id in (0, 2, 4) else generate_text(doc_id, 80)
        for doc_id, text in texts.items()
    }
    assert_same_rows(
        docs_df,
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in expected_texts.items()
        ],
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    make_corpus(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    initial_subfolders = list_subfolders(scratch_dir)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list_subfolders(scratch_dir)) == len(initial_subfolders) + 1
