import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from eventmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from eventmart.llm.packing_plan import PackingPattern, plan_packing
from eventmart.llm.queries import PACKING_TOKENIZER
from eventmart.llm.segments import get_vocabulary_path
from eventmart.session import session_conf
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic texts that exercise tokenization across word boundaries.
EDGE_CASE_TEXTS = [
    "It's  <|endoftext|>x, 'll A.'S\n\n\nb ...!",
    "e ́a\ń ≠ ΟΣ. 12,5 z\x85y",
]


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 7) | st.just(10**12)))
def test_plan_packs_every_piece_once_within_capacity(histogram):
    packed_counts = Counter()
    for pattern in plan_packing(histogram, 40):
        assert sum(pattern.lengths) <= 40 and pattern.count > 0
        for length in pattern.lengths:
            packed_counts[length] += pattern.count
    assert packed_counts == histogram


def test_exact_complements_use_fewer_sequences_than_best_fit():
    plan = plan_packing({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert [PackingPattern(tuple(sorted(p.lengths)), p.count) for p in plan] == [
        PackingPattern((23, 26, 51), 6),
        PackingPattern((23, 23, 27, 27), 3),
    ]


def test_pieces_without_a_complement_are_packed_by_best_fit():
    assert set(plan_packing({60: 1, 48: 3, 38: 1}, 101)) == {
        PackingPattern((60, 38), 1),
        PackingPattern((48, 48), 1),
        PackingPattern((48,), 1),
    }


@pytest.mark.parametrize("median", [40, 250, 600])
def test_packing_is_near_optimal_for_lognormal_lengths(median):
    token_counts = np.random.default_rng(1).lognormal(math.log(median), 1, 200_000)
    lengths = token_counts.astype(int) % 2048 + 1
    n_sequences = sum(
        pattern.count for pattern in plan_packing(Counter(lengths.tolist()), 2048)
    )
    assert n_sequences <= 1.001 * lengths.sum() / 2048


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(spark, name):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) + "." for n in range(60))]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS, *EDGE_CASE_ROWS[:5]]
    expected = brute_force.tokenize_into_pieces(docs, get_vocabulary_path(name), 64)
    packed = pack_pieces(
        tokenize_and_split(make_corpus(spark, docs), get_vocabulary_path(name), 64), 64
    )
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(list)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert offset == len(sequences[sequence_id]) and offset + len(ids) <= 64
        sequences[sequence_id] += ids
    assert_same_rows(
        assemble_sequences(packed).select("sequence_id", "ids"), sequences.items()
    )


def test_skewed_piece_lengths_are_distributed_across_tasks(spark):
    columns = ("if(id % 3 = 0, 7, 3) AS length", "1 AS rank", "2 AS row")
    pieces = spark.range(90_000).selectExpr(*columns)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        packed = (
            pack_pieces(pieces, 13).withColumn("task", spark_partition_id()).toPandas()
        )
    assert packed.task.value_counts().max() < len(packed) / 4
    assert list(packed.groupby("sequence_id").length.sum().unique()) == [13]
    assert not packed.duplicated(["sequence_id", "offset"]).any()


def test_empty_corpus_returns_no_rows_and_oversized_piece_raises(spark):
    empty_df = tokenize_and_split(
        make_corpus(spark, []), get_vocabulary_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(empty_df).collect() == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.range(1, 20).toDF("length"), 8)
