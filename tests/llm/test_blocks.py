from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from eventmart.llm.arrays import mix64
from eventmart.llm.blocks import BLOCK_BYTES, MAX_DIRECT_BLOCKS, TextBlocks
from eventmart.llm.counting import RelayedCounter
from eventmart.session import session_conf
from tests.llm.corpora import make_corpus
from tests.support import assert_same_rows, measured_work

DIRECT, RELAYED = {}, {MAX_DIRECT_BLOCKS: "0"}


def count_numbers(blocks: TextBlocks) -> DataFrame:
    """Parse texts as lists of integers and return each occurrence with its corpus-wide count."""

    def extract_features(texts):
        numbers = np.array(" ".join(texts.to_pylist()).split(), np.int64)
        return SimpleNamespace(numbers=numbers, hashes=mix64(numbers.view(np.uint64)))

    def build_result(block, features, counts):
        return pa.table({"number": features.numbers, "n": counts})

    return blocks.map_with_counts(extract_features, build_result, "number long, n int")


def test_relayed_counts_match_direct_counts_with_less_shuffle(spark):
    texts = [
        " ".join(map(str, [7, 7, *range(150 * n, 150 * n + 200)])) for n in range(600)
    ]
    docs = make_corpus(spark, enumerate([*texts, *texts[:9], None, ""]))
    numbers = [int(word) for text in texts for word in text.split()]
    expected_counts = Counter(numbers)
    shuffle_sizes = []
    for route in (DIRECT, RELAYED):
        with session_conf(spark, {BLOCK_BYTES: "4000", **route}):
            result_df = count_numbers(TextBlocks(docs))
        with measured_work(spark) as metrics:
            assert_same_rows(
                result_df, [(number, expected_counts[number]) for number in numbers]
            )
        shuffle_sizes.append(metrics.shuffled)
    assert shuffle_sizes[1] < shuffle_sizes[0] / 3


@pytest.mark.parametrize("route", [DIRECT, RELAYED], ids=["direct", "relayed"])
def test_handles_blocks_without_features_or_duplicates(spark, route):
    with session_conf(spark, route):
        blocks = TextBlocks(
            make_corpus(spark, enumerate([None, " ", "  ", "\n", "1 2"]))
        )
    assert_same_rows(count_numbers(blocks), [(1, 1), (2, 1)])


def test_messages_batch_many_features_with_millions_of_blocks():
    counter = RelayedCounter(12_000_000)
    hashes = mix64(np.arange(1_000_000, dtype=np.uint64))
    messages = counter.requests(
        11_999_999, *np.unique(counter.slots(hashes), return_counts=True)
    )
    assert len(messages) < 3_500
