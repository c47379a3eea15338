import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from eventmart.llm import jaccard
from eventmart.llm.blocks import BLOCK_BYTES, MAX_DIRECT_BLOCKS, TextBlocks
from eventmart.llm.jaccard import (
    count_similar_docs,
    drop_near_duplicates,
    jaccard_components,
)
from eventmart.session import session_conf
from tests.llm import brute_force
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_near_duplicate_texts() -> list[str]:
    """Build a large cluster, a chain of overlapping texts, a template cluster and shared boilerplate."""
    base = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    footer = generate_text(3, 60)
    return [
        *(apply_random_edits(base, seed, seed % 7) for seed in range(150)),
        *(
            " ".join(chain_words[start : start + 100])
            for start in (*range(0, 150, 7), 200, 207)
        ),
        *(f"page{number} {footer}" for number in range(30)),
        *(f"{generate_text(100 + size, size)} {footer}" for size in range(2, 40)),
        *("Few  WORDS", "few\nwords ", "few words more", "FEW Wörds", "few WÖrds"),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_texts"),
    [(4, "0.85", 4), (5, "0.8", 500), (1, "0.5", 30)],
)
def test_components_match_brute_force(spark, width, threshold, tile_texts):
    docs = [
        *enumerate(make_near_duplicate_texts()),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[:4],
        (None, generate_text(1, 120)),
        (5, "other"),
    ]
    with session_conf(spark, {BLOCK_BYTES: "20000"}):
        result_df = jaccard_components(
            make_corpus(spark, docs), width, float(threshold), tile_texts
        )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.find_jaccard_components(docs, width, threshold),
    )


def test_components_match_brute_force_with_relayed_counting(spark):
    docs = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    with session_conf(spark, {BLOCK_BYTES: "20000", MAX_DIRECT_BLOCKS: "0"}):
        result_df = jaccard_components(make_corpus(spark, docs))
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.find_jaccard_components(docs, 5, "0.8"),
    )


def test_similar_pairs_are_counted_once_across_tiles(spark):
    docs = [
        *enumerate(make_near_duplicate_texts()),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[:4],
    ]
    _, pairs = brute_force.find_jaccard_pairs(docs, 5, "0.8")
    degrees = Counter(index for pair in pairs for index in pair)
    expected = [(doc_id, degrees[index]) for index, (doc_id, _) in enumerate(docs)]
    assert_same_rows(
        count_similar_docs(make_corpus(spark, docs), tile_texts=20), expected
    )


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    at_threshold = [(4, make_numbered_text("a", 24)), (3, make_numbered_text("a", 20))]
    below_threshold = [
        (5, make_numbered_text("b", 28)),
        (6, make_numbered_text("b", 23)),
    ]
    docs = [
        *at_threshold,
        *at_threshold,
        *below_threshold,
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(make_corpus(spark, docs))
    assert deduped_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_same_rows(
        deduped_df.select("doc_id", "doc_key"),
        [(n, "mine") for n in (None, 3, 5, 6, 7, 8)],
    )


def test_verifies_near_threshold_candidates_without_rereading_sets_per_pair():
    rng = random.Random(1)
    sets = [set(rng.sample(range(200), 170)) | {1000 + n // 2} for n in range(400)]
    tile_rows = [
        {
            "cell": 0,
            "central": 0,
            "member": n,
            "group": n,
            "size": 171,
            "shared": sorted(shingles),
        }
        for n, shingles in enumerate(sets)
    ]
    tile = pa.Table.from_pylist(
        [row | {"positions": list(range(35))} for row in tile_rows]
    )
    with patch.object(jaccard, "ranges", wraps=jaccard.ranges) as ranges_spy:
        edges = jaccard._Tile(tile, Fraction(4, 5)).forest()
    assert sum(call.args[1].sum() for call in ranges_spy.call_args_list) < 3 * sum(
        map(len, sets)
    )

    roots = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
            roots_to_merge = (roots[i], roots[j])
            roots = [
                min(roots_to_merge) if root in roots_to_merge else root
                for root in roots
            ]
    expected = [
        (0, member, root) for member, root in enumerate(roots) if member != root
    ]
    assert 0 < len(expected) < len(sets) / 2
    assert_same_rows(edges, expected)


def test_different_subsets_of_long_text_are_assigned_to_few_cells(spark):
    rng, threshold = random.Random(2), Fraction(4, 5)
    vocabulary = [f"word{number}" for number in range(2000)]
    texts = [
        " ".join(rng.sample(vocabulary[10 * n :], 1800 - 9 * n)) for n in range(100)
    ]
    sets = jaccard._build_ordered_sets(
        TextBlocks(make_corpus(spark, enumerate(texts))), 1, threshold
    )
    assert jaccard._seats(sets, threshold, 500).count < 8 * len(texts)


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
