"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

With all sets sorted by ascending shingle frequency, two similar sets must share a shingle in a
short prefix. Texts with the same prefix and size pass and fail every filter together, so filters
run on these groups and only the candidate pairs are expanded to members and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Pairs are never materialized as rows. Groups that share a prefix shingle are assigned to the same
*cell*. Each task joins one bounded *tile* of a cell and emits one row per member.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from eventmart.functions.ids import null_to_zero
from eventmart.llm.arrays import (
    mix64,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    ranges,
    flatten_list_array,
)
from eventmart.llm.blocks import TextBlocks
from eventmart.llm.documents import doc_key, materialize_with_metrics
from eventmart.llm.expressions import index_range
from eventmart.llm.grouping import shard_of, sharded_join, with_group_aggregates
from eventmart.operators.components import connected_components
from eventmart.scratch import Measured, materialize_and_clean_up

_SHINGLES_PER_POSTING = 500
_EDGES_PER_TASK = 500_000
_FREQUENT_ELEMENT_RATIO = 1 / 32
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class _ShingleSets:
    hashes: np.ndarray
    sizes: np.ndarray


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_texts: int = 500,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least `threshold`.

    A document's set is its distinct n-grams of `shingle_words` words, compared as 64-bit hashes.
    Words are split on ASCII whitespace, with A-Z lowercased. A shorter text is one shingle. A task
    holds about twice `tile_texts` texts at most, fewer if they are long; results are unaffected.

    Returns per input row `doc_id`, `doc_key`, `n_shingles`, `component_id` (the component's minimum
    id), `component_size` and `is_first`, which marks one document of each component. A null or
    blank text matches nothing. Rows are separate documents even if they share an id. Null ids sort
    last. Other input columns are ignored.
    """
    bound = _threshold_to_fraction(shingle_words, threshold)
    rows = materialize_and_clean_up(
        lambda: _assign_components(TextBlocks(docs), shingle_words, bound, tile_texts)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    aggregated = with_group_aggregates(
        rows, "component", ["row"], first=(F.min, sort_key), n=(F.sum, lit(1))
    )
    return aggregated.select(
        "doc_id",
        doc_key(col("text_key")),
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("n").alias("component_size"),
        (sort_key == col("first")).alias("is_first"),
    )


def count_similar_docs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_texts: int = 500,
) -> DataFrame:
    """Return `doc_id` and `n_links`, the number of other similar rows, for each input row.

    Every candidate pair must be verified, in bounded tiles, so the cost is quadratic in the size of
    a near-duplicate cluster. Exact duplicates add no cost. Similarity and edge cases are handled as
    in `jaccard_components`.
    """
    bound = _threshold_to_fraction(shingle_words, threshold)

    def count_links() -> DataFrame:
        blocks = TextBlocks(docs)
        copy_counts = blocks.rows.groupBy("text_key").agg(F.count("*").alias("copies"))
        texts = materialize_with_metrics(
            _build_ordered_sets(blocks, shingle_words, bound).join(
                copy_counts, "text_key"
            )
        ).rows
        assignments = _seats(texts, bound, tile_texts).rows.withColumn(
            "settled", lit(False)
        )
        tiles = _group_by_tile(_assign_tiles(assignments, tile_texts), texts)
        link_counts = tiles.applyInArrow(
            lambda rows: _Tile(rows, bound).counts(), "member long, n long"
        )
        totals = texts.join(
            link_counts.groupBy("member").agg(F.sum("n").alias("n")), "member", "left"
        )
        n_links = when(
            col("size") > 0, null_to_zero("n") + col("copies") - 1
        ).otherwise(0)
        per_text = totals.select("text_key", n_links.alias("n_links"))
        return blocks.per_row(per_text).select("doc_id", "n_links")

    return materialize_and_clean_up(count_links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each component from `jaccard_components`, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    representatives = jaccard_components(docs, shingle_words, threshold).where(
        "is_first"
    )
    dedup_window = Window.partitionBy("doc_key").orderBy(
        xxhash64(col("doc").cast("string"))
    )
    return (
        docs.select(doc_key(), struct("*").alias("doc"))
        .withColumn("copy", row_number().over(dedup_window))
        .where(col("copy") == 1)
        .join(representatives.select("doc_key").distinct(), "doc_key", "left_semi")
        .select("doc.*")
    )


def _threshold_to_fraction(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _build_ordered_sets(
    blocks: TextBlocks, shingle_words: int, bound: Fraction
) -> DataFrame:
    """Apply `_sort_shingles_by_frequency` to the distinct texts and add `member` and `group` ids."""
    ordered = blocks.map_with_counts(
        partial(_build_shingle_sets, width=shingle_words),
        partial(_sort_shingles_by_frequency, bound=bound),
        "text_key binary, size long, shared array<long>, n_prefix long",
    )
    id_cols = {
        "member": monotonically_increasing_id(),
        "group": xxhash64("size", _prefix_shingles()),
    }
    return materialize_with_metrics(ordered.withColumns(id_cols)).rows


def _assign_components(
    blocks: TextBlocks, shingle_words: int, bound: Fraction, tile_texts: int
) -> DataFrame:
    texts = _build_ordered_sets(blocks, shingle_words, bound)
    edges = materialize_with_metrics(_find_spanning_edges(texts, bound, tile_texts))
    n_partitions = max(math.ceil(edges.count / _EDGES_PER_TASK), 1)
    labels = connected_components(edges.rows.coalesce(n_partitions)).withColumnRenamed(
        "node", "member"
    )
    rows = blocks.per_row(
        texts.select("text_key", "size", "member").join(labels, "member", "left")
    )
    singleton_id = -1 - col("row")
    component = when(col("size") == 0, singleton_id).otherwise(
        coalesce("component", "member")
    )
    return rows.select(
        "row", "doc_id", "text_key", "size", component.alias("component")
    )


def _prefix_shingles() -> Column:
    return F.slice("shared", 1, col("n_prefix").cast("int"))


def _meets_threshold(overlap, size, other_size, bound: Fraction):
    """Check whether an overlap meets the Jaccard threshold. Accepts Columns or NumPy arrays."""
    numerator, denominator = bound.as_integer_ratio()
    return (
        overlap * (numerator + denominator) - size * numerator >= other_size * numerator
    )


def _seats(texts: DataFrame, bound: Fraction, tile_texts: int) -> Measured:
    """Assign each text to the cells of its prefix shingles, with their `positions` in the prefix.

    A shingle's cell id is the minimum id of the groups that contain it. Group ids are hashes, so
    shingles found in mostly the same groups tend to share a cell, and a text gets a few assignments
    rather than one per near duplicate. Each row also has its cell's `load`, the number of `strips`
    (shards) that load requires, and its `central` member, the one in whose sorted set a shingle of
    the cell appears earliest.
    """
    texts = texts.where(col("n_prefix") > 0)
    n_unshared = col("size") - F.size("shared")
    groups = texts.select(
        "group", "size", n_unshared.alias("hidden"), _prefix_shingles().alias("prefix")
    )
    postings = groups.distinct().select(
        "group", "size", "hidden", posexplode("prefix").alias("position", "shingle")
    )
    rank = col("hidden") + col("position")
    group_cells = (
        with_group_aggregates(
            postings,
            "shingle",
            ["group"],
            cell=(F.min, "group"),
            least_size=(F.min, "size"),
        )
        .where(
            _meets_threshold(col("size") - rank, col("size"), col("least_size"), bound)
        )
        .groupBy("group", "cell")
        .agg(collect_list("position").alias("positions"), F.min(rank).alias("rank"))
    )
    weight = ceil(F.size("shared") / _SHINGLES_PER_POSTING).alias("weight")
    members = texts.select("member", "group", weight)
    assignments = materialize_with_metrics(
        sharded_join(members, group_cells, "group", ["member"])
    ).rows
    centre_agg = (F.min, struct("rank", "member"))
    cells = with_group_aggregates(
        assignments, "cell", ["member"], centre=centre_agg, load=(F.sum, "weight")
    )
    enriched = cells.where(col("load") > col("weight")).withColumns(
        {"central": col("centre.member"), "strips": ceil(col("load") / tile_texts)}
    )
    return materialize_with_metrics(
        enriched.drop("group", "rank", "centre"), strips=F.max("strips")
    )


def _find_spanning_edges(
    texts: DataFrame, bound: Fraction, tile_texts: int
) -> DataFrame:
    """Return member edges (`src`, `dst`) with the same components as the full similarity graph.

    A cell too large for one tile is first joined in strips, with its central text replicated to
    each. Members connected to that text need not be compared with each other, so a large cluster of
    near duplicates takes one pass. Only the remaining members are compared with the whole cell.
    """

    def build_edges(assignments: DataFrame) -> DataFrame:
        return _group_by_tile(assignments, texts).applyInArrow(
            lambda rows: _Tile(rows, bound).forest(), "cell long, src long, dst long"
        )

    assignments = _seats(texts, bound, tile_texts)
    n_strips = col("strips")
    is_central = col("member") == col("central")
    all_strips = sequence(lit(0), n_strips - 1)
    member_strip = array(shard_of(n_strips, "member"))
    initial_tiles = when(is_central, all_strips).otherwise(member_strip)
    edges = build_edges(assignments.rows.withColumn("tiles", initial_tiles))
    if (assignments.figures["strips"] or 1) > 1:
        edges = materialize_with_metrics(edges).rows
        connected = edges.toDF("cell", "member", "central").withColumn(
            "settled", lit(True)
        )
        large_cells = assignments.rows.where(n_strips > 1).join(
            connected, ["cell", "member", "central"], "left"
        )
        flagged = materialize_with_metrics(
            large_cells.withColumn("settled", is_central | isnotnull("settled"))
        ).rows
        edges = edges.unionByName(build_edges(_assign_tiles(flagged, tile_texts)))
    return edges.select("src", "dst")


def _assign_tiles(assignments: DataFrame, tile_texts: int) -> DataFrame:
    """Add each row's `strip` and `tiles`: its strip pairs, except where both are `settled`."""
    is_settled = col("settled")
    strip_col = col("strip")
    open_load = (F.sum, when(is_settled, 0).otherwise(col("weight")))
    n_open = ceil(col("open_load") / tile_texts)
    n_settled = ceil((col("load") - col("open_load")) / tile_texts)
    strip = when(is_settled, n_open + shard_of(n_settled, "member"))
    paired_strips = index_range(
        0, when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    return (
        with_group_aggregates(assignments, "cell", ["member"], open_load=open_load)
        .withColumn("strip", strip.otherwise(shard_of(n_open, "member")))
        .withColumn(
            "tiles",
            transform(paired_strips, lambda other: sort_array(array(strip_col, other))),
        )
    )


def _group_by_tile(assignments: DataFrame, texts: DataFrame) -> GroupedData:
    """Join cell assignments to their shingle sets, explode `tiles`, and group by cell and tile."""
    sets = texts.where(col("n_prefix") > 0).drop("text_key", "n_prefix")
    exploded = assignments.join(sets, "member").withColumn("tile", explode("tiles"))
    return exploded.drop("tiles").groupBy("cell", "tile")


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(tokenized).cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    n_words = np.bincount(
        pc.list_parent_indices(tokenized).to_numpy()[is_word], minlength=len(texts)
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded.indices.to_numpy()[is_word]
    ]

    starts = sizes_to_offsets(n_words)[:-1]
    padded = np.append(hashes, np.zeros(width, np.uint64))
    shingles, short_text_hashes = np.zeros_like(hashes), np.zeros(len(texts), np.uint64)
    for length in range(1, width + 1):
        shingles = mix64(shingles + padded[length - 1 :][: len(hashes)])
        short_text_hashes[n_words == length] = shingles[starts[n_words == length]]

    sets = [
        (
            _distinct(shingles[start : start + count - width + 1])
            if count > width
            else text_hash[:count]
        )
        for start, count, text_hash in zip(
            starts.tolist(), n_words.tolist(), short_text_hashes[:, None]
        )
    ]
    return _ShingleSets(
        np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _sort_shingles_by_frequency(
    block: pa.Table, sets: _ShingleSets, counts: np.ndarray, bound: Fraction
) -> pa.Table:
    """Sort each text's `shared` shingles by global frequency, with `n_prefix` in its prefix.

    Shingles unique to one text cannot overlap, so they are dropped but still count toward its size
    and prefix length. Most texts have only unique shingles in their prefix, so they cannot match
    any other text and get an empty array.
    """
    text_indices = parent_indices(sets.sizes)
    n_shared = np.bincount(text_indices[counts > 1], minlength=len(block))
    min_overlap = -(-sets.sizes * bound.numerator // bound.denominator)
    n_prefix = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    shared_indices = np.flatnonzero((counts > 1) & (n_prefix > 0)[text_indices])
    shared_indices = shared_indices[
        np.argsort(
            text_indices[shared_indices] << 32 | counts[shared_indices], kind="stable"
        )
    ]
    return pa.table(
        {
            "text_key": block["text_key"],
            "size": sets.sizes,
            "shared": to_list_array(
                sets.hashes[shared_indices].view(np.int64), n_shared * (n_prefix > 0)
            ),
            "n_prefix": n_prefix,
        }
    )


class _Tile:
    """Similarity join within one tile: filters pairs of groups, then verifies their members."""

    def __init__(self, assignments: pa.Table, bound: Fraction) -> None:
        member = assignments["member"].to_numpy()
        central_first = np.lexsort(
            (member, member != assignments["central"].to_numpy())
        )
        self._seats = assignments = assignments.take(central_first)
        _, representatives, group = np.unique(
            assignments["group"], return_index=True, return_inverse=True
        )
        self._similar = _filter_group_pairs(assignments.take(representatives), bound)[
            group
        ][:, group]
        np.fill_diagonal(self._similar, False)

        shingles, n_shared = flatten_list_array(assignments["shared"])
        is_candidate = self._similar.any(axis=1)
        size = assignments["size"].to_numpy()
        overlap = _compute_overlaps(
            shingles[np.repeat(is_candidate, n_shared)], n_shared * is_candidate
        )
        self._similar &= _meets_threshold(overlap, size[:, None], size, bound)

    def forest(self) -> pa.Table:
        """Return an edge from each non-root member to its component's root (first member)."""
        root = np.arange(len(self._seats))
        member = self._seats["member"].to_numpy()
        unvisited = self._similar.any(axis=1)
        while unvisited.any():
            start = unvisited.argmax()
            frontier = [start]
            while len(frontier):
                root[frontier], unvisited[frontier] = start, False
                frontier = np.flatnonzero(
                    self._similar[frontier].any(axis=0) & unvisited
                )
        edges = pa.table(
            {"cell": self._seats["cell"], "src": member, "dst": member[root]}
        )
        return edges.filter(member != member[root])

    def counts(self) -> pa.Table:
        """Count each member's matches in this tile, weighted by their `copies`.

        To avoid double counting, a pair is counted only in the cell of its rarest common shingle
        and the tile of its two strips.
        """
        strip = self._seats["strip"].to_numpy()
        copies = self._seats["copies"].to_numpy()
        hashes, n_shared = flatten_list_array(self._seats["shared"])
        vocabulary, shingles = np.unique(hashes, return_inverse=True)
        starts, (positions, sizes) = sizes_to_offsets(n_shared), flatten_list_array(
            self._seats["positions"]
        )
        in_cell, in_probe = np.zeros((2, len(vocabulary)), bool)
        in_cell[shingles[starts[parent_indices(sizes)] + positions]] = True
        strip_sum = sum(self._seats["tile"][0].as_py())
        n_links = np.zeros_like(copies)
        pairs = np.triu(self._similar & (strip[:, None] + strip == strip_sum))
        for probe in np.flatnonzero(pairs.any(axis=1)):
            probe_shingles = shingles[starts[probe] : starts[probe + 1]]
            matches = np.flatnonzero(pairs[probe])
            match_shingles = shingles[ranges(starts[matches], n_shared[matches])]
            in_probe[probe_shingles] = True
            hits = np.flatnonzero(in_probe[match_shingles])
            in_probe[probe_shingles] = False
            rarest = match_shingles[
                hits[np.searchsorted(hits, sizes_to_offsets(n_shared[matches])[:-1])]
            ]
            matches = matches[in_cell[rarest]]
            n_links[matches] += copies[probe]
            n_links[probe] += copies[matches].sum()
        return pa.table({"member": self._seats["member"], "n": n_links})


def _filter_group_pairs(groups: pa.Table, bound: Fraction) -> np.ndarray:
    """Return a mask of the group pairs that pass the prefix and positional filters.

    Two groups must share a prefix shingle, and each must have enough shingles remaining from its
    first one in this cell to meet the threshold.
    """
    shingles, n_shared = flatten_list_array(groups["shared"])
    position, n_positions = flatten_list_array(groups["positions"])
    prefixes = shingles[
        sizes_to_offsets(n_shared)[parent_indices(n_positions)] + position
    ]
    n_remaining = n_shared - np.minimum.reduceat(
        position, sizes_to_offsets(n_positions)[:-1]
    )
    size = groups["size"].to_numpy()
    can_meet_threshold = _meets_threshold(
        n_remaining[:, None], size[:, None], size, bound
    )
    is_candidate = (
        can_meet_threshold
        & can_meet_threshold.T
        & (_compute_overlaps(prefixes, n_positions) > 0)
    )
    return is_candidate | np.eye(len(groups), dtype=bool)


def _compute_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets concatenated in `elements`.

    Near duplicates share most of their elements. Frequent elements are counted for all pairs at
    once, as a product of incidence matrices, and only rare ones are counted pair by pair.
    """
    n_sets, order = len(sizes), np.argsort(elements)
    elements = elements[order]
    set_ids = parent_indices(sizes)[order]
    run_starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    frequencies = np.diff(run_starts, append=len(elements))
    is_frequent = frequencies > max(n_sets * _FREQUENT_ELEMENT_RATIO, 1)

    pair_counts = np.zeros(n_sets * n_sets, np.int64)
    left = right = ranges(run_starts[~is_frequent], frequencies[~is_frequent])
    equals_next = np.append(elements[1:] == elements[:-1], False)
    while len(left):
        left = left[equals_next[right]]
        right = right[equals_next[right]] + 1
        np.add.at(pair_counts, set_ids[left] * n_sets + set_ids[right], 1)
    overlaps = (
        pair_counts.reshape(n_sets, n_sets) + pair_counts.reshape(n_sets, n_sets).T
    )

    frequent = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent), _MATRIX_COLUMNS):
        columns = frequent[start : start + _MATRIX_COLUMNS]
        incidence = np.zeros((n_sets, len(columns)), np.float32)
        incidence[
            set_ids[ranges(run_starts[columns], frequencies[columns])],
            parent_indices(frequencies[columns]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
