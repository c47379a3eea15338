"""Exact substring deduplication using a distributed suffix array.

Suffixes are compared only on their *window*, the first `min_bytes` bytes. The array is partitioned
by each window's *anchor*, a content-defined substring of half its length, so equal windows land in
the same bucket. Consecutive windows usually share an anchor and are shuffled together as a *run*,
with a single copy of the bytes they cover. A bucket with only one run has nothing to compare and is
never shuffled. The other buckets are sorted, and equal adjacent windows are the duplicates.

Repeated word sequences are found the same way, using word hashes instead of bytes. Positions and
lengths are measured in *symbols* (bytes or word hashes) until the duplicates are removed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from eventmart.llm.arrays import (
    bytes_of,
    to_binary_array,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    ranges,
    sliding_min,
    sliding_uint64_view,
)
from eventmart.llm.blocks import TextBlocks
from eventmart.llm.documents import join_doc_results, doc_key, materialize_with_metrics
from eventmart.llm.expressions import digest, text_or_empty
from eventmart.llm.grouping import shard_of, with_group_aggregates
from eventmart.llm.suffix_sort import sort_suffixes
from eventmart.operators.sets import union_by_name
from eventmart.scratch import materialize_and_clean_up

_SPAN_SCHEMA = "text_key binary, start long, end long"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, lead long, crowd long, context binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_RESULT_WITH_PASSAGES_SCHEMA = (
    f"{_RESULT_SCHEMA}, passages array<struct<start: long, end: long>>, cleaned binary"
)

_SCAN_BYTES = 1 << 16
_SPLIT_BYTES = 1 << 20
_POSITION_MASK = (1 << 24) - 1
_RUNS_PER_SORT = 4_000
_REFINEMENT_STRIDES = (16, 1)
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class _Window:
    """A window of `width` symbols, `unit` bytes each. `encode` returns symbols and text offsets."""

    width: int
    unit: int
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Runs:
    """Symbol ranges within a block. `lead` is the anchor's offset in each run's first window."""

    symbols: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_size: int = 2_000,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Buckets with more than `max_bucket_size` runs are split further, which
    does not affect the result.

    Returns one row per input row with `doc_id`, `n_bytes`, the removed `spans` (maximal, end
    exclusive) and the `kept` bytes, which may contain partial characters. Null text is treated as
    empty. A duplicate row counts as another occurrence. Ids may be null or duplicated, and other
    input columns are ignored.

    A passage of many short words can be shorter than `min_bytes`. Setting `min_words` adds two
    columns: `passages`, the maximal byte ranges covered by repeated sequences of that many words,
    and `cleaned`, the bytes in neither `spans` nor `passages`. Words are split on any ASCII
    whitespace and compared as 64-bit hashes.
    """
    if not 8 <= min_bytes <= _POSITION_MASK - _SCAN_BYTES:
        raise ValueError("min_bytes must be between 8 and about 16 million")
    windows = {"spans": _Window(min_bytes, 1, bytes_of)}
    if min_words is not None:
        if not 2 <= min_words <= _POSITION_MASK - _SCAN_BYTES:
            raise ValueError("min_words must be between 2 and about 16 million")
        windows["passages"] = _Window(min_words, 8, _hash_words)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    repeats_df = materialize_and_clean_up(
        lambda: _find_repeats_by_doc(TextBlocks(texts), windows, max_bucket_size)
    )
    joined_df = join_doc_results(texts, repeats_df).withColumn(
        "text", col("text").cast("binary")
    )
    schema = _RESULT_SCHEMA if min_words is None else _RESULT_WITH_PASSAGES_SCHEMA
    return joined_df.mapInArrow(
        partial(_remove_spans_from_batches, min_words=min_words), schema
    )


def _find_repeats_by_doc(
    blocks: TextBlocks, windows: dict[str, _Window], max_bucket_size: int
) -> DataFrame:
    """Return the repeated ranges for each `doc_key`, with one array column per named window."""
    range_dfs, agg_exprs = [], []
    for name, window in windows.items():
        range_dfs.append(
            _find_repeated_ranges(blocks, window, max_bucket_size).withColumn(
                "kind", lit(name)
            )
        )
        span = when(col("kind") == name, array("start", "end"))
        agg_exprs.append(collect_list(span).alias(name))
    per_text_df = materialize_with_metrics(
        union_by_name(*range_dfs).groupBy("text_key").agg(*agg_exprs)
    ).rows
    return (
        blocks.per_row(per_text_df)
        .select(doc_key(col("text_key")), *windows)
        .distinct()
    )


def _find_repeated_ranges(
    blocks: TextBlocks, window: _Window, max_bucket_size: int
) -> DataFrame:
    """Return the repeated symbol ranges of each text. Ranges may overlap."""
    bucket_size = col("crowd")
    runs = blocks.map_with_counts(
        partial(_extract_anchored_runs, window=window), _select_shared_runs, _RUN_SCHEMA
    )
    runs = materialize_with_metrics(runs, crowd=F.max(bucket_size))
    duplicate_dfs = [
        _find_duplicate_texts(blocks.rows, window.width),
        runs.rows.where(isnull("context")),
    ]
    candidate_dfs = [runs.rows.where(isnotnull("context"))]
    n_runs = runs.count
    for stride in (*_REFINEMENT_STRIDES, None):
        if (runs.figures["crowd"] or 0) <= max_bucket_size:
            break
        skewed_df = _with_duplicate_counts(
            candidate_dfs[-1].where(bucket_size > max_bucket_size)
        )
        duplicate_dfs.append(skewed_df.where(col("twins") > 1))
        if stride:
            runs = materialize_with_metrics(
                _split_runs(skewed_df.where("speaks"), window, stride),
                crowd=F.max(bucket_size),
            )
            candidate_dfs.append(runs.rows)
            n_runs += runs.count

    n_shards = max(math.ceil(n_runs / _RUNS_PER_SORT), 1)
    matches_df = (
        union_by_name(*candidate_dfs)
        .where(bucket_size.between(2, max_bucket_size))
        .withColumn("sort", shard_of(n_shards, "anchor"))
        .groupBy("sort")
        .applyInArrow(lambda runs: _find_duplicate_windows(runs, window), _SPAN_SCHEMA)
    )
    return union_by_name(
        *(df.select("text_key", "start", "end") for df in (matches_df, *duplicate_dfs))
    )


def _find_duplicate_texts(df: DataFrame, width: int) -> DataFrame:
    """Return a full-length range for each text found in multiple rows, as it is sorted only once.

    The byte length serves as the range end, since a text never has more words than bytes.
    """
    counts_df = df.where(col("n_bytes") >= width).groupBy("text_key", "n_bytes").count()
    full_span = {"start": lit(0), "end": col("n_bytes")}
    return counts_df.where(col("count") > 1).withColumns(full_span)


def _with_duplicate_counts(runs: DataFrame) -> DataFrame:
    """Add `twins`, the count of byte-identical runs, and flag one representative with `speaks`."""
    location = struct("text_key", "start")
    counted_df = with_group_aggregates(
        runs.withColumn("content", digest(col("context"))),
        "content",
        ["text_key", "start"],
        twins=(F.sum, lit(1)),
        speaker=(F.min, location),
    )
    is_representative = location == col("speaker")
    flagged_df = counted_df.withColumns(
        {
            "speaks": is_representative,
            "context": when(is_representative, col("context")),
        }
    )
    return materialize_with_metrics(flagged_df.drop("content", "speaker")).rows


def _split_runs(runs: DataFrame, window: _Window, stride: int) -> DataFrame:
    """Split runs wherever the anchor's offset crosses a multiple of `stride`.

    All windows in a sub-run share a core of `width - stride + 1` symbols, which becomes its new
    anchor. With a stride of 1 the core is the whole window, so any bucket that is still oversized
    contains only exact duplicates.
    """
    anchor_offset = col("lead")
    band = col("band")
    width = window.width
    symbol_size = window.unit

    def slice_context(offset: Column, count: Column) -> Column:
        return substring(
            "context",
            (offset * symbol_size + 1).cast("int"),
            (count * symbol_size).cast("int"),
        )

    last_anchor_offset = anchor_offset - (col("end") - col("start") - width)
    max_offset = least(anchor_offset, band * stride + stride - 1)
    length = max_offset - greatest(last_anchor_offset, band * stride) + width
    start = col("start") + anchor_offset - max_offset
    context = slice_context(anchor_offset - max_offset, length)
    core = slice_context(anchor_offset - band * stride, lit(width - stride + 1))
    bands = sequence(floor(last_anchor_offset / stride), floor(anchor_offset / stride))
    sub_runs_df = runs.withColumn("band", explode(bands)).select(
        "text_key",
        start.alias("start"),
        (start + length).alias("end"),
        xxhash64("anchor", "band", core).alias("anchor"),
        max_offset.alias("lead"),
        context.alias("context"),
    )
    return with_group_aggregates(
        sub_runs_df, "anchor", ["text_key", "start"], crowd=(F.sum, lit(1))
    )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    is_start = in_word & ~continues_word[:-1]
    is_end = in_word & ~continues_word[1:]
    return np.column_stack([np.flatnonzero(is_start), np.flatnonzero(is_end) + 1])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offset into the hash array."""
    hashes, n_words = [], []
    for chunk in iter_chunks([pa.record_batch({"text": texts})], _SPLIT_BYTES):
        data, offsets = bytes_of(chunk["text"])
        bounds = _word_bounds(data, offsets)
        words_and_gaps = to_binary_array(data, np.append(bounds, len(data)))
        encoded = words_and_gaps.take(np.arange(0, bounds.size, 2)).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes.append(
            pd.util.hash_array(unique_words, categorize=False)[
                encoded.indices.to_numpy()
            ]
        )
        n_words.append(np.diff(np.searchsorted(bounds[:, 0], offsets)))
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(n_words))


def _extract_anchored_runs(texts: pa.Array, window: _Window) -> _Runs:
    """Group windows into runs. An anchor starts at the window's minimizer (lowest-hash 8 bytes)."""
    data, offsets = window.encode(texts)
    width, step = window.width, 8 // window.unit
    words = sliding_uint64_view(data.view(np.uint8)).view("<u8")[:: window.unit]
    anchor_size = max(width // (2 * step), 1) * step
    n_candidates = width - anchor_size + 1
    n_windows = max(len(data) - width + 1, 0)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for scan_start in range(0, n_windows, _SCAN_BYTES):
        hashes = mix64(
            words[
                scan_start : min(scan_start + _SCAN_BYTES, n_windows) + n_candidates - 1
            ].copy()
        )
        packed_keys = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_min(packed_keys, n_candidates)
        change_idx = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        change_points.append(scan_start + change_idx)
        anchors.append(
            scan_start + (minimizers[change_idx] & _POSITION_MASK).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([change_points, offsets, window_start_limits])] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1]
        < window_start_limits[_find_segment_indices(offsets, boundaries[:-1])]
    )
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds] + width - 1
    anchors = anchors[_find_segment_indices(change_points, start)]
    hashes = np.zeros(len(start), np.uint64)
    for shift in range(0, anchor_size, step):
        hashes = mix64(hashes + words[anchors + shift])
    return _Runs(data, offsets, hashes, start, end, anchors - start)


def _select_shared_runs(block: pa.Table, runs: _Runs, crowds: np.ndarray) -> pa.Table:
    """Return the runs whose anchor occurs more than once, with their symbols as `context`.

    Identical runs within a block are emitted for sorting only once. Since they are known
    duplicates, their ranges are also emitted as rows with a null `context`.
    """
    offsets = runs.offsets
    symbol_size = runs.symbols.itemsize
    shared_idx = np.flatnonzero(crowds > 1)
    start = runs.start[shared_idx]
    end = runs.end[shared_idx]
    raw_bytes = runs.symbols.tobytes()
    context_to_id: dict[bytes, int] = {}
    byte_ranges = zip(start * symbol_size, end * symbol_size)
    id_iter = (
        context_to_id.setdefault(raw_bytes[a:b], len(context_to_id))
        for a, b in byte_ranges
    )
    context_ids = np.fromiter(id_iter, int)
    _, unique_idx, counts = np.unique(
        context_ids, return_index=True, return_counts=True
    )

    text = _find_segment_indices(offsets, start)
    is_duplicate = counts[context_ids] > 1
    dup_start, dup_end, dup_text = _merge_ranges(
        start[is_duplicate], end[is_duplicate], text[is_duplicate]
    )

    def build_span_table(
        start: np.ndarray, end: np.ndarray, text: np.ndarray, **extra_columns
    ) -> pa.Table:
        key = block["text_key"].take(text)
        base = offsets[text]
        return pa.table(
            {"text_key": key, "start": start - base, "end": end - base, **extra_columns}
        )

    to_sort = build_span_table(
        start[unique_idx],
        end[unique_idx],
        text[unique_idx],
        anchor=runs.hashes[shared_idx[unique_idx]].view(np.int64),
        lead=runs.lead[shared_idx[unique_idx]],
        crowd=crowds[shared_idx[unique_idx]].astype(np.int64),
        context=pa.array(list(context_to_id), pa.binary()),
    )
    duplicates = build_span_table(dup_start, dup_end, dup_text)
    return pa.concat_tables([to_sort, duplicates], promote_options="default")


def _find_duplicate_windows(runs: pa.Table, window: _Window) -> pa.Table:
    """Sort the windows in a shard of buckets and return the ranges covered by duplicates."""
    width, symbol_size = window.width, window.unit
    encoded = runs["context"].combine_chunks().dictionary_encode()
    context_ids = encoded.indices.to_numpy()
    _, run_idx, counts = np.unique(context_ids, return_index=True, return_counts=True)
    data, offsets = bytes_of(encoded.dictionary)
    offsets = offsets // symbol_size
    n_windows = np.diff(offsets) - width + 1
    starts = ranges(offsets[:-1], n_windows)
    anchor_ids = np.unique(runs["anchor"].to_numpy()[run_idx], return_inverse=True)[1]
    anchor_positions = offsets[:-1] + runs["lead"].to_numpy()[run_idx]
    buckets = np.repeat(anchor_ids * width - anchor_positions, n_windows) + starts

    suffixes, ties = sort_suffixes(
        data, starts * symbol_size, buckets, width * symbol_size
    )
    is_duplicate = np.zeros(offsets[-1] + 1, bool)
    is_duplicate[suffixes[ties | np.roll(ties, -1)] // symbol_size + 1] = True
    dup_start, dup_end = (
        np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
    )
    context_idx = _find_segment_indices(offsets, dup_start)
    shift = runs["start"].to_numpy()[run_idx[context_idx]] - offsets[context_idx]
    key = runs["text_key"].take(run_idx[context_idx])
    matches = pa.table(
        {
            "text_key": key,
            "start": dup_start + shift,
            "end": dup_end + shift + width - 1,
        }
    )
    duplicate_runs = runs.select(matches.column_names).filter(counts[context_ids] > 1)
    return pa.concat_tables(
        [matches.filter(counts[context_idx] == 1), duplicate_runs.cast(matches.schema)]
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], min_words: int | None
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        spans = [
            _to_maximal_spans(raw_spans) for raw_spans in chunk["spans"].to_pylist()
        ]
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(spans, span_type),
            "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
        }
        if min_words is not None:
            texts_with_ranges = zip(texts, chunk["passages"].to_pylist())
            passages = [
                _word_ranges_to_byte_spans(text, word_ranges, min_words)
                for text, word_ranges in texts_with_ranges
            ]
            merged_spans = [
                _to_maximal_spans(doc_spans + doc_passages)
                for doc_spans, doc_passages in zip(spans, passages)
            ]
            columns["passages"] = pa.array(passages, span_type)
            columns["cleaned"] = pa.array(
                map(_remove_spans, texts, merged_spans), pa.binary()
            )
        yield pa.record_batch(columns)


def _word_ranges_to_byte_spans(
    text: bytes, word_ranges: list | None, min_words: int
) -> list[tuple[int, int]]:
    """Convert word ranges to maximal byte spans.

    The range of a fully duplicated text may extend past its last word, so ends are clamped.
    """
    if not word_ranges:
        return []
    starts, ends = _word_bounds(np.frombuffer(text, np.uint8), np.array([0])).T
    if len(starts) < min_words:
        return []
    return [
        (starts[start], ends[min(end, len(ends)) - 1])
        for start, end in _to_maximal_spans(word_ranges)
    ]


def _to_maximal_spans(raw_spans: list | None) -> list[tuple[int, int]]:
    if not raw_spans:
        return []
    starts, ends, _ = _merge_ranges(
        *np.array(sorted(raw_spans)).T, np.zeros(len(raw_spans))
    )
    return list(zip(starts, ends))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))


def _merge_ranges(
    start: np.ndarray, end: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each text. Input must be sorted by start."""
    is_new_range = np.ones(len(start), bool)
    max_end = np.maximum.accumulate(end)
    is_new_range[1:] = (start[1:] > max_end[:-1]) | (text[1:] != text[:-1])
    return start[is_new_range], max_end[np.roll(is_new_range, -1)], text[is_new_range]


def _find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1
