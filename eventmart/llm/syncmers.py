"""Document fingerprinting with closed syncmers.

A k-mer (a substring of k characters) is a closed syncmer if its smallest s-mer is its first or its
last (Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences", 2021). Selection depends only on the k-mer itself, so a copied passage has
the same anchors in any context, and anchors are never more than k - s characters apart.
"""

import base64
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, make_valid_utf8, struct
from pyspark.sql.types import StructType

from eventmart.llm.arrays import (
    to_code_points,
    hash_ngrams,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    sliding_min,
)
from eventmart.llm.documents import materialize_with_metrics
from eventmart.llm.expressions import text_or_empty
from eventmart.llm.grouping import with_group_aggregates
from eventmart.sources.schemas import DOUBLE, STRING, schema

_CHUNK_BYTES = 1 << 18
_STEP_BITS = 8


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor with anchor length `k` and s-mer length `s`, in code points."""

    k: int = 24
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k < 1 << _STEP_BITS:
            raise ValueError("the lengths must satisfy 0 < s < k < 256")

    def anchors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position within the text, and hash of every anchor, in order."""
        code_points, offsets = to_code_points(texts)
        smer_hashes = hash_ngrams(code_points, self.s)
        last_offset = self.k - self.s
        min_hashes = sliding_min(smer_hashes, last_offset + 1)
        starts = np.flatnonzero(
            (min_hashes == smer_hashes[: len(min_hashes)])
            | (min_hashes == smer_hashes[last_offset:])
        )
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self.k <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        hashes = np.zeros(len(starts), np.uint64)
        for shift in (*range(0, last_offset, self.s), last_offset):
            hashes = mix64(hashes + smer_hashes[starts + shift])
        return text_idx, starts - offsets[text_idx], hashes

    def fingerprints(self, texts: list[str]) -> list[str]:
        """Return a base64 fingerprint per text: four bytes per anchor plus a full-text checksum.

        Each anchor is stored as 24 bits of its hash and its distance from the previous anchor.
        """
        text_idx, positions, hashes = self.anchors(texts)
        deltas = np.where(
            np.diff(text_idx, prepend=-1) > 0, positions, np.diff(positions, prepend=0)
        )
        records = (hashes << _STEP_BITS | deltas.astype(np.uint64)).astype("<u4")
        bounds = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))).tolist()
        checksums = (zlib.crc32(text.encode()).to_bytes(4, "little") for text in texts)
        return [
            base64.b64encode(records[start:end].tobytes() + checksum).decode()
            for start, end, checksum in zip(bounds, bounds[1:], checksums)
        ]


def fingerprint_texts(
    docs: DataFrame, against: Sequence[str] = (), syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Replace the `text` column with a string `fingerprint` of the whole text.

    Each text column listed in `against` is replaced with `<name>_fingerprint` and `near_<name>`,
    its `fingerprint_similarity` to `text`. Other columns are preserved unless they collide with one
    of these names.

    Null text is treated as empty, and equal texts get equal fingerprints. A text too short for an
    anchor has only a checksum and matches only itself. Duplicate rows are allowed, and no id is
    required.
    """
    text_cols = ["text", *against]
    fingerprint_cols = ["fingerprint", *(f"{name}_fingerprint" for name in against)]
    similarity_cols = [f"near_{name}" for name in against]
    docs = docs.drop(*fingerprint_cols, *similarity_cols)
    added_schema = schema(
        **dict.fromkeys(fingerprint_cols, STRING),
        **dict.fromkeys(similarity_cols, DOUBLE),
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            fingerprints, *other_fingerprints = (
                syncmers.fingerprints(chunk[name].to_pylist()) for name in text_cols
            )
            columns = [
                fingerprints,
                *other_fingerprints,
                *(
                    list(map(compare, fingerprints, other))
                    for other in other_fingerprints
                ),
            ]
            result = chunk.drop_columns(text_cols)
            for name, values in zip(added_schema.names, columns):
                result = result.append_column(name, pa.array(values))
            yield result

    sanitized_df = docs.withColumns(
        {name: make_valid_utf8(text_or_empty(name)) for name in text_cols}
    )
    return sanitized_df.mapInArrow(
        fingerprint_batches, StructType([*docs.drop(*text_cols).schema, *added_schema])
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of aligned anchors in two fingerprints: 1 if equal, null on null input.

    Equal anchors count as aligned if they are at the same position in both texts, or if another
    pair of anchors is shifted by the same distance. Isolated chance matches are ignored.
    """

    @arrow_udf("double")
    def fingerprint_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
        return pa.array(
            [compare(a, b) if a and b else None for a, b in pairs], pa.float64()
        )

    return fingerprint_likeness(one, other)


def compare(one: str, other: str) -> float:
    """Compute `fingerprint_similarity` for a single pair of fingerprints."""
    if one == other:
        return 1.0
    (keys, positions), (other_keys, other_positions) = _decode_fingerprint(
        one
    ), _decode_fingerprint(other)
    _, indices, other_indices = np.intersect1d(
        keys, other_keys, assume_unique=True, return_indices=True
    )
    if not len(indices):
        return 0.0
    shifts, counts = np.unique(
        positions[indices] - other_positions[other_indices], return_counts=True
    )
    return (
        2
        * int(counts[(counts > 1) | (shifts == 0)].sum())
        / (len(keys) + len(other_keys) + 1)
    )


def find_shared_passages(
    docs: DataFrame, min_anchors: int = 8, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find passages that also appear in a document with a smaller id.

    Each anchor is matched only with its first occurrence in the corpus, so the cost stays linear
    even when most documents contain the passage. Matches with the same shift form one passage.
    Returns `doc_id`, `start`, `end`, `source_id`, `source_start` and `n_anchors`. Rows with a null
    id or text are dropped, and rows that share an id count as one document.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            text_idx, positions, hashes = syncmers.anchors(chunk["text"].to_pylist())
            doc_id = chunk["doc_id"].take(text_idx)
            yield pa.record_batch(
                {"doc_id": doc_id, "at": positions, "hash": hashes.view(np.int64)}
            )

    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    anchors_df = texts_df.dropna().mapInArrow(
        extract_anchors, "doc_id long, at long, hash long"
    )
    first_occurrence = (F.min, struct("doc_id", "at"))
    shift = col("at") - col("first.at")
    return (
        with_group_aggregates(
            materialize_with_metrics(anchors_df.distinct()).rows,
            "hash",
            ["doc_id", "at"],
            first=first_occurrence,
        )
        .filter(col("doc_id") != col("first.doc_id"))
        .groupBy("doc_id", col("first.doc_id").alias("source_id"), shift)
        .agg(
            F.min("at").alias("start"),
            (F.max("at") + syncmers.k).alias("end"),
            F.min("first.at").alias("source_start"),
            count("*").alias("n_anchors"),
        )
        .filter(col("n_anchors") >= min_anchors)
        .select("doc_id", "start", "end", "source_id", "source_start", "n_anchors")
    )


def _decode_fingerprint(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor keys and positions. Each occurrence of a repeated anchor gets a unique key."""
    records = np.frombuffer(base64.b64decode(encoded), "<u4")[:-1].astype(np.int64)
    packed = np.sort(
        records >> _STEP_BITS << 32 | np.cumsum(records % (1 << _STEP_BITS))
    )
    hashes = packed >> 32 << 32
    return (
        hashes + np.arange(len(hashes)) - np.searchsorted(hashes, hashes),
        packed - hashes,
    )
