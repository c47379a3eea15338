"""Cache tokenization per distinct word and broadcast vocabularies to workers."""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from eventmart.llm.arrays import bytes_of, to_binary_array, sizes_to_offsets

Built = TypeVar("Built")

_MAX_CACHED_SEGMENTS = 1_200_000
_MAX_CACHED_SEGMENT_BYTES = 32
_TOKEN_ID_DTYPE = np.dtype("<i4")


def get_vocabulary_path(name: str) -> Path:
    """Return the path to `name` in the directory set by environment variable `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(
    spark: SparkSession, path: str | os.PathLike, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a local vocabulary file and return a getter that tasks call for `build(content)`.

    A worker process caches broadcast values across tasks, so it builds the object only once.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return get_or_build


class SegmentEncoder:
    """Splits texts at safe token boundaries and stores segment token IDs in a bounded cache.

    `can_split[a, b]` is true if no token can span the boundary between bytes a and b. `encode`
    converts segments to lists of token IDs.
    """

    def __init__(
        self,
        can_split: np.ndarray,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> None:
        self._may_cut = can_split.ravel()
        self._encode = encode
        self._cache: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of the texts in them."""
        data, offsets = bytes_of(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids = pa.array(self._packed_ids(segments.dictionary), pa.large_binary())
        id_bytes, id_offsets = bytes_of(packed_ids.take(segments.indices))
        return (
            id_bytes.view(_TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _packed_ids(self, distinct_segments: pa.Array) -> list[bytes]:
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._cache.get, segments))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = list(self._encode([segments[i].decode() for i in miss_indices]))
        id_bytes = np.fromiter(chain.from_iterable(encoded), _TOKEN_ID_DTYPE).tobytes()
        id_offsets = (
            sizes_to_offsets(np.fromiter(map(len, encoded), int))
            * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(self._cache) + len(miss_indices) > _MAX_CACHED_SEGMENTS:
            self._cache.clear()
        for i, start, end in zip(miss_indices, id_offsets, id_offsets[1:]):
            packed_ids[i] = id_bytes[start:end]
            if len(segments[i]) <= _MAX_CACHED_SEGMENT_BYTES:
                self._cache[segments[i]] = packed_ids[i]
        return packed_ids
